from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tagloom.llm.vocabularies import (
    BYTE_LEVEL_TOKENIZER,
    MULTILINGUAL_RANKS,
    resolve_tokenizer_path,
)


@pytest.fixture(scope="session")
def ranks_file() -> Path:
    return resolve_tokenizer_path(MULTILINGUAL_RANKS)


@pytest.fixture(scope="session")
def json_file() -> Path:
    return resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)


@pytest.fixture(scope="session")
def library(json_file: Path) -> Tokenizer:
    return Tokenizer.from_file(str(json_file))
