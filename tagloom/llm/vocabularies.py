"""Load public byte-level tokenizer files. Executors receive the file content, not the path."""

import base64
import json
import os
from dataclasses import dataclass
from pathlib import Path

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str | Path) -> list[bytes]:
    """Read a file of ``base64 rank`` lines and return its tokens sorted by rank."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    by_rank = {
        int(rank): base64.b64decode(token) for token, rank in filter(None, lines)
    }
    if sorted(by_rank) != list(range(len(by_rank))):
        raise ValueError(f"the ranks in {path} have gaps")
    if sum(len(token) == 1 for token in by_rank.values()) != 256:
        raise ValueError(f"{path} does not have a token for every byte")
    return [by_rank[rank] for rank in range(len(by_rank))]


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its character in a tokenizer file. Printable bytes map to themselves."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(256, 512))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]


BYTE_CHARACTERS = _bytes_to_unicode()


@dataclass(frozen=True)
class TokenizerFile:
    """A byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library."""

    source: str
    ids: dict[str, int]
    merges: list[tuple[str, str]]
    specials: dict[bytes, int]

    @staticmethod
    def read(path: str | Path) -> "TokenizerFile":
        """Load a tokenizer, rejecting any that goes beyond the default regex split and BPE merges."""
        source = Path(path).read_text(encoding="utf-8")
        config = json.loads(source)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"]
        added_tokens = config["added_tokens"]
        unsupported_options = (
            "dropout",
            "ignore_merges",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        if (
            config["normalizer"]
            or (model["type"], pre_tokenizer and pre_tokenizer["type"])
            != ("BPE", "ByteLevel")
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(map(model.get, unsupported_options))
            or any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        merges = [
            tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]
        ]
        special_tokens = {
            token["content"].encode(): token["id"] for token in added_tokens
        }
        return TokenizerFile(source, model["vocab"], merges, special_tokens)

    @property
    def n_ids(self) -> int:
        return max([*self.ids.values(), *self.specials.values()]) + 1
