"""Small test corpora. All texts defined here are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.ragged import Ragged
from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "a",
    "12 345 ... !!!",
    "I'm sure they'll say it's 'sad', but we'd've don't''t 'S",
    "trailing spaces   ",
    "\n\n  indented  and　　wide   spaces\x1c\x85",
    "ÉCOLE École école ΣΊΣΥΦΟΣ İstanbul straße",
    "日本語のテキスト、句読点。 한국어 текст 👩‍👩‍👧‍👦 🙂🙂 𝒳𝒴 ½ Ⅷ",
    "nul\x00inside and a ﻿ mark",
    "before<|endoftext|>after <|endoftext|> <|endoftext|><|endoftext|>'s  <|endoftext",
    "a" * 5001,
    " " + "=" * 3000 + " " * 700 + "x",
    "ab" * 2000,
]

# Characters that exercise different branches of the split pattern.
edge_case_text_strategy = st.lists(
    st.text(
        st.sampled_from("  ''\n\tstremvldAé日1½.! 　🙂") | st.characters(codec="utf-8")
    ),
    max_size=6,
)

# Column names that the operators use internally.
_CONFLICTING_COLUMN_NAMES = (
    "key row head node group cut overlap more found both sketch score ids n_words n_tokens starts "
    "ends anchor fingerprint component_id contaminated lang_pred toxic"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random words, deterministically for a given seed."""
    return " ".join(
        f"w{n}" for n in random.Random(seed).choices(range(vocabulary), k=num_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return the edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(0, 150_000)]))
    return [
        *rows,
        rows[6],
        (6, "another text with the same id"),
        (None, "no id"),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with internal names."""
    df = create_df(spark, rows, schema).repartition(3)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in _CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def make_text_batch(texts: Iterable[str | None]) -> Ragged:
    return Ragged.from_arrow(pa.array(texts, pa.string()))


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]
