"""Column expressions for tokenizing, normalising and ordering tag text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a run of letters, numbers and underscores, or a run of other non-whitespace characters.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\p{Z}\t-\r\x1c-\x1f\x85]+"


def lower_case(text: Column | str) -> Column:
    """Lowercase text using Unicode rules. Plain ``lower`` depends on the JVM locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def tokens(text_col: str) -> Column:
    """Tokenize a text column into words and punctuation runs, preserving order."""
    return F.regexp_extract_all(text_col, F.lit(TOKEN_PATTERN), 0)


def is_ascii_character(text_col: str) -> Column:
    """Check whether the text is exactly one printable ASCII character."""
    return (F.octet_length(text_col) == 1) & F.ascii(text_col).between(
        ord(" "), ord("~")
    )


def tag_sort_key(tag_col: str) -> Column:
    """Build a sort key that puts shorter tags first and breaks ties in code-point order."""
    return F.struct(F.length(tag_col).alias("length"), F.col(tag_col).alias("tag"))


def shortest_tag(tag_col: str) -> Column:
    """Aggregate a group to its minimum tag by ``tag_sort_key``."""
    return F.min(tag_sort_key(tag_col))["tag"]


def orient_edge(left_col: str, right_col: str) -> list[Column]:
    """Return two tag columns as a ``src``, ``dst`` edge directed at the tag that sorts first.

    ``tag_sort_key`` defines a total order, so the resulting graph is acyclic.
    """
    is_forward = tag_sort_key(left_col) > tag_sort_key(right_col)
    return [
        F.when(is_forward, F.col(left_col)).otherwise(F.col(right_col)).alias("src"),
        F.when(is_forward, F.col(right_col)).otherwise(F.col(left_col)).alias("dst"),
    ]
