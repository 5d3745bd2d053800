"""Preprocess a table of documents into training-ready token ids.

Each stage consumes the previous stage's output. All but the last return the ``documents`` schema.
Every stage processes the full text without truncation and returns an empty table for empty input.
Extra columns, regardless of name, pass through all but the last stage unchanged.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.bpe import encode_and_decode
from tagloom.llm.decontamination import drop_contaminated
from tagloom.llm.language_filter import verify_languages
from tagloom.llm.near_duplicates import drop_near_duplicates
from tagloom.llm.queries import read_corpus_table
from tagloom.llm.repeated_passages import deduplicate_passages
from tagloom.llm.vocabularies import MULTILINGUAL_RANKS, resolve_tokenizer_path
from tagloom.session import build_session
from tagloom.sources.scratch import IterationCheckpoint, scratch_scope


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match no corpus language, and correct wrong or null ``lang`` labels.

    The model is trained on the ``lang`` column. Null, empty and letterless texts are dropped. Texts
    and languages with too little data to verify are kept. Duplicate rows get the same result.
    """
    return verify_languages(docs, resolve_tokenizer_path(MULTILINGUAL_RANKS))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share at least 80% of their five-word shingles.

    The smallest id in each group is kept, with null ids ordered last. Duplicate rows collapse to
    one. A null or wordless text never matches another text.
    """
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document, and drop documents left empty.

    ``n_chars`` is updated to match. Rows with the same id are not deduplicated against each other,
    and rows with a null id or text are unchanged.
    """
    return deduplicate_passages(docs, window=50, length_column="n_chars")


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark.

    Each row is checked independently, regardless of id. Null and wordless texts are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into ``doc_id, n_tokens, ids`` and a SHA-256 hash of the decoded text.

    Returns one row per input row, even for null or duplicate ids. Null text is encoded as empty.
    """
    return encode_and_decode(docs, resolve_tokenizer_path(MULTILINGUAL_RANKS)).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", remove_benchmark_text),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, checkpointing the output of each."""
    docs = read_corpus_table(spark, sf_dir)
    checkpoint = IterationCheckpoint(spark)
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = checkpoint.store(stage(spark, docs, sf_dir))
    return docs


def main(data_dir: str, output_dir: str) -> None:
    """Run the pipeline in its own Spark session and write the result as a new Parquet table."""
    with build_session("corpus-pipeline") as spark, scratch_scope(spark):
        run(spark, data_dir).write.parquet(output_dir)


if __name__ == "__main__":
    main(*sys.argv[1:])
