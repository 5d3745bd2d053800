"""Predefined corpus queries ``f(spark, data_dir)``, each applying one operator to a full table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.bpe import encode_and_decode
from tagloom.llm.decontamination import find_contamination
from tagloom.llm.language_id import fit_language_model, identify_languages
from tagloom.llm.near_duplicates import near_duplicate_groups
from tagloom.llm.pseudo_likelihood import fit_masked_model, score_documents
from tagloom.llm.quality import judge_quality
from tagloom.llm.repeated_passages import remove_repeated_passages
from tagloom.llm.token_counts import count_tokens
from tagloom.llm.token_files import read_token_files, write_token_files
from tagloom.llm.toxicity import fit_toxicity_model, score_toxicity
from tagloom.llm.vector_search import nearest_neighbours
from tagloom.llm.vectors import to_fixed_point, is_finite_vector
from tagloom.llm.vocabularies import (
    BYTE_LEVEL_TOKENIZER,
    MULTILINGUAL_RANKS,
    resolve_tokenizer_path,
)
from tagloom.llm.whitening import fit_whitening, whiten
from tagloom.sources import files
from tagloom.sources.scratch import new_scratch_path

CONTEXT_TOKENS = 512
TOXIC_SCORE = 0.3


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def is_held_out() -> Column:
    """Flag the 25% of documents held out from training, selected by a hash of ``doc_id``."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    docs = read_corpus_table(spark, data_dir)
    return encode_and_decode(docs, resolve_tokenizer_path(MULTILINGUAL_RANKS)).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on the corpus and score each document's pseudo-likelihood."""
    docs = read_corpus_table(spark, data_dir)
    return score_documents(docs, fit_masked_model(docs))


def token_file_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset and checksum."""
    token_dir = output_dir or new_scratch_path(spark, "tokens")
    docs = read_corpus_table(spark, data_dir)
    write_token_files(docs, token_dir, resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER))
    tokenized = read_token_files(spark, token_dir, packed=True)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language identifier on the 75% training split and predict for all documents."""
    docs = read_corpus_table(spark, data_dir)
    model = fit_language_model(
        docs.where(~is_held_out()), resolve_tokenizer_path(MULTILINGUAL_RANKS)
    )
    return identify_languages(docs, model).select(
        "doc_id", is_held_out(), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by shingle Jaccard similarity >= 0.85 and flag each cluster's lowest id."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir), threshold=0.85)
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return groups.select("doc_id", "n_shingles", "component_id", is_canonical)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is a multiple of 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % 20 == 0), k=20
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled 75% training split and score all documents."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity_model(docs.where(~is_held_out()), labels.where(~is_held_out()))
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out(), "score", predicted
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages found in an earlier document and hash the remaining words."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir), resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text quality metrics and flag outliers within each language and source."""
    scored = judge_quality(read_corpus_table(spark, data_dir))
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select("doc_id", *metric_columns, "base_failed", "kept", "distance")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings to steps of 1/256, whiten them and return the first four components.

    ``deviation`` is a vector's squared distance from the mean of the ``n`` distinct vectors,
    scaled by ``n`` squared. It is an exact integer, or null on 64-bit overflow.
    """
    finite = read_corpus_table(spark, data_dir, "embeddings").where(
        is_finite_vector("embedding")
    )
    vectors = finite.select("vec_id", to_fixed_point("embedding", 256).alias("vector"))
    model = fit_whitening(vectors, n_components=4)

    n = F.lit(model.n).cast("bigint")
    sums = F.lit(model.sums.tolist()).try_cast("array<bigint>")
    diffs = F.zip_with(
        "vector", sums, lambda x, total: F.try_subtract(F.try_multiply(n, x), total)
    )
    squared_diffs = F.transform(diffs, lambda diff: F.try_multiply(diff, diff))
    deviation = F.aggregate(squared_diffs, F.lit(0).cast("bigint"), F.try_add)
    whitened = whiten(vectors.withColumn("deviation", deviation), model)
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(explained, "pos").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
