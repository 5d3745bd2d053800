"""Queries on the cleaned tag vocabulary."""

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators import cleaning, spelling, vocabulary
from tagloom.operators.dictionary import build_dictionary
from tagloom.plans.catalogue import Catalogue


def tokenize_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lowercased tag with its tokens, to show why it was kept as a phrase or split."""
    events = Catalogue(spark, data_dir).table("tag_events")
    return cleaning.tokenize_tags(events).select("item_id", "tag", "tokens")


def tag_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cleaned term: short tags as phrases, long tags as words, no stop terms."""
    return Catalogue(spark, data_dir).occurrences.select("item_id", "tag")


def stop_term_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences dropped by each stop term, for tuning the stop list."""
    catalogue = Catalogue(spark, data_dir)
    return cleaning.count_stop_term_hits(
        catalogue.table("tag_events"), catalogue.table("stop_words")
    )


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items, occurrences, tags and item-tag pairs after cleaning."""
    return vocabulary.compute_corpus_stats(
        vocabulary.count_item_tags(tag_occurrences(spark, data_dir))
    )


def tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's occurrence, item and user counts and its first and last timestamps."""
    return vocabulary.compute_tag_usage(Catalogue(spark, data_dir).occurrences)


def short_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tags that are short enough for fuzzy matching."""
    return spelling.filter_short_tags(tag_occurrences(spark, data_dir))


def tag_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tag-item pairs, i.e. the flattened inverted index."""
    return vocabulary.count_item_tags(tag_occurrences(spark, data_dir)).select(
        "tag", "item_id"
    )


def tag_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag with its sorted list of item ids."""
    return vocabulary.build_inverted_index(tag_postings(spark, data_dir))


def tag_index_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inverted index in pages of 256 items, for posting lists too long for one row."""
    return vocabulary.build_paged_index(Catalogue(spark, data_dir).item_tags)


def tag_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each tag a dense, zero-based id in code-point order."""
    return build_dictionary(tag_occurrences(spark, data_dir))


def item_tags_by_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count item tags after mapping each tag to its curated preferred form, non-transitively."""
    catalogue = Catalogue(spark, data_dir)
    synonym_mapping = vocabulary.build_synonym_mapping(catalogue.table("tag_synonyms"))
    return vocabulary.canonicalize_tags(catalogue.item_tags, synonym_mapping)
