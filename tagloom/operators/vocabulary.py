"""Count, index and canonicalize cleaned tags.

``item_tags`` is the item-by-tag count matrix that most operators take as input: one row of
``item_id, tag, freq`` for each tag on an item.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.text import shortest_tag
from tagloom.operators.ranking import add_group_row_numbers
from tagloom.operators.skew import lookup


def count_item_tags(occurrences: DataFrame) -> DataFrame:
    """Build ``item_tags``. ``freq`` counts occurrences, not distinct taggers."""
    return occurrences.groupBy("item_id", "tag").agg(F.count("*").alias("freq"))


def subtract_item_tags(item_tags: DataFrame, removed_counts: DataFrame) -> DataFrame:
    """Subtract ``removed_counts`` from ``item_tags``, dropping rows with no occurrences left."""
    signed_counts = item_tags.unionByName(
        removed_counts.withColumn("freq", -F.col("freq"))
    )
    return (
        signed_counts.groupBy("item_id", "tag")
        .agg(F.sum("freq").alias("freq"))
        .where("freq > 0")
    )


def count_items(item_tags: DataFrame) -> int:
    """Count the distinct items that have at least one tag."""
    return item_tags.select("item_id").distinct().count()


def compute_corpus_stats(item_tags: DataFrame) -> DataFrame:
    """Return one row with exact counts of items, occurrences, tags and item-tag pairs."""
    return item_tags.agg(
        F.count_distinct("item_id").alias("n_items"),
        F.coalesce(F.sum("freq"), F.lit(0)).alias("n_occurrences"),
        F.count_distinct("tag").alias("n_tags"),
        F.count("*").alias("n_postings"),
    )


def compute_tag_usage(occurrences: DataFrame) -> DataFrame:
    """Return each tag's occurrence, item and tagger counts and its first and last timestamps."""
    return occurrences.groupBy("tag").agg(
        F.count("*").alias("n_occurrences"),
        F.count_distinct("item_id").alias("n_items"),
        F.count_distinct("user_id").alias("n_taggers"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def compute_tag_totals(item_tags: DataFrame) -> DataFrame:
    """Return the item and occurrence counts of each tag."""
    return item_tags.groupBy("tag").agg(
        F.count("*").alias("n_items"), F.sum("freq").alias("n_occurrences")
    )


def build_inverted_index(item_tags: DataFrame) -> DataFrame:
    """Return each tag with a sorted array of its item IDs.

    A row holds at most about 250 million IDs. Beyond that, use ``build_paged_index``.
    """
    return _collect_item_ids(item_tags, "tag")


def build_paged_index(item_tags: DataFrame, page_size: int = 256) -> DataFrame:
    """Build the inverted index in pages of up to ``page_size``, numbered from 1 in item order."""
    numbered = add_group_row_numbers(
        item_tags.select("tag", "item_id"), ["tag"], ["item_id"]
    )
    return _collect_item_ids(
        numbered.withColumn("page", F.ceil(F.col("pos") / page_size)), "tag", "page"
    )


def _collect_item_ids(item_tags: DataFrame, *keys: str) -> DataFrame:
    return item_tags.groupBy(*keys).agg(
        F.count("*").alias("n_items"),
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
    )


def canonicalize_tags(item_tags: DataFrame, mapping: DataFrame) -> DataFrame:
    """Apply a ``tag, canonical_tag`` mapping once (not transitively) and re-aggregate the counts.

    Unmapped tags are unchanged. ``n_replaced`` is the part of ``freq`` that came from mapped tags.
    """
    return (
        lookup(item_tags, mapping.select("tag", "canonical_tag"), ["tag"], "left")
        .groupBy("item_id", F.coalesce("canonical_tag", "tag").alias("tag"))
        .agg(
            F.sum("freq").alias("freq"),
            F.sum(F.nvl2("canonical_tag", "freq", F.lit(0))).alias("n_replaced"),
        )
    )


def build_synonym_mapping(synonyms: DataFrame) -> DataFrame:
    """Map each tag in the curated ``tag, preferred_tag`` list to its shortest preferred tag."""
    return (
        synonyms.where(F.col("tag") != F.col("preferred_tag"))
        .groupBy("tag")
        .agg(shortest_tag("preferred_tag").alias("canonical_tag"))
    )
