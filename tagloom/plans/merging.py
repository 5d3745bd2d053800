"""Queries that merge tags into a smaller, canonical vocabulary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.operators import merging
from tagloom.operators.dictionary import (
    build_dictionary,
    decode_clusters,
    encode_clusters,
)
from tagloom.operators.graph import (
    links_to_edges,
    select_strongest_edges,
    find_connected_components,
)
from tagloom.operators.merge_audit import audit_merges
from tagloom.operators.similarity import DEFAULT_THRESHOLD
from tagloom.plans.catalogue import Catalogue
from tagloom.sources.exchange import ITEM_TAGS, TAG_MAPPING
from tagloom.sources.scratch import write_table

SWEPT_THRESHOLDS = (0.5, 0.6, 0.7, 0.8, 0.9)


def tag_merge_mapping(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the mapping of merged tags as ``tag::canonical_tag`` lines and read it back."""
    data = Catalogue(spark, data_dir, output_dir)
    return TAG_MAPPING.publish(data.mapping, data.output("mapping"))


def tag_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each canonical tag with the tags merged into it."""
    return merging.build_tag_clusters(Catalogue(spark, data_dir).mapping)


def decoded_tag_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tag dictionary and the ID-encoded clusters, then decode the stored clusters."""
    data = Catalogue(spark, data_dir, output_dir)
    dictionary = write_table(
        build_dictionary(data.item_tags), data.output("dictionary")
    )
    clusters = write_table(
        encode_clusters(data.mapping, dictionary), data.output("clusters")
    )
    return decode_clusters(clusters, dictionary)


def item_tag_frequencies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the merged item tag counts as ``item::tag::freq`` lines and read them back."""
    data = Catalogue(spark, data_dir, output_dir)
    return ITEM_TAGS.publish(data.merged_item_tags, data.output("item_tags"))


def spelling_and_usage_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge tags by co-occurrence and spelling similarity, reporting each merge's evidence."""
    return merging.merge_by_usage_and_spelling(Catalogue(spark, data_dir).item_tags)


def merge_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the vocabulary reduction at each similarity threshold from 0.5 to 0.9."""
    return merging.sweep_thresholds(
        Catalogue(spark, data_dir).item_tags, SWEPT_THRESHOLDS
    )


def merge_synonym_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each curated synonym pair was merged and, if not, why."""
    data = Catalogue(spark, data_dir)
    return audit_merges(data.table("tag_synonyms"), data.item_tags, data.mapping)


def strongest_tag_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's merge candidate: its highest-similarity outgoing edge in ``tag_links``."""
    return select_strongest_edges(_load_link_edges(spark, data_dir))


def merge_linked_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the canonical mapping from ``tag_links``, with hop counts and path strengths."""
    return merging.merge_tags(_load_link_edges(spark, data_dir)).drop("parent")


def tag_link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of links with similarity above 0.6, without path pruning."""
    return find_connected_components(
        _load_link_edges(spark, data_dir).where(F.col("sim") > DEFAULT_THRESHOLD)
    )


def _load_link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return links_to_edges(Catalogue(spark, data_dir).table("tag_links"))
