"""Merge similar tags into canonical tags while limiting semantic drift along long chains.

A tag can merge only along its strongest edge, into its *parent*. ``chains`` decides which of these
edges to keep, and a tag's canonical tag is the root reached by following the kept edges.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.scores import round_score
from tagloom.operators.chains import filter_uncut_edges
from tagloom.operators.graph import resolve_roots, select_strongest_edges
from tagloom.operators.similarity import (
    DEFAULT_THRESHOLD,
    SimilarityGraph,
    validate_threshold,
)
from tagloom.operators.spelling import fuzzy_pairs
from tagloom.sources.scratch import keeps_only_result, materialize


def merge_tags(edges: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Merge tags along acyclic ``src, dst, sim`` edges.

    Returns one row per merged tag: ``tag, parent, canonical_tag, hops, strength``.
    """
    validate_threshold(threshold)
    parents = select_strongest_edges(edges).withColumn("threshold", F.lit(threshold))
    return _merge_into_parents(parents).drop("threshold")


def _merge_into_parents(parents: DataFrame) -> DataFrame:
    """Merge tags along their strongest edges, separately for each value of ``threshold``."""
    paths = resolve_roots(filter_uncut_edges(parents), ["threshold"])
    renamed = paths.withColumnsRenamed(
        {"src": "tag", "dst": "parent", "root": "canonical_tag"}
    )
    return renamed.select(
        "threshold", "tag", "parent", "canonical_tag", "hops", "strength"
    )


@keeps_only_result
def merge_by_usage(
    item_tags: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Build the ``tag, canonical_tag`` mapping from tag co-occurrence on items."""
    edges = SimilarityGraph(item_tags, threshold).merge_edges()
    return merge_tags(edges, threshold).select("tag", "canonical_tag")


def merge_by_usage_and_spelling(
    item_tags: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Build a mapping that also merges typos, with the ``evidence`` for each tag's parent edge."""
    usage_graph = SimilarityGraph(item_tags, threshold)
    spelling_edges = materialize(fuzzy_pairs(item_tags).select("src", "dst", "sim"))
    merged = merge_tags(usage_graph.merge_edges().union(spelling_edges), threshold)
    parent_edges = merged.withColumnsRenamed({"tag": "src", "parent": "dst"})
    evidence = F.when(F.isnull("sim"), "usage").when(F.col("by_usage"), "both")
    return (
        usage_graph.has_edge(parent_edges, "by_usage")
        .join(spelling_edges, ["src", "dst"], "left")
        .select("src", "canonical_tag", evidence.otherwise("spelling"))
        .toDF("tag", "canonical_tag", "evidence")
    )


def build_tag_clusters(mapping: DataFrame) -> DataFrame:
    """Return each canonical tag with the count and sorted list of the tags merged into it."""
    return mapping.groupBy("canonical_tag").agg(
        F.count("*").alias("n_members"),
        F.sort_array(F.collect_list("tag")).alias("members"),
    )


def sweep_thresholds(item_tags: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Count the edges, merges and remaining tags at each threshold.

    One similarity search is enough: a tag's strongest edge is the same at every threshold it exceeds.
    """
    graph = SimilarityGraph(item_tags, min(thresholds))
    threshold_col = F.explode(F.lit(list(thresholds))).alias("threshold")
    parents = select_strongest_edges(graph.merge_edges()).select("*", threshold_col)
    merge_stats = (
        _merge_into_parents(parents.where(round_score("sim") > F.col("threshold")))
        .groupBy("threshold", "canonical_tag")
        .count()
        .groupBy("threshold")
        .agg(
            F.sum("count").alias("n_merged"),
            F.count("*").alias("n_clusters"),
            F.max("count").alias("max_members"),
        )
    )
    return (
        item_tags.sparkSession.range(1)
        .select(threshold_col)
        .join(graph.count_edges(thresholds), "threshold", "left")
        .join(merge_stats, "threshold", "left")
        .fillna(0)
        .withColumn("n_tags_left", graph.count_tags() - F.col("n_merged"))
    )
