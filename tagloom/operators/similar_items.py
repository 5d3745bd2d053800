"""Item-to-item similarity based on shared tags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.scores import jaccard
from tagloom.operators.overlap import (
    SetIndex,
    symmetrize_overlaps,
    generate_candidate_pairs,
    min_overlap_for_fraction,
    summary,
)
from tagloom.operators.ranking import top_k_per_group
from tagloom.sources.scratch import materialize

# Items with at most this many frequent tags are matched by enumerating subsets of those tags.
MAX_SUBSET_TAGS = 10


def find_similar_items(
    item_tags: DataFrame, k: int = 10, min_jaccard: float = 0.5
) -> DataFrame:
    """Return each item's exact top ``k`` matches by the Jaccard similarity of their tag sets.

    Millions of items may share the same two or three frequent tags, leaving too many pairs above
    the threshold to enumerate. Only pairs that can reach an item's top ``k`` are generated.
    """

    def is_similar(n_left: Column, n_right: Column, n_shared: Column) -> Column:
        return jaccard(n_left, n_right, n_shared) >= min_jaccard

    def generate_candidates(items: DataFrame) -> DataFrame:
        min_overlap = min_overlap_for_fraction(min_jaccard)
        items = items.where(F.col("n_crowded") >= min_overlap)
        large_items = items.where(F.col("size") > min_jaccard * MAX_SUBSET_TAGS)
        subset_pairs = _subset_candidates(index, items, min_overlap, k)
        return subset_pairs.union(
            _prefix_candidates(index, large_items, min_overlap, k)
        )

    index = SetIndex(item_tags, "item_id", "tag")
    matches = symmetrize_overlaps(
        index.overlaps(index.sets, generate_candidates, is_similar)
    ).select(
        F.col("one").alias("item_id"),
        F.col("other").alias("other_item_id"),
        F.col("n_both").alias("n_shared"),
        jaccard(F.col("n_one"), F.col("n_other"), F.col("n_both")).alias("jaccard"),
    )
    sort_order = [F.desc("jaccard"), F.desc("n_shared"), "other_item_id"]
    top = top_k_per_group(matches, ["item_id"], sort_order, k)
    return top.select("item_id", "pos", "other_item_id", "n_shared", "jaccard")


def _subset_candidates(
    index: SetIndex, items: DataFrame, min_overlap: Column, k: int
) -> DataFrame:
    """Generate candidate pairs among items with few frequent tags.

    Of all items containing a given tag subset, the ``k + 1`` with the fewest tags outrank any
    other item that shares only that subset, so they are the subset's only candidate matches.
    """
    tag_subset = F.filter(
        "crowded", lambda _, position: F.bit_get("mask", position) == 1
    )
    subsets = materialize(
        index.crowded_members(items.where(F.col("n_crowded") <= MAX_SUBSET_TAGS))
        .groupBy("set_id", "size", "n_crowded")
        .agg(F.sort_array(F.collect_list("member")).alias("crowded"))
        .withColumn(
            "mask", F.explode(F.expr("sequence(1, shiftleft(1, size(crowded)) - 1)"))
        )
        .where(F.bit_count("mask") >= min_overlap)
        .select(F.to_json(tag_subset).alias("place"), summary().alias("set"))
    )
    smallest_sets = top_k_per_group(
        subsets, ["place"], ["set.size", "set.set_id"], k + 1
    )
    return generate_candidate_pairs(subsets, materialize(smallest_sets.drop("pos")))


def _prefix_candidates(
    index: SetIndex, items: DataFrame, min_overlap: Column, k: int
) -> DataFrame:
    """Prefix-filter the pairs in which an item has too many frequent tags to enumerate subsets.

    Among items with identical tag sets, only the first ``k + 1`` can be selected as a match.
    """
    exceeds_subset_limit = F.col("set.n_crowded") > MAX_SUBSET_TAGS
    eligible_items = top_k_per_group(items, ["fingerprint"], ["set_id"], k + 1)
    query_prefixes = index.crowded_prefixes(items, min_overlap)
    match_prefixes = materialize(index.crowded_prefixes(eligible_items, min_overlap))
    return generate_candidate_pairs(
        query_prefixes.where(exceeds_subset_limit), match_prefixes
    ).union(
        generate_candidate_pairs(
            query_prefixes.where(~exceeds_subset_limit),
            match_prefixes.where(exceeds_subset_limit),
        )
    )
