"""Tag co-occurrence counts, frequent pairs, association rules and tag suggestions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.text import orient_edge, tag_sort_key
from tagloom.operators.overlap import (
    SetIndex,
    symmetrize_overlaps,
    generate_candidate_pairs,
    min_overlap_for_fraction,
)
from tagloom.operators.ranking import first_per_group
from tagloom.operators.skew import tiled_join, with_group_totals
from tagloom.sources.scratch import materialize


def count_tag_pairs(item_tags: DataFrame) -> DataFrame:
    """Return ``src, dst, n_src, n_dst, n_both`` for every pair of tags that share an item.

    The output is quadratic in the number of tags per item, so heavily tagged items are split
    across tasks. Operators that need only a subset of the pairs avoid building this table.
    """
    with_counts = materialize(
        with_group_totals(item_tags, "tag").select("item_id", "tag", "n_rows")
    )
    src = with_counts.toDF("item_id", "src", "n_src")
    dst = with_counts.toDF("item_id", "dst", "n_dst")
    return (
        tiled_join(src, dst, "item_id", ("src", "dst"))
        .where(tag_sort_key("src") > tag_sort_key("dst"))
        .groupBy("src", "dst", "n_src", "n_dst")
        .agg(F.count("*").alias("n_both"))
    )


def join_common_items(pairs: DataFrame, item_tags: DataFrame) -> DataFrame:
    """Join each ``src, dst`` row to every ``item_id`` that has both tags.

    Cost scales with the item count of ``src``, so it should be the rarer tag if they differ widely.
    """
    postings = item_tags.select("tag", "item_id")
    src_items = tiled_join(
        pairs, postings.toDF("src", "item_id"), "src", ("dst", "item_id")
    )
    return src_items.join(
        postings.toDF("dst", "item_id"), ["dst", "item_id"], "left_semi"
    )


def count_common_items(pairs: DataFrame, item_tags: DataFrame) -> DataFrame:
    """Add ``n_both``, the number of items that have both tags, to distinct ``src, dst`` rows."""
    common_items = join_common_items(pairs.select("src", "dst"), item_tags)
    counts = common_items.groupBy("src", "dst").agg(F.count("*").alias("n_both"))
    return pairs.join(counts, ["src", "dst"], "left").fillna(0, "n_both")


def collect_shared_items(pairs: DataFrame, item_tags: DataFrame) -> DataFrame:
    """Collect the sorted ids of the items that have both tags, omitting pairs with none."""
    item_ids = F.sort_array(F.collect_list("item_id"))
    return (
        join_common_items(pairs.select("src", "dst"), item_tags)
        .groupBy("src", "dst")
        .agg(F.count("*").alias("n_both"), item_ids.alias("item_ids"))
    )


def find_frequent_pairs(item_tags: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return tag pairs that co-occur on at least ``min_support`` of all items, with ``n_both``.

    Only tags that individually meet the minimum support are paired, which prunes the long tail.
    """
    index = SetIndex(item_tags, "tag", "item_id")
    min_items = math.ceil(min_support * index.n_members * (1 - 1e-12))

    def find_prefix_candidates(tags: DataFrame) -> DataFrame:
        prefixes = index.crowded_prefixes(tags, F.lit(min_items))
        return generate_candidate_pairs(prefixes, prefixes)

    frequent_tags = index.sets.where(F.col("size") >= min_items)
    pairs = index.overlaps(
        frequent_tags, find_prefix_candidates, lambda _, __, n_both: n_both >= min_items
    )
    return pairs.select(*orient_edge("one", "other"), "n_both")


def mine_association_rules(
    item_tags: DataFrame, min_items: int, min_confidence: float
) -> DataFrame:
    """Mine rules from antecedent ``known`` to consequent ``implied``, with ``n_both, confidence``."""

    def holds_in_either_direction(
        n_left: Column, n_right: Column, n_both: Column
    ) -> Column:
        return (n_both >= min_items) & (
            n_both / F.least(n_left, n_right) >= min_confidence
        )

    def find_prefix_candidates(tags: DataFrame) -> DataFrame:
        min_overlap = F.greatest(
            min_overlap_for_fraction(min_confidence), F.lit(min_items)
        )
        antecedent_prefixes = index.crowded_prefixes(tags, min_overlap)
        return generate_candidate_pairs(
            antecedent_prefixes, index.crowded_prefixes(tags, F.lit(min_items))
        )

    index = SetIndex(item_tags, "tag", "item_id")
    frequent_tags = index.sets.where(F.col("size") >= min_items)
    return (
        symmetrize_overlaps(
            index.overlaps(
                frequent_tags, find_prefix_candidates, holds_in_either_direction
            )
        )
        .select(
            F.col("one").alias("known"),
            F.col("other").alias("implied"),
            "n_both",
            (F.col("n_both") / F.col("n_one")).alias("confidence"),
        )
        .where(F.col("confidence") >= min_confidence)
    )


def suggest_tags(
    item_tags: DataFrame, min_items: int = 2, min_confidence: float = 0.5
) -> DataFrame:
    """Suggest missing tags implied by an item's existing tags, each with its strongest rule."""
    rules = mine_association_rules(item_tags, min_items, min_confidence)
    # Rules with confidence 1 yield no suggestions: every matching item already has the tag.
    rules = materialize(rules.where(F.col("confidence") < 1))
    existing_tags = item_tags.select("item_id", F.col("tag").alias("known"))
    candidates = tiled_join(existing_tags, rules, "known", ("item_id", "implied"))
    rule_order = [F.desc("confidence"), F.desc("n_both"), "known"]
    return (
        first_per_group(candidates, ["item_id", "implied"], rule_order)
        .withColumnsRenamed({"implied": "tag", "known": "because_of"})
        .join(item_tags, ["item_id", "tag"], "left_anti")
        .select("item_id", "tag", "because_of", "n_both", "confidence")
    )
