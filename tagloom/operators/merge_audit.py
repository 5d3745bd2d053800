"""Evaluate automatic tag merging against known synonym pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.scores import round_score, single_cell_nmi
from tagloom.functions.text import orient_edge
from tagloom.operators.cooccurrence import count_common_items
from tagloom.operators.similarity import DEFAULT_THRESHOLD
from tagloom.operators.skew import lookup_columns
from tagloom.operators.vocabulary import count_items, compute_tag_totals
from tagloom.sources.scratch import materialize


def audit_merges(
    synonyms: DataFrame,
    item_tags: DataFrame,
    mapping: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return ``src, dst, src_canonical, dst_canonical, n_both, sim, outcome`` per synonym pair.

    ``synonyms`` has ``tag, preferred_tag``. Pairs of different tags are deduplicated regardless of
    direction, without normalizing their spelling. ``mapping`` must have been built from the unmerged
    ``item_tags`` at the same threshold. The outcome is the first of these that applies:

    ==================  ====================================================================
    ``unused``          one of the tags is on no item, and so has no canonical tag
    ``merged``          both have the same canonical tag
    ``no_shared_item``  the tags never co-occur, so usage provides no evidence
    ``weak``            they co-occur, but their score does not exceed the threshold
    ``split``           they are similar, but a stronger edge or a cut chain separates them
    ==================  ====================================================================

    Co-occurrences are counted only for the listed pairs, using the items of each pair's rarer tag.
    """
    valid_synonyms = synonyms.where(F.col("tag") != F.col("preferred_tag"))
    pairs = (
        valid_synonyms.select(*orient_edge("tag", "preferred_tag"))
        .distinct()
        .toDF("one", "other")
    )
    tag_stats = compute_tag_totals(item_tags).join(mapping, "tag", "left")
    canonical = F.coalesce("canonical_tag", "tag").alias("canonical")
    tag_stats = materialize(tag_stats.select("tag", "n_items", canonical))
    stats_by_side = {
        side: tag_stats.toDF(side, f"n_{side}", f"{side}_canonical")
        for side in pairs.columns
    }

    one_is_rarer = F.col("n_one") <= F.col("n_other")
    rarer_first = F.when(one_is_rarer, F.array("one", "other")).otherwise(
        F.array("other", "one")
    )
    pair_stats = lookup_columns(pairs, stats_by_side, "left")
    pair_stats = materialize(
        pair_stats.withColumns({"src": rarer_first[0], "dst": rarer_first[1]})
    )
    both_used = F.isnotnull("n_one") & F.isnotnull("n_other")
    n_both = F.col("n_both")
    unused_pairs = pair_stats.where(~both_used).withColumn("n_both", F.lit(0))
    pair_counts = count_common_items(
        pair_stats.where(both_used), item_tags
    ).unionByName(unused_pairs)

    score = single_cell_nmi(
        F.col("n_one"), F.col("n_other"), n_both, count_items(item_tags)
    )
    outcome = (
        F.when(~both_used, "unused")
        .when(F.col("one_canonical") == F.col("other_canonical"), "merged")
        .when(n_both == 0, "no_shared_item")
        .when(round_score(score) > threshold, "split")
        .otherwise("weak")
    )
    tag_cols = "one", "other", "one_canonical", "other_canonical"
    audited = pair_counts.select(*tag_cols, n_both, F.when(n_both > 0, score), outcome)
    return audited.toDF(
        "src", "dst", "src_canonical", "dst_canonical", "n_both", "sim", "outcome"
    )
