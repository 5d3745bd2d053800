"""Fuzzy tag matching: generate candidates with equi-joins and verify them by edit distance."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.text import tag_sort_key
from tagloom.operators.cooccurrence import count_common_items
from tagloom.operators.ranking import first_per_group
from tagloom.operators.skew import HotKeys, lookup_columns, tiled_join
from tagloom.operators.vocabulary import compute_tag_totals
from tagloom.sources.scratch import materialize
from tagloom.tuning import CROWD_SIZE, repartition_without_coalescing

MAX_SHORT_LENGTH = 10
MAX_EDIT_RATIO = 0.4


def _distinct_tags(tags: DataFrame) -> DataFrame:
    return repartition_without_coalescing(
        tags.select("tag").distinct(), F.xxhash64("tag")
    )


def filter_short_tags(tags: DataFrame, max_length: int = MAX_SHORT_LENGTH) -> DataFrame:
    """Return the distinct tags of at most ``max_length`` code points."""
    return _distinct_tags(tags.where(F.length("tag") <= max_length))


def _join_and_verify_pairs(keyed_tags: DataFrame, max_edits: Column) -> DataFrame:
    """Self-join ``key, tag, as_src`` rows on ``key`` and keep the pairs within ``max_edits``."""
    src = keyed_tags.where("as_src").select("key", F.col("tag").alias("src"))
    dst = keyed_tags.select("key", F.col("tag").alias("dst"))
    # With a threshold, levenshtein stops early and returns -1 if the distance exceeds it.
    distance = F.call_function("levenshtein", F.col("src"), F.col("dst"), max_edits)
    return (
        tiled_join(src, dst, "key", ("src", "dst"))
        .where(tag_sort_key("src") > tag_sort_key("dst"))
        .where(distance > 0)
        .select("src", "dst")
        .distinct()
        .withColumn("distance", distance)
        .withColumn("sim", 1 - F.col("distance") / F.length("src"))
    )


def fuzzy_pairs(
    tags: DataFrame,
    max_length: int = MAX_SHORT_LENGTH,
    max_ratio: float = MAX_EDIT_RATIO,
) -> DataFrame:
    """Find all short tag pairs whose edit distance is below ``max_ratio`` of the longer length.

    A tag of length ``n`` within ``k`` edits of a shorter one shares a subsequence of ``n - k``
    characters with it, so tags are joined on their deletion neighbourhoods (Bocek, Hunt and
    Stiller, 2007). The number of join keys grows quickly with tag length; use ``typo_pairs`` for
    longer tags.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError(f"max_ratio must be above 0 and at most 1, not {max_ratio}")
    lengths = range(max_length + 1)
    edit_limits = [
        max(math.ceil(Fraction(str(max_ratio)) * length) - 1, 0) for length in lengths
    ]
    src_key_lengths = [length - edit_limits[length] for length in lengths]
    key_lengths = [
        sorted({n for n in src_key_lengths[length:] if n <= length})
        for length in lengths
    ]

    keyed_tags = filter_short_tags(tags, max_length).select(
        "tag",
        F.col("tag").alias("key"),
        F.lit(1).alias("position"),
        F.explode(F.lit(key_lengths)[F.length("tag")]).alias("key_length"),
    )
    for _ in range(max(edit_limits)):
        keyed_tags = _delete_one_character(keyed_tags)
    is_src = F.col("key_length") == F.lit(src_key_lengths)[F.length("tag")]
    keyed_tags = keyed_tags.select(
        F.xxhash64("key").alias("key"), "tag", is_src.alias("as_src")
    )
    return _join_and_verify_pairs(
        materialize(keyed_tags), F.lit(edit_limits)[F.length("src")]
    )


def _delete_one_character(keyed_tags: DataFrame) -> DataFrame:
    """Expand keys longer than ``key_length`` into their one-character deletions, left to right."""
    is_too_long = F.length("key") > F.col("key_length")
    positions = F.when(is_too_long, F.sequence("position", F.col("key_length") + 1))
    shortened_key = F.overlay("key", F.lit(""), "position", 1)
    exploded = keyed_tags.withColumn("position", F.explode_outer(positions))
    return exploded.withColumn("key", F.coalesce(shortened_key, "key"))


def typo_pairs(
    tags: DataFrame, min_length: int = MAX_SHORT_LENGTH + 1, max_edits: int = 2
) -> DataFrame:
    """Find all pairs within ``max_edits`` whose longer tag has at least ``min_length`` code points.

    If the longer tag is split into ``max_edits + 1`` segments, at least one appears unchanged at
    nearly the same position in the other tag (Li, Deng, Wang and Feng, 2011). When a segment is a
    hot key, as with phrases that share a prefix, the remainder of those tags is split again.
    """
    length = F.length("tag")
    keyed_tags = (
        _distinct_tags(tags.where(length + max_edits >= min_length))
        .withColumn("span", F.explode(F.sequence(length, length + max_edits)))
        .where(F.col("span") >= min_length)
        .withColumns(
            {
                "key": F.xxhash64("span"),
                "rest": F.col("tag"),
                "as_src": F.col("span") == length,
            }
        )
    )
    cold_dfs = []
    while True:
        keyed_tags = materialize(_move_segment_to_key(keyed_tags, max_edits))
        splittable = keyed_tags.where(F.col("as_src") & (F.col("span") > max_edits))
        hot_keys = HotKeys.find(splittable, ["key"], CROWD_SIZE.of(keyed_tags))
        cold_dfs.append(hot_keys.cold(keyed_tags))
        if not hot_keys:
            return _join_and_verify_pairs(
                reduce(DataFrame.unionByName, cold_dfs), F.lit(max_edits)
            )
        keyed_tags = hot_keys.hot(keyed_tags)


def _move_segment_to_key(keyed_tags: DataFrame, max_edits: int) -> DataFrame:
    """Emit a row per candidate segment and shift, moving the segment from ``rest`` into ``key``.

    ``span`` is the length of ``rest`` in the longer tag of the pair.
    """
    part = F.col("part")
    shift = F.col("shift")
    span = F.col("span")
    begin, end = [
        F.floor(span * boundary / (max_edits + 1)).cast("int")
        for boundary in (part, part + 1)
    ]
    start, width = begin + shift + 1, end - begin
    edits_after = F.abs(F.length("rest") - span - shift)
    return (
        keyed_tags.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
        .withColumn("shift", F.explode(F.sequence(-part, part)))
        .where(
            (edits_after <= max_edits - part)
            & (start >= 1)
            & (end + shift <= F.length("rest"))
        )
        .select(
            F.xxhash64("key", "part", F.col("rest").substr(start, width)).alias("key"),
            "tag",
            (F.col("as_src") & (shift == 0)).alias("as_src"),
            F.overlay("rest", F.lit(""), start, width).alias("rest"),
            (span - width).alias("span"),
        )
    )


def suggest_spelling_corrections(item_tags: DataFrame) -> DataFrame:
    """Suggest the closest more frequent spelling of each short tag and count their shared items."""
    totals = materialize(compute_tag_totals(item_tags).select("tag", "n_occurrences"))
    src, dst = [
        F.struct(F.col(f"n_{side}").alias("n"), F.col(side).alias("tag"))
        for side in ("src", "dst")
    ]
    less_frequent = F.least(src, dst)
    more_frequent = F.greatest(src, dst)
    totals_by_side = {side: totals.toDF(side, f"n_{side}") for side in ("src", "dst")}
    candidates = (
        lookup_columns(fuzzy_pairs(totals), totals_by_side)
        .where(F.col("n_src") != F.col("n_dst"))
        .select(
            less_frequent["tag"],
            more_frequent["tag"],
            "distance",
            less_frequent["n"],
            more_frequent["n"],
        )
        .toDF("src", "dst", "distance", "n_tag", "n_suggestion")
    )
    best_matches = first_per_group(
        candidates, ["src"], ["distance", F.desc("n_suggestion"), "dst"]
    )
    suggestions = count_common_items(materialize(best_matches), item_tags)
    return suggestions.withColumnsRenamed({"src": "tag", "dst": "suggestion"})
