"""Prefix filtering to split large groups of overlapping sets, such as pages from one template.

Shingles are ordered by ascending frequency. Two sets can share only their first common shingle and
those after it, so its position in either set gives an upper bound on their similarity. Template
shingles sort last, so they only link pages with little unique text. The filter has no false
negatives: two sets that meet the threshold always end up in the same group.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.llm.linking import connected_components
from tagloom.llm.ragged import Ragged
from tagloom.llm.tasks import Columns, map_texts
from tagloom.operators.skew import materialize_groups, with_group_totals
from tagloom.sources.scratch import keeps_only_result, materialize

_SHINGLE_BYTES = 8


@keeps_only_result
def group_by_rare_shingles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``group, node`` for ``node, payload`` rows, each payload a set of 64-bit hashes.

    Sets whose Jaccard similarity meets ``threshold`` are assigned to the same group, identified by
    the node of its smallest set. Sets with no candidate match may be omitted.
    """
    sets = materialize(sets.select("payload", "node"))
    prefixes = materialize(_select_prefix_shingles(sets, threshold))
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.count("*").alias("n_rows"),
        F.min("size").alias("least_size"),
        F.max("largest_partner").alias("most_size"),
        F.min_by("node", "size").alias("smallest"),
    )
    shingle_stats, hot_keys = materialize_groups(
        shingle_stats.where(F.col("n_rows") > 1), ["shingle"]
    )
    size_filter = "least_size <= largest_partner AND size <= most_size"
    edges = (
        hot_keys.lookup(prefixes, shingle_stats)
        .where(size_filter)
        .select("node", "smallest")
    )

    sizes = sets.select("node", F.octet_length("payload").alias("size"))
    members = materialize(connected_components(edges).join(sizes, "node"))
    labelled = with_group_totals(
        members, "component", F.min_by("node", "size").alias("group")
    )
    return labelled.select("group", "node")


def _list_shingles(payloads: Ragged, nodes: pa.Array) -> Columns:
    sets = Ragged(payloads.values.view(np.int64), payloads.offsets // _SHINGLE_BYTES)
    set_indices = sets.owners()
    return sets.values, nodes.take(set_indices), sets.lengths[set_indices]


def _select_prefix_shingles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Select each set's prefix: the shingles that could be the first shared with a similar set.

    ``largest_partner`` is the maximum size of the other set if that shingle is the first shared.
    """
    shingles = map_texts(
        sets, _list_shingles, "shingle bigint, node bigint, size bigint"
    )
    counts = shingles.groupBy("shingle").agg(F.count("*").alias("n_rows"))
    shared_counts, hot_keys = materialize_groups(
        counts.where(F.col("n_rows") > 1), ["shingle"]
    )

    by_frequency_desc = Window.partitionBy("node").orderBy(F.desc("n_rows"), "shingle")
    max_overlap = F.row_number().over(by_frequency_desc).cast("bigint")
    numerator, denominator = threshold.as_integer_ratio()
    max_partner_size = F.floor(
        max_overlap * (numerator + denominator) / numerator
    ) - F.col("size")
    return (
        hot_keys.lookup(shingles, shared_counts)
        .select("shingle", "node", "size", max_partner_size.alias("largest_partner"))
        .where(F.col("largest_partner") * denominator >= F.col("size") * numerator)
    )
