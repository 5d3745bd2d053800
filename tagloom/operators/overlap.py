"""Exact set overlap that avoids a quadratic self-join on high-frequency members.

A set is a tag and its members are items, or vice versa. A self-join on the member is cheap for
almost all members, but quadratic for a few *hot* ones, such as an item with a million distinct tags
or a tag on a third of the catalogue. Hot (``crowded``) and cold (``quiet``) members are therefore
handled separately:

* Pairs that share a cold member are found and counted by a join.
* Pairs that share only hot members come from candidate generation. Each search supplies a rule that
  yields few candidates and no false negatives, such as the prefix filter of Bayardo, Ma and
  Srikant (2007).

The hot members of all sets are stored in a separate table, however many there are. A pair's count
is completed by looking up one set's hot members among those of the other.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.hashing import set_fingerprint
from tagloom.operators.ranking import add_group_row_numbers
from tagloom.operators.skew import (
    HotKeys,
    fan_out_join,
    lookup,
    materialize_groups,
    tiled_join,
)
from tagloom.sources.scratch import materialize, materialize_with_metrics
from tagloom.tuning import CROWD_SIZE, HOT_KEY_ROWS, TILE_ROWS

# Whether to keep a pair, given both set sizes and their overlap.
# Must be monotonic: more overlap must never cause a pair to be rejected.
PairPredicate = Callable[[Column, Column, Column], Column]

# Maps the sets to candidate pairs ``one, other`` of set summaries, to be counted on hot members.
CandidateGenerator = Callable[[DataFrame], DataFrame]

_PAIR_COLUMNS = ["one", "other", "n_one", "n_other"]


def every_pair(size: Column, other_size: Column, n_both: Column) -> Column:
    """A ``PairPredicate`` that accepts any non-zero overlap."""
    return n_both > 0


def min_overlap_for_fraction(fraction: float) -> Column:
    """Return the smallest overlap covering ``fraction`` of a set, biased low to allow for float error."""
    return F.greatest(F.ceil(F.col("size") * (fraction * (1 - 1e-9))), F.lit(1))


def summary() -> Column:
    """Return a struct of the ``SetIndex.sets`` columns needed to compute a pair's overlap."""
    return F.struct("set_id", "size", "n_crowded")


def generate_candidate_pairs(
    left_postings: DataFrame, right_postings: DataFrame
) -> DataFrame:
    """Join two ``place, set`` tables on the blocking key ``place`` to produce candidate pairs."""
    left = left_postings.toDF("place", "one")
    right = right_postings.toDF("place", "other")
    return tiled_join(left, right, "place", ("one", "other")).drop("place")


def symmetrize_overlaps(overlaps: DataFrame) -> DataFrame:
    """Emit each row of ``SetIndex.overlaps`` in both directions, in a single pass."""
    column_swaps = {
        "one": "other",
        "other": "one",
        "n_one": "n_other",
        "n_other": "n_one",
    }
    reversed_pair = F.struct(
        *[F.col(source).alias(name) for name, source in column_swaps.items()]
    )
    return overlaps.select(
        F.inline(F.array(F.struct(*column_swaps), reversed_pair)), "n_both"
    )


class SetIndex:
    """An index of sets, built from distinct rows of a set column and a member column.

    ``sets`` has one row per set: ``set_id``, ``size`` and a ``fingerprint`` shared by equal sets.
    ``n_crowded`` and ``crowded_fingerprint`` are the size and fingerprint of its hot members only.
    """

    def __init__(self, postings: DataFrame, set_column: str, member_column: str):
        postings = postings.select(set_column, member_column).toDF("set_id", "member")
        hot_threshold = CROWD_SIZE.of(postings)
        n_sets = F.col("n_rows")
        member_counts, (self.n_members, n_hot_pairs) = materialize_with_metrics(
            postings.groupBy("member").agg(F.count("*").alias("n_rows")),
            F.count("*"),
            F.sum(F.when(n_sets > hot_threshold, F.pow(n_sets, 2))),
        )
        # If the pairs from all hot members fit in one tile, joining them is cheaper than pruning.
        if (n_hot_pairs or 0) > TILE_ROWS.of(postings) ** 2:
            self._crowds = HotKeys.from_counts(member_counts, ["member"], hot_threshold)
            flagged_postings = self._crowds.join(
                postings, "left", n_sets.alias("crowd")
            )
        else:
            self._crowds = HotKeys(["member"], hot_threshold)
            flagged_postings = postings.withColumn("crowd", F.lit(None).cast("bigint"))
        self.quiet_postings = self._crowds.cold(postings)

        is_hot = F.isnotnull("crowd")
        sets = flagged_postings.groupBy("set_id").agg(
            F.count("*").alias("n_rows"),
            set_fingerprint("member").alias("fingerprint"),
            F.count_if(is_hot).alias("n_crowded"),
            set_fingerprint("member", only=is_hot).alias("crowded_fingerprint"),
        )
        sets, self._large_sets = materialize_groups(sets, ["set_id"])
        self.sets = sets.withColumnRenamed("n_rows", "size")
        if self._crowds:
            order_by = ["crowd", "member"]
            ranked = add_group_row_numbers(
                flagged_postings.where(is_hot), ["set_id"], order_by, self._large_sets
            )
            self._crowded_postings = materialize(
                ranked.select("set_id", "member", "pos")
            )

    @property
    def has_crowds(self) -> bool:
        """Whether any member is treated as hot."""
        return bool(self._crowds)

    def crowded_members(self, sets: DataFrame) -> DataFrame:
        """Return one row per set and hot ``member``, with ``pos`` ranking by ascending frequency."""
        sizes = sets.select("set_id", "size", "n_crowded").where(F.col("n_crowded") > 0)
        return self._large_sets.lookup(self._crowded_postings, sizes)

    def crowded_prefixes(self, sets: DataFrame, min_overlap: Column) -> DataFrame:
        """Return postings for each set's hot members, except the ``min_overlap - 1`` most frequent.

        If two sets share ``min_overlap`` hot members, the least frequent one is in both prefixes.
        """
        members = self.crowded_members(sets)
        prefixes = members.where(F.col("pos") <= F.col("n_crowded") - min_overlap + 1)
        return prefixes.select(F.col("member").alias("place"), summary().alias("set"))

    def overlaps(
        self,
        sets: DataFrame,
        candidate_generator: CandidateGenerator,
        predicate: PairPredicate,
    ) -> DataFrame:
        """Compute the overlap of the pairs of ``sets`` that satisfy ``predicate``.

        Only pairs that share a cold member or come from ``candidate_generator`` are considered.
        Returns ``one, other, n_one, n_other, n_both``, each pair once with ``one < other``.
        """
        candidates = self._quiet_meetings(sets).withColumn("n_quiet", F.lit(1))
        if self.has_crowds:
            ordered_pair = F.least("one", "other"), F.greatest("one", "other")
            candidates = candidates.union(
                candidate_generator(sets).select(*ordered_pair, F.lit(0))
            )

        sizes = (F.col("n_one"), F.col("n_other"))
        n_both = F.col("n_both")
        summary_fields = ["one.set_id", "other.set_id", "one.size", "other.size"]
        summary_fields += ["one.n_crowded", "other.n_crowded"]
        hot_count_cols = ["one_crowded", "other_crowded"]
        pair_counts = (
            candidates.select(*summary_fields, "n_quiet")
            .toDF(*_PAIR_COLUMNS, *hot_count_cols, "n_quiet")
            .where((F.col("one") < F.col("other")) & predicate(*sizes, F.least(*sizes)))
            .groupBy(*_PAIR_COLUMNS, *hot_count_cols)
            .agg(F.sum("n_quiet").alias("n_both"))
            .where(
                predicate(*sizes, F.least(n_both + F.least(*hot_count_cols), *sizes))
            )
        )
        if self.has_crowds:
            pair_counts = self._add_crowded_overlap(pair_counts).where(
                predicate(*sizes, n_both)
            )
        return pair_counts.select(*_PAIR_COLUMNS, "n_both")

    def _quiet_meetings(self, sets: DataFrame) -> DataFrame:
        summaries = sets.select("set_id", summary().alias("set"))
        postings = self._large_sets.lookup(self.quiet_postings, summaries).select(
            "member", "set"
        )
        left = postings.toDF("member", "one")
        right = postings.toDF("member", "other")
        return fan_out_join(left, right, ["member"]).drop("member")

    def _add_crowded_overlap(self, pairs: DataFrame) -> DataFrame:
        """Add shared hot members to ``n_both``, probing from the set that has fewer of them."""
        one_has_fewer = F.col("one_crowded") <= F.col("other_crowded")
        side_cols = {
            "shorter": F.when(one_has_fewer, F.col("one")).otherwise(F.col("other")),
            "longer": F.when(one_has_fewer, F.col("other")).otherwise(F.col("one")),
        }
        n_probes = F.least("one_crowded", "other_crowded")
        pairs, (total_probes,) = materialize_with_metrics(
            pairs.withColumns(side_cols), F.sum(n_probes)
        )
        shorter_postings = self._crowded_postings.toDF("shorter", "member", "pos")
        longer_postings = self._crowded_postings.toDF("longer", "member", "at")
        if (total_probes or 0) > HOT_KEY_ROWS.of(pairs):
            probes = materialize(
                tiled_join(pairs, shorter_postings, "shorter", ("longer", "member"))
            )
            probe_results = lookup(
                probes, longer_postings, ["longer", "member"], "left"
            )
        else:
            probe_results = pairs.join(shorter_postings, "shorter").join(
                longer_postings, ["longer", "member"], "left"
            )
        pair_counts = probe_results.groupBy(*_PAIR_COLUMNS).agg(
            (F.max("n_both") + F.count("at")).alias("n_both")
        )
        return pair_counts.union(
            pairs.where(n_probes == 0).select(*pair_counts.columns)
        )
