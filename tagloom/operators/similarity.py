"""Tag-to-tag similarity based on co-occurrence on the same items.

Candidate pruning relies on ``single_cell_nmi`` being bounded above by the Dice coefficient
``2c / (a + b)`` of the two item sets. A score threshold thus implies a minimum overlap for each set.
"""

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.hashing import hash_salt, count_salt_buckets, explode_salts
from tagloom.functions.scores import round_score, single_cell_nmi
from tagloom.functions.text import orient_edge, shortest_tag
from tagloom.operators.cooccurrence import count_common_items
from tagloom.operators.overlap import (
    PairPredicate,
    SetIndex,
    symmetrize_overlaps,
    every_pair,
    generate_candidate_pairs,
    summary,
)
from tagloom.operators.ranking import top_k_per_group
from tagloom.operators.skew import fan_out_join, lookup_columns, materialize_groups
from tagloom.sources.scratch import materialize
from tagloom.tuning import CROWD_SIZE

DEFAULT_THRESHOLD = 0.6


def validate_threshold(threshold: float) -> None:
    """Reject thresholds outside (0, 1], which would match unrelated tags or no tags at all."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )


def _dice_exceeds(threshold: float) -> PairPredicate:
    return (
        lambda n_left, n_right, n_shared: 2 * n_shared > (n_left + n_right) * threshold
    )


def _min_overlap_exceeding(fraction: float) -> Column:
    return F.floor(F.col("size") * fraction) + 1


def _nmi_score(n_items: int) -> Column:
    return single_cell_nmi(
        F.col("n_one"), F.col("n_other"), F.col("n_both"), n_items
    ).alias("sim")


class SimilarityGraph:
    """Graph of the tag pairs that score strictly above a threshold.

    Tags with identical item sets are duplicates (``n_twins`` counts them): they score 1 with each
    other and identically against every other tag. All single-use tags of an item are duplicates,
    so most edges come from such groups. The graph stores only the edges between representatives
    (``leader``, the shortest tag of each group) and expands the rest on demand.
    """

    def __init__(self, item_tags: DataFrame, threshold: float = DEFAULT_THRESHOLD):
        validate_threshold(threshold)
        self.threshold = threshold
        self._item_tags = item_tags
        self._index = SetIndex(item_tags, "tag", "item_id")
        self._n_items = self._index.n_members
        groups = self._index.sets.groupBy("fingerprint", "size", "n_crowded").agg(
            shortest_tag("set_id").alias("set_id"), F.count("*").alias("n_rows")
        )
        groups, self._large_groups = materialize_groups(groups, ["fingerprint", "size"])
        self._leaders = groups.withColumnRenamed("n_rows", "n_twins")

    def edges(self) -> DataFrame:
        """Return every similar pair as ``src, dst, sim``, directed toward the shorter tag.

        Groups are salted into buckets to spread a large group's edges across many tasks.
        """
        bucket_size = CROWD_SIZE.of(self._leaders)
        buckets = (
            self._twins()
            .groupBy(
                "leader", hash_salt(count_salt_buckets("n_twins", bucket_size), "tag")
            )
            .agg(F.collect_list("tag"))
        )
        salted_edges = (
            self._sized_group_edges()
            .withColumn(
                "src_band", explode_salts(count_salt_buckets("n_src", bucket_size))
            )
            .join(buckets.toDF("src", "src_band", "ones"), ["src", "src_band"])
            .withColumn(
                "dst_band", explode_salts(count_salt_buckets("n_dst", bucket_size))
            )
        )
        return (
            fan_out_join(
                salted_edges,
                buckets.toDF("dst", "dst_band", "others"),
                ["dst", "dst_band"],
            )
            .withColumn("one", F.explode("ones"))
            .withColumn("other", F.explode("others"))
            .where((F.col("src") != F.col("dst")) | (F.col("one") < F.col("other")))
            .select(*orient_edge("one", "other"), "sim")
        )

    def merge_edges(self) -> DataFrame:
        """Return a small subset of ``edges`` that includes each tag's highest-scoring outgoing edge.

        A duplicate's best edge is the one to its representative, and ties between duplicates
        resolve to their representative.
        """
        duplicates = self._twins().where(F.col("tag") != F.col("leader"))
        return self._leader_edges.union(self._twin_edges(duplicates, "tag", "leader"))

    def has_edge(self, pairs: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean column indicating whether each row's ``src`` and ``dst`` are similar."""
        representatives = self._twins().select("tag", "leader")
        group_edges = self._group_edges().select(
            F.struct("src", "dst").alias("groups"), F.lit(True).alias(output_col)
        )
        lookups = {
            endpoint: representatives.toDF(endpoint, f"{endpoint}_leader")
            for endpoint in ("src", "dst")
        }
        edge_key = F.struct(*orient_edge("src_leader", "dst_leader"))
        keyed_pairs = lookup_columns(pairs, lookups, "left").withColumn(
            "groups", edge_key
        )
        joined = lookup_columns(keyed_pairs, {"groups": group_edges}, "left")
        return joined.select(*pairs.columns, F.isnotnull(output_col).alias(output_col))

    def count_edges(self, thresholds: Sequence[float]) -> DataFrame:
        """Return ``threshold, n_edges`` for stricter thresholds, without enumerating the edges.

        Thresholds that leave no edges are omitted.
        """
        n_src, n_dst = F.col("n_src"), F.col("n_dst")
        n_within_group = F.shiftright(n_src * (n_src - 1), 1)
        n_edges = F.when(F.col("src") == F.col("dst"), n_within_group).otherwise(
            n_src * n_dst
        )
        return (
            self._sized_group_edges()
            .withColumn("threshold", F.explode(F.lit(list(thresholds))))
            .where(round_score("sim") > F.col("threshold"))
            .groupBy("threshold")
            .agg(F.sum(n_edges).alias("n_edges"))
        )

    def count_tags(self) -> int:
        """Return the vocabulary size, including tags without edges."""
        return self._index.sets.count()

    @cached_property
    def _leader_edges(self) -> DataFrame:
        scored = self._leader_overlaps().select(
            *orient_edge("one", "other"), _nmi_score(self._n_items)
        )
        return materialize(scored.where(round_score("sim") > self.threshold))

    def _leader_overlaps(self) -> DataFrame:
        predicate = _dice_exceeds(self.threshold)
        return self._index.overlaps(self._leaders, self._by_prefixes, predicate)

    def _by_prefixes(self, tags: DataFrame) -> DataFrame:
        larger_set_fraction = self.threshold / (2 - self.threshold)
        smaller_set_prefixes = self._index.crowded_prefixes(
            tags, _min_overlap_exceeding(self.threshold)
        )
        larger_set_prefixes = self._index.crowded_prefixes(
            tags, _min_overlap_exceeding(larger_set_fraction)
        )
        return generate_candidate_pairs(smaller_set_prefixes, larger_set_prefixes)

    def _twins(self) -> DataFrame:
        """Map every ``tag`` to its representative ``leader``, with the group's ``size`` and ``n_twins``."""
        representatives = self._leaders.drop("n_crowded").withColumnRenamed(
            "set_id", "leader"
        )
        tags = self._index.sets.select(
            "fingerprint", "size", F.col("set_id").alias("tag")
        )
        return self._large_groups.lookup(tags, representatives)

    def _twin_edges(self, df: DataFrame, src: str, dst: str) -> DataFrame:
        size = F.col("size")
        edges = df.select(src, dst, single_cell_nmi(size, size, size, self._n_items))
        return edges.toDF("src", "dst", "sim").where(
            round_score("sim") > self.threshold
        )

    def _group_edges(self) -> DataFrame:
        """Return the edges between representatives, plus a self-loop per group with internal edges."""
        groups = self._leaders.where(F.col("n_twins") > 1)
        return self._leader_edges.union(self._twin_edges(groups, "set_id", "set_id"))

    def _sized_group_edges(self) -> DataFrame:
        """Return ``_group_edges`` with each endpoint's tag count as ``n_src`` and ``n_dst``."""
        sizes = self._leaders.select("set_id", "n_twins")
        lookups = {
            endpoint: sizes.toDF(endpoint, f"n_{endpoint}")
            for endpoint in ("src", "dst")
        }
        return lookup_columns(self._group_edges(), lookups)


class MinHashSimilarityGraph(SimilarityGraph):
    """Approximate ``SimilarityGraph`` using MinHash LSH with a fixed number of bands per tag.

    Co-occurring pairs are never enumerated; exact overlaps are computed only for pairs that collide
    in a band. With the defaults, recall is 99% for the weakest pair that can pass a 0.6 threshold.
    """

    def __init__(
        self,
        item_tags: DataFrame,
        threshold: float = DEFAULT_THRESHOLD,
        n_bands: int = 24,
        hashes_per_band: int = 2,
    ):
        super().__init__(item_tags, threshold)
        self._n_keys = n_bands
        self._hashes_per_key = hashes_per_band

    def _leader_overlaps(self) -> DataFrame:
        left = F.least("one", "other")
        right = F.greatest("one", "other")
        sizes = F.col("n_one"), F.col("n_other")
        band_keys = materialize(self._minhash_offers())
        raw_pairs = generate_candidate_pairs(band_keys, band_keys)
        if self._index.has_crowds:
            raw_pairs = raw_pairs.union(self._by_prefixes(self._leaders))
        candidates = materialize(
            raw_pairs.select(
                left["set_id"], right["set_id"], left["size"], right["size"]
            )
            .toDF("src", "dst", "n_one", "n_other")
            .where(F.col("src") != F.col("dst"))
            .where(_dice_exceeds(self.threshold)(*sizes, F.least(*sizes)))
            .distinct()
        )
        overlaps = count_common_items(candidates, self._item_tags)
        return overlaps.withColumnsRenamed({"src": "one", "dst": "other"})

    def _minhash_offers(self) -> DataFrame:
        def hash_band(band: int) -> Column:
            seeds = range(
                band * self._hashes_per_key, (band + 1) * self._hashes_per_key
            )
            return F.xxhash64(
                *[F.min(F.xxhash64(F.lit(seed), "member")) for seed in seeds]
            )

        return (
            self._index.quiet_postings.groupBy("set_id")
            .agg(F.array(*map(hash_band, range(self._n_keys))).alias("keys"))
            .join(self._leaders, "set_id")
            .select(F.explode("keys").alias("place"), summary().alias("set"))
        )


def related_tags(item_tags: DataFrame, k: int = 10) -> DataFrame:
    """Return each tag's exact top ``k`` neighbors, with no minimum score and no all-pairs join."""
    index = SetIndex(item_tags, "tag", "item_id")
    generate_candidates = partial(_top_k_candidates, index, k=k)
    neighbors = (
        symmetrize_overlaps(index.overlaps(index.sets, generate_candidates, every_pair))
        .select("one", "other", _nmi_score(index.n_members), "n_both")
        .withColumnsRenamed({"one": "tag", "other": "related_tag"})
        .where(F.isnotnull("sim"))
    )
    sort_order = [round_score("sim").desc(), F.desc("n_both"), "related_tag"]
    top = top_k_per_group(neighbors, ["tag"], sort_order, k)
    return top.select("tag", "pos", "related_tag", "sim", "n_both")


def _top_k_candidates(index: SetIndex, tags: DataFrame, k: int) -> DataFrame:
    """Generate the pairs that can reach a top ``k`` through hot (heavily tagged) items alone.

    A positive score increases with the overlap and decreases with the neighbor's item count. With
    one shared item, only that item's ``k + 1`` rarest tags can qualify. With several, only the
    ``k + 1`` rarest among tags with the same hot items can. A score is guaranteed positive if both
    tags have fewer than ``sqrt(n_items)`` items; more frequent tags are compared exhaustively.
    """
    tags = tags.where(F.col("n_crowded") > 0)
    n_items = index.n_members
    rare_tags = tags.where(F.col("size") < n_items**0.5)
    all_postings = index.crowded_prefixes(tags, F.lit(1))
    frequent_postings = all_postings.where(F.col("set.size") >= n_items**0.5)

    rarest_per_item = top_k_per_group(
        index.crowded_prefixes(rare_tags, F.lit(1)),
        ["place"],
        ["set.size", "set.set_id"],
        k + 1,
    )
    single_item_pairs = generate_candidate_pairs(
        all_postings, materialize(rarest_per_item.drop("pos").union(frequent_postings))
    )
    rarest_per_fingerprint = top_k_per_group(
        rare_tags, ["crowded_fingerprint"], ["size", "set_id"], k + 1
    )
    join_sides = rare_tags, materialize(rarest_per_fingerprint)
    multi_item_pairs = generate_candidate_pairs(
        *[index.crowded_prefixes(side, F.lit(2)) for side in join_sides]
    )
    return single_item_pairs.union(multi_item_pairs)
