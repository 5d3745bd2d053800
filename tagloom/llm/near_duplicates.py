"""Near-duplicate document detection with b-bit MinHash.

Text is tokenized on ASCII whitespace, with A-Z lowercased. Each document is represented by its set
of distinct word shingles, or by a single shingle of all its words if it is too short. Two documents
are linked if the Jaccard similarity of their shingle sets is at least the threshold.

1. Sketch every document in one pass. Identical shingle sets are deduplicated into a single node.
2. Nodes that share an LSH band are candidates. Their similarity is estimated from the Hamming
   distance between their packed signatures, and likely matches are grouped into clusters.
3. Recompute shingles for cluster members only, and verify their links on the full sets.

No step enumerates pairs; see ``components_within_groups``. Pages that share a template land in the
same LSH buckets without being near-duplicates. Such a bucket becomes one cluster without being
compared, and is split by its members' rarest shingles before verification.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm.filters import split_by_bloom_filter
from tagloom.llm.linking import FragmentedGroupPolicy, components_within_groups
from tagloom.llm.minhash import MinHasher, intersection_sizes, shingle_sets
from tagloom.llm.ragged import Ragged, lengths_to_offsets
from tagloom.llm.rare_shingles import group_by_rare_shingles
from tagloom.llm.tasks import (
    SMALL_BATCH_BYTES,
    make_batched_udf,
    document_key,
    to_keyed_rows,
    to_struct_array,
    text_column,
)
from tagloom.operators.skew import materialize_groups
from tagloom.sources.scratch import keeps_only_result, materialize
from tagloom.tuning import IntSetting

# Tile weight of a full shingle set, in signatures: a base weight plus one per this many shingles.
_SET_WEIGHT, _SHINGLES_PER_WEIGHT = 4, 256

# Split clusters with more chunks of unconnected members than this. Splitting shuffles one row per
# shingle several times, so it only pays off when it saves dozens of tiles per set.
MAX_OUTLIER_CHUNKS = IntSetting("spark.tagloom.strayChunks", 32)

# The equivalent limit for LSH buckets. It is lower because each signature is in one bucket per band.
_MAX_BUCKET_OUTLIER_CHUNKS = 4


@keeps_only_result
def near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for every row.

    ``component_id`` is the smallest id in the row's connected component, and is null only if the
    component has no non-null id. Null or wordless texts have an empty shingle set and match
    nothing. Rows that share an id are still compared by their own text. ``key`` and ``head`` are
    the ``document_key`` of the row and of the first row of its component.
    """
    hasher = MinHasher(threshold)
    texts = docs.select(document_key(), text_column())
    sketches = materialize(_compute_sketches(texts, hasher, shingle_words))
    nodes = materialize(
        sketches.where(F.col("n_shingles") > 0)
        .groupBy("fingerprint", "signature", "bands")
        .agg(_min_document_key().alias("key"), F.count("*").alias("n_rows"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    clusters = _find_candidate_clusters(nodes, hasher)
    nodes = nodes.select("node", "fingerprint", "key", "n_rows")
    sets = materialize(
        _compute_candidate_shingles(
            texts, materialize(nodes.join(clusters, "node")), shingle_words
        )
    )
    linked = materialize(nodes.join(_verify_clusters(sets, threshold), "node"))

    agg_exprs = _min_document_key().alias("head"), F.count("*").alias("n_rows")
    heads, hot_components = materialize_groups(
        linked.groupBy("component").agg(*agg_exprs), ["component"]
    )
    linked = hot_components.lookup(linked.drop("n_rows"), heads)
    nodes = nodes.join(linked.select("node", "head"), "node", "left")
    nodes = nodes.where(F.isnotnull("head") | (F.col("n_rows") > 1))
    nodes = nodes.select("fingerprint", "n_rows", F.nvl("head", "key").alias("head"))
    nodes, hot_fingerprints = materialize_groups(nodes, ["fingerprint"])
    rows = hot_fingerprints.lookup(
        sketches.select("key", "n_shingles", "fingerprint"), nodes, "left"
    )
    head = F.nvl("head", "key")
    return rows.select(
        "key.doc_id",
        "n_shingles",
        head.doc_id.alias("component_id"),
        "key",
        head.alias("head"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each group, unchanged. Repeated rows are kept once.

    Keep/drop decisions are computed on keys, so only dropped or repeated rows need a shuffle.
    """
    groups = near_duplicate_groups(docs, threshold, shingle_words)
    decisions = groups.groupBy(
        "key", (F.col("key") == F.col("head")).alias("stays")
    ).count()
    decisions = materialize(decisions.where(~F.col("stays") | (F.col("count") > 1)))
    candidates, unaffected = split_by_bloom_filter(to_keyed_rows(docs), decisions)
    deduplicated = candidates.dropDuplicates(["key"]).join(
        decisions.where("NOT stays"), "key", "left_anti"
    )
    return deduplicated.union(unaffected).select("row.*")


def _min_document_key() -> Column:
    return F.min_by("key", F.struct(F.isnull("key.doc_id"), "key"))


def _fingerprint_sets(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())


def _matrix_to_ragged(matrix: np.ndarray) -> Ragged:
    return Ragged(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _compute_sketches(
    texts: DataFrame, hasher: MinHasher, shingle_words: int
) -> DataFrame:
    def sketch_batch(batch: Ragged) -> pa.Array:
        sets = list(shingle_sets(batch, shingle_words))
        minhashes = hasher.minima(sets)
        return to_struct_array(
            n_shingles=pa.array(map(len, sets), pa.int64()),
            fingerprint=_fingerprint_sets(sets),
            signature=_matrix_to_ragged(hasher.signatures(minhashes)).to_binary(),
            bands=_matrix_to_ragged(hasher.band_keys(minhashes)).to_lists(),
        )

    schema = (
        "n_shingles bigint, fingerprint binary, signature binary, bands array<bigint>"
    )
    sketch_col = make_batched_udf(sketch_batch, schema, SMALL_BATCH_BYTES)("text")
    sketched = texts.select("key", sketch_col.alias("sketch"))
    # Empty sets match nothing, so give each its own fingerprint to avoid skew.
    fallback_fingerprint = F.xxhash64("key").cast("string").cast("binary")
    fingerprint = F.when(F.col("n_shingles") > 0, F.col("fingerprint")).otherwise(
        fallback_fingerprint
    )
    return sketched.select("key", "sketch.*").withColumn("fingerprint", fingerprint)


def _find_candidate_clusters(nodes: DataFrame, hasher: MinHasher) -> DataFrame:
    min_estimate = hasher.least_estimate

    def may_be_similar(tile: Ragged) -> np.ndarray:
        return hasher.estimates(tile) >= min_estimate

    buckets = nodes.select(
        F.explode("bands").alias("group"), "node", F.lit(1).alias("weight")
    )
    signatures = nodes.select("node", F.col("signature").alias("payload"))
    no_split_policy = FragmentedGroupPolicy(
        _MAX_BUCKET_OUTLIER_CHUNKS, settle=lambda edges: edges
    )
    return components_within_groups(
        buckets, signatures, may_be_similar, no_split_policy
    )


def _compute_candidate_shingles(
    texts: DataFrame, clustered_nodes: DataFrame, shingle_words: int
) -> DataFrame:
    def shingle_batch(batch: Ragged) -> pa.Array:
        sets = list(shingle_sets(batch, shingle_words))
        return Ragged(
            np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))
        ).to_binary()

    candidates = clustered_nodes.select(
        "key", "node", F.col("component").alias("group")
    )
    matched = (
        split_by_bloom_filter(texts, candidates)[0]
        .join(candidates, "key")
        .dropDuplicates(["node"])
    )
    payload = make_batched_udf(shingle_batch, "binary", SMALL_BATCH_BYTES)("text")
    return matched.select("group", "node", payload.alias("payload"))


def _verify_clusters(sets: DataFrame, threshold: float) -> DataFrame:
    min_jaccard = Fraction(threshold).limit_denominator(10**6)

    def are_similar(tile: Ragged) -> np.ndarray:
        shingles = Ragged(tile.values.view(np.uint64), tile.offsets // 8)
        intersection = intersection_sizes(shingles)
        union = shingles.lengths[:, None] + shingles.lengths - intersection
        return min_jaccard.denominator * intersection >= min_jaccard.numerator * union

    weight = _SET_WEIGHT + F.floor(
        F.octet_length("payload") / (8 * _SHINGLES_PER_WEIGHT)
    )
    members = sets.select("group", "node", weight.alias("weight"))
    payloads = sets.select("node", "payload")

    def split_clusters(unresolved: DataFrame) -> DataFrame:
        groups = group_by_rare_shingles(
            payloads.join(unresolved, "node", "left_semi"), min_jaccard
        )
        regrouped = members.drop("group").join(groups, "node")
        return components_within_groups(regrouped, payloads, are_similar)

    split_policy = FragmentedGroupPolicy(MAX_OUTLIER_CHUNKS.of(sets), split_clusters)
    return components_within_groups(members, payloads, are_similar, split_policy)
