"""Mine (anchor, positive, hard negative) triplets for training an embedding model.

1. Score each anchor against rows with the same label and keep the top k as positives.
2. Derive from each positive's score a window in which negatives are hard but unlikely mislabeled.
3. Build spanning trees over the anchors once, keeping anchors with the same label together.
4. Scan the trees against all rows in tiles, scoring only rows that the tree bounds cannot prune.

Scores are integers, so the result is exact and independent of partitioning. Pruning depends on the
data: it saves little on uniformly distributed high-dimensional vectors, and most on clustered ones.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm.anchor_trees import (
    AnchorTree,
    choose_exact_dtype,
    minimum_spanning_tree,
)
from tagloom.llm.ragged import Ragged, run_offsets
from tagloom.llm.tasks import Columns, map_tasks
from tagloom.llm.tiles import choose_tile_rows, scan_tiles
from tagloom.llm.vectors import (
    top_k_inner_products,
    to_fixed_point,
    is_finite_vector,
    to_numpy_matrix,
    squared_norm,
)
from tagloom.operators.ranking import top_k_per_group
from tagloom.sources.scratch import (
    keeps_only_result,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_POSITIVES_SCHEMA = "id bigint, positive_id bigint, positive_score bigint"
_ANCHORS_SCHEMA = """id bigint, label string, vector array<bigint>, dimension int,
    positive_ids array<bigint>, positive_scores array<bigint>"""
_TRIPLETS_SCHEMA = """anchor_id bigint, positive_id bigint, negative_id bigint,
    positive_score bigint, negative_score bigint"""


@dataclass(frozen=True)
class MiningConfig:
    """Selection criteria and batch sizes for hard negative mining.

    A negative must score between ``window[0]`` and ``window[1]`` percent of its positive's score,
    inclusive. A vector component ``x`` is quantized to ``floor(scale * x)``. A tree has at most
    ``tree_anchors`` anchors, and a task holds about ``tile_numbers`` vector components each for
    anchors and candidates.
    """

    n_positives: int = 5
    n_negatives: int = 5
    window: tuple[int, int] = (80, 100)
    scale: int = 256
    tree_anchors: int = 1024
    tile_numbers: int = 2**21

    def __post_init__(self):
        if min(self.n_positives, self.n_negatives, self.scale, self.tree_anchors) < 1:
            raise ValueError("counts and the scale must be at least 1")
        if not 0 <= self.window[0] <= self.window[1] <= 200:
            raise ValueError("the window must be two rising percentages from 0 to 200")

    def score_windows(self, positive_scores: Ragged) -> tuple[Ragged, Ragged]:
        """Return the minimum and maximum integer score allowed for each positive's negatives."""
        (min_percent, max_percent), (hundreds, remainder) = self.window, np.divmod(
            positive_scores.values, 100
        )
        min_scores = min_percent * hundreds - (-min_percent * remainder) // 100
        max_scores = max_percent * hundreds + max_percent * remainder // 100
        return Ragged(min_scores, positive_scores.offsets), Ragged(
            max_scores, positive_scores.offsets
        )


@keeps_only_result
def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` rows.

    ``rows`` must have ``vec_id, embedding, label``, and ``is_anchor`` is a predicate on it; other
    columns are ignored. Positives are the top other rows with the anchor's label, and negatives are
    the top rows with a different label within a positive's score window. Both are ranked by inner
    product descending, then by id. Positives with no negatives or a score below zero are omitted.

    Rows without an id, a label or a finite vector are dropped, as are vectors whose norm is too
    large for scores to fit in 62 bits. Rows are deduplicated by id, keeping the smallest label and
    vector. Only vectors of the same dimension are compared. Empty input gives an empty result.
    """
    points, (n_points, dimension) = materialize_with_metrics(
        _quantize_embeddings(rows, is_anchor, mining.scale),
        F.count("*"),
        F.max("dimension"),
    )
    max_tile_rows = mining.tile_numbers // max(dimension or 0, 64)
    tile_rows = choose_tile_rows(rows.sparkSession, n_points, max_tile_rows)
    anchors = points.where("is_anchor").drop("is_anchor")
    points = points.drop("is_anchor")
    positives = _find_positives(anchors, points, mining.n_positives, tile_rows)
    trees = _build_anchor_trees(
        anchors.join(positives, "id"), min(mining.tree_anchors, tile_rows)
    )

    def find_negatives(tree_nodes: pa.Table, candidates: pa.Table) -> Columns:
        return [
            np.concatenate(parts)
            for parts in zip(*_mine_tile_triplets(tree_nodes, candidates, mining))
        ]

    triplets = scan_tiles(
        trees,
        points,
        "dimension",
        tile_rows,
        find_negatives,
        _TRIPLETS_SCHEMA,
        ids=("tree", "id"),
    )
    pair_cols = ["anchor_id", "positive_id"]
    order = [F.desc("negative_score"), "negative_id"]
    ranked = top_k_per_group(
        triplets, pair_cols, order, mining.n_negatives
    ).withColumnRenamed("pos", "rank")
    return ranked.select(
        *pair_cols, "rank", "negative_id", "positive_score", "negative_score"
    )


def _quantize_embeddings(rows: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    is_valid = (
        F.isnotnull("vec_id") & F.isnotnull("label") & is_finite_vector("embedding")
    )
    deduplicated = (
        rows.where(is_valid)
        .groupBy(F.col("vec_id").cast("bigint").alias("id"))
        .agg(
            F.min(F.struct("label", "embedding")).alias("least"),
            F.max(is_anchor).alias("is_anchor"),
        )
    )
    points = deduplicated.select(
        "id",
        F.col("least.label").cast("string").alias("label"),
        to_fixed_point("least.embedding", scale).alias("vector"),
        F.size("least.embedding").alias("dimension"),
        "is_anchor",
    )
    return points.where(squared_norm("vector") < float(2**61))


def _find_positives(
    anchors: DataFrame, points: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Return ``id, positive_ids, positive_scores`` for each anchor with at least one positive."""

    def find_positives(anchor_tile: pa.Table, candidates: pa.Table) -> Columns:
        candidates = candidates.sort_by("id")
        matrices = to_numpy_matrix(anchor_tile["vector"], np.int64), to_numpy_matrix(
            candidates["vector"], np.int64
        )
        dtype = choose_exact_dtype(*matrices)
        anchor_rows, match_rows, scores = top_k_inner_products(
            *(matrix.astype(dtype) for matrix in matrices), k + 1
        )
        return (
            anchor_tile["id"].take(anchor_rows),
            candidates["id"].take(match_rows),
            scores.astype(np.int64),
        )

    join_key = F.concat_ws(":", "dimension", "label").alias("kind")
    join_sides = (df.select("id", "vector", join_key) for df in (anchors, points))
    pairs = scan_tiles(
        *join_sides, "kind", tile_rows, find_positives, _POSITIVES_SCHEMA
    )
    non_self_pairs = pairs.where(F.col("id") != F.col("positive_id"))
    top_pairs = top_k_per_group(
        non_self_pairs, ["id"], [F.desc("positive_score"), "positive_id"], k
    )
    grouped = top_pairs.groupBy("id").agg(
        F.collect_list(F.struct(*non_self_pairs.columns[1:])).alias("best")
    )
    return grouped.select(
        "id",
        F.col("best.positive_id").alias("positive_ids"),
        F.col("best.positive_score").alias("positive_scores"),
    )


def _iter_groups(
    rows: pa.Table | pa.RecordBatch, column: str
) -> Iterator[pa.Table | pa.RecordBatch]:
    return (
        rows[start:end] for start, end in pairwise(run_offsets(rows[column].to_numpy()))
    )


def _build_anchor_trees(anchors: DataFrame, tree_size: int) -> DataFrame:
    """Add each anchor's ``tree`` id, position in the tree (``place``), ``parent`` and parent ``edge``."""

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for group in (
            run for batch in batches for run in _iter_groups(batch, "dimension")
        ):
            for start in range(0, len(group), tree_size):
                members = group[start : start + tree_size]
                order, parents, edges = minimum_spanning_tree(
                    to_numpy_matrix(members["vector"], np.int64)
                )
                tree_ids = np.full(len(order), members["id"][0].as_py())
                yield *members.take(order).columns, tree_ids, np.arange(
                    len(order)
                ), parents, edges

    anchors, n_anchors = materialize_with_count(anchors)
    sort_cols = "dimension", "label", "vector", "id"
    partitioned = anchors.repartitionByRange(
        max(math.ceil(n_anchors / (16 * tree_size)), 1), *sort_cols
    )
    schema = f"{_ANCHORS_SCHEMA}, tree bigint, place int, parent int, edge double"
    return materialize(
        map_tasks(partitioned.sortWithinPartitions(*sort_cols), build_trees, schema)
    )


def _mine_tile_triplets(
    tree_nodes: pa.Table, candidates: pa.Table, mining: MiningConfig
) -> Iterator[Columns]:
    """Yield each anchor's top triplets within one tile, as columns matching ``_TRIPLETS_SCHEMA``."""
    all_labels = pa.concat_arrays(
        [*tree_nodes["label"].chunks, *candidates["label"].chunks]
    )
    anchor_labels, candidate_labels = np.split(
        all_labels.dictionary_encode().indices.to_numpy(), [len(tree_nodes)]
    )
    tree_nodes = tree_nodes.append_column("label_number", pa.array(anchor_labels))
    vectors = to_numpy_matrix(candidates["vector"], np.int64)
    ids = candidates["id"].to_numpy()
    for rows in _iter_groups(
        tree_nodes.sort_by([("tree", "ascending"), ("place", "ascending")]), "tree"
    ):
        positive_ids, positive_scores = (
            Ragged.from_arrow(rows[name].combine_chunks())
            for name in ("positive_ids", "positive_scores")
        )
        tree = AnchorTree(
            to_numpy_matrix(rows["vector"], np.int64),
            *(rows[name].to_numpy() for name in ("parent", "edge", "label_number")),
            *mining.score_windows(positive_scores),
        )
        shortlists, _ = tree.search(vectors, ids, candidate_labels, mining.n_negatives)
        anchors = zip(rows["id"].to_pylist(), positive_ids, positive_scores, shortlists)
        for anchor_id, pos_ids, pos_scores, shortlist in anchors:
            window_indices, neg_ids, neg_scores = shortlist.entries()
            anchor_ids = np.full(len(window_indices), anchor_id)
            yield anchor_ids, pos_ids[window_indices], neg_ids, pos_scores[
                window_indices
            ], neg_scores
