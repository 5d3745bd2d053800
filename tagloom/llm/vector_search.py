"""Approximate nearest neighbour search by inner product over balanced posting lists.

Every vector is assigned to its nearest centroid's list, and boundary vectors are replicated to
neighbouring lists. A query traverses the centroid graphs level by level and probes the lists whose
distance is within a given ratio of the nearest one's. The ratio is calibrated to reach a target
recall, measured against brute force on a sample of the queries. A query scores each vector at most
once, however many of its lists are probed, so a search never computes more inner products than
brute force.

The index consists of a few materialized tables. Each task holds one graph, or one tile of lists
and their queries, in memory.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.hashing import DEFAULT_SEED, uniform
from tagloom.llm.centroids import paired_dot_products
from tagloom.llm.posting_lists import (
    IndexConfig,
    PostingLists,
    build_posting_lists,
    child_node,
    load_centroid_graph,
)
from tagloom.llm.ragged import Ragged, lengths_to_offsets, run_offsets
from tagloom.llm.tasks import Columns, map_tasks
from tagloom.llm.tiles import choose_tile_rows, scan_tiles
from tagloom.llm.vectors import (
    top_k_inner_products,
    blocks,
    top_k_mask,
    is_finite_vector,
    to_numpy_matrix,
)
from tagloom.operators.ranking import top_k_per_group
from tagloom.operators.skew import lookup
from tagloom.sources.scratch import (
    keeps_only_result,
    materialize,
    materialize_with_metrics,
)

_PAIRS_SCHEMA = "query_id bigint, vec_id bigint, score double"
_VISIT_COLUMNS = ["id", "vector", "root", "node", "ratio", "nearest"]


@dataclass(frozen=True)
class PostingIndex:
    """A posting list index. Vectors and queries must be materialized tables of ``id, vector``."""

    tables: PostingLists
    layout: IndexConfig

    @staticmethod
    def build(
        vectors: DataFrame, layout: IndexConfig = IndexConfig()
    ) -> "PostingIndex":
        """Build an index over every row of ``vectors``."""
        return PostingIndex(build_posting_lists(vectors, layout), layout)

    def calibrate(
        self, queries: DataFrame, k: int, recall: float
    ) -> tuple[float, float]:
        """Return a distance ratio that reaches ``recall`` on a query sample, and its recall."""
        sample = _sample_by_hash(queries, self.layout.recall_queries)
        ground_truth_df = materialize(
            _brute_force_top_k(sample, self.tables.postings, k)
        )
        sample = queries.sparkSession.createDataFrame(sample)

        def compute_required_ratios(ratio: float) -> np.ndarray:
            probes_df = self._route(sample, k, ratio).withColumnRenamed(
                "id", "query_id"
            )
            matching_probes = F.filter(
                "read", lambda probe: F.array_contains("lists", probe["list"])
            )
            min_ratio = F.coalesce(
                F.array_min(matching_probes["ratio"]), F.lit(math.inf)
            )
            ratios_df = ground_truth_df.join(
                probes_df, ["query_id", "node"], "left"
            ).select(min_ratio)
            return np.sort(ratios_df.toArrow()[0].to_numpy())

        required_ratios = compute_required_ratios(math.inf)
        if not len(required_ratios):
            return 1.0, 1.0
        # A narrower graph search can miss a list within its ratio, so verify the actual recall.
        min_ratio = max(
            required_ratios[math.ceil(recall * len(required_ratios)) - 1], 1.0
        )
        margin = 2**-8
        while (
            measured_recall := np.isfinite(
                compute_required_ratios(min_ratio * (1 + margin))
            ).mean()
        ) < recall:
            margin *= 4
        return float(min_ratio * (1 + margin)), float(measured_recall)

    def search(self, queries: DataFrame, k: int, ratio: float) -> tuple[DataFrame, int]:
        """Find the top ``k`` matches for each query.

        Returns ``query_id, vec_id, score, pos`` and the number of inner products computed.
        """
        tile_rows = self.layout.tile_rows(self.tables.dimension)
        shard_rows = choose_tile_rows(
            queries.sparkSession, self.tables.n_vectors, tile_rows // 2
        )
        lists_per_shard = math.ceil(shard_rows / self.layout.list_vectors)

        def scan_lists(query_tile: pa.Table, postings: pa.Table) -> Columns:
            return _scan(query_tile, postings, lists_per_shard, k)

        probes_df = self._route(queries, k, ratio).withColumn(
            "lists", F.col("read.list")
        )
        join_inputs = materialize(probes_df.drop("read")), self.tables.postings
        shard_slot = F.shiftright("shard.node", 1) + F.col("shard.number")
        matches_df = scan_tiles(
            *(_explode_by_shard(df, lists_per_shard) for df in join_inputs),
            key="shard",
            tile_rows=tile_rows,
            scan=scan_lists,
            schema=f"{_PAIRS_SCHEMA}, n_products bigint",
            turn=shard_slot,
        )
        matches_df, (n_products,) = materialize_with_metrics(
            matches_df, F.sum("n_products")
        )
        return _top_k_per_query(matches_df.drop("n_products"), k), n_products or 0

    def _route(self, queries: DataFrame, k: int, ratio: float) -> DataFrame:
        """Route each query to the posting lists it should probe, as ``id, vector, node, read``.

        ``read`` holds each ``list`` with the minimum ``ratio`` at which it is probed. The nearest
        lists that together contain ``k`` vectors are always probed and have a ratio of 0.
        """
        tile_rows = self.layout.tile_rows(self.tables.dimension)
        tile_rows = choose_tile_rows(queries.sparkSession, queries.count(), tile_rows)
        initial_state = {
            "root": F.col("node"),
            "ratio": F.lit(0.0),
            "nearest": F.lit(math.inf),
        }
        with_dimension_df = queries.withColumn("dimension", F.size("vector"))
        visits_df = (
            with_dimension_df.join(self.tables.roots, "dimension")
            .withColumns(initial_state)
            .select(*_VISIT_COLUMNS)
        )
        schema = f"""{visits_df.schema.toNullable().toDDL()},
            lists array<int>, distances array<double>, is_split array<boolean>, n_sure int"""
        beam_width, probe_dfs = self.layout.beam, []

        def search_graph(visits: pa.Table, node: pa.Table) -> Columns:
            return _search_centroid_graph(visits, node, ratio, k, beam_width)

        for level in self.tables.levels:
            candidates_df = scan_tiles(
                visits_df,
                level,
                "node",
                tile_rows,
                search_graph,
                schema,
                ("id", "node"),
            )
            min_distance = F.least("nearest", F.col("distances")[0])
            if probe_dfs:
                min_distance = F.min(min_distance).over(
                    Window.partitionBy("id", "root")
                )
            candidates_df = _prune_lists_by_ratio(
                candidates_df.withColumn("nearest", min_distance), ratio
            )
            candidates_df = (
                candidates_df
                if level is self.tables.levels[-1]
                else materialize(candidates_df)
            )
            probe_dfs.append(
                candidates_df.where(F.size("read") > 0).select(
                    "id", "vector", "node", "read"
                )
            )
            next_level_df = candidates_df.drop("ratio").select("*", F.inline("entered"))
            node = child_node(F.col("node"), F.col("list"))
            visits_df = next_level_df.withColumn("node", node).select(*_VISIT_COLUMNS)
        return reduce(DataFrame.union, probe_dfs)


def _search_centroid_graph(
    visits: pa.Table, node: pa.Table, ratio: float, min_vectors: int, beam_width: int
) -> Columns:
    """Return each visit with the node's nearest lists and how many of them are always probed."""
    graph, (list_ids, primary_counts) = (
        load_centroid_graph(node),
        node["sizes"][0].values.flatten(),
    )
    sizes = np.bincount(list_ids, primary_counts, len(graph.centroids)).astype(np.int64)
    queries = to_numpy_matrix(visits["vector"])
    queries /= np.abs(queries).max(axis=1, keepdims=True)
    points = np.pad(
        queries / np.linalg.norm(queries, axis=1, keepdims=True), [(0, 0), (0, 1)]
    )
    lists, distances = graph.search(
        points, ratio, sizes, max(min_vectors, beam_width * sizes.mean())
    )

    cumulative_sizes = lengths_to_offsets(sizes[lists.values])
    is_required = (
        cumulative_sizes[:-1] - cumulative_sizes[lists.starts].repeat(lists.lengths)
        < min_vectors
    )
    is_split = Ragged(np.isin(lists.values, node["split"][0].values), lists.offsets)
    list_columns = (column.to_lists() for column in (lists, distances, is_split))
    return (
        *visits.select(_VISIT_COLUMNS).columns,
        *list_columns,
        Ragged(is_required, lists.offsets).sums(),
    )


def _prune_lists_by_ratio(candidates_df: DataFrame, ratio: float) -> DataFrame:
    """Keep the lists within ``ratio``: leaves in ``read``, lists to descend into in ``entered``."""
    probes = F.transform(
        F.arrays_zip("lists", "distances", "is_split"),
        lambda candidate, index: F.struct(
            candidate["lists"].alias("list"),
            F.when((index < F.col("n_sure")) & (F.col("ratio") == 0), 0.0)
            .otherwise(F.greatest("ratio", candidate["distances"] / F.col("nearest")))
            .alias("ratio"),
            candidate["is_split"].alias("is_split"),
        ),
    )
    pruned_df = candidates_df.withColumn(
        "probes", F.filter(probes, lambda probe: probe["ratio"] <= ratio)
    )
    return pruned_df.select(
        *_VISIT_COLUMNS,
        F.filter("probes", lambda probe: ~probe["is_split"]).alias("read"),
        F.filter("probes", lambda probe: probe["is_split"]).alias("entered"),
    )


def _explode_by_shard(df: DataFrame, lists_per_shard: int) -> DataFrame:
    """Emit each row once per shard its lists fall in. A shard is a range of one node's lists."""
    shard_ids = F.array_distinct(
        F.transform("lists", lambda list_id: F.floor(list_id / lists_per_shard))
    )
    exploded_df = df.withColumn("number", F.explode(shard_ids))
    return exploded_df.select(
        "id", "vector", "lists", F.struct("node", "number").alias("shard")
    )


class _IndexShard:
    """The vectors in a range of adjacent posting lists, sorted by id."""

    def __init__(self, postings: pa.Table, lists_per_shard: int):
        postings, shard_id = (
            postings.sort_by("id"),
            postings["shard"][0]["number"].as_py(),
        )
        self.ids = postings["id"].to_numpy()
        self.vectors = to_numpy_matrix(postings["vector"])
        self.held = assignments = Ragged.from_arrow(postings["lists"].combine_chunks())
        positions = np.flatnonzero(assignments.values // lists_per_shard == shard_id)
        positions = positions[np.argsort(assignments.values[positions], kind="stable")]
        self.places_by_list = Ragged(
            positions, run_offsets(assignments.values[positions])
        )

    def scores(
        self, queries: np.ndarray, probed_lists: Ragged
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query-by-vector inner products and a mask of the entries that were computed.

        A vector is scored only in the first of its lists that the query probes. A list's primary
        vectors are therefore scored in one matrix product, and a replica is scored only for queries
        that probe none of its earlier lists.
        """
        assignments = self.held
        shape = (len(queries), len(self.ids))
        is_probed = np.zeros(
            (
                len(queries),
                max(probed_lists.values.max(), assignments.values.max()) + 2,
            ),
            bool,
        )
        is_probed[probed_lists.owners(), probed_lists.values] = True
        scores = np.full(shape, -np.inf)
        is_scored = np.zeros(shape, bool)
        for positions in self.places_by_list:
            query_rows = np.flatnonzero(is_probed[:, assignments.values[positions[0]]])
            rows = assignments.owners_at(positions)
            is_primary = positions == assignments.starts[rows]
            cells = np.ix_(query_rows, rows[is_primary])
            scores[cells], is_scored[cells] = (
                queries[query_rows] @ self.vectors[rows[is_primary]].T,
                True,
            )

            positions = positions[~is_primary]
            rows = rows[~is_primary]
            earlier_positions = (
                positions - np.arange(1, assignments.lengths.max())[:, None]
            )
            earlier_lists = np.where(
                earlier_positions >= assignments.starts[rows],
                assignments.values[earlier_positions],
                -1,
            )
            query_idx, replica_idx = np.nonzero(
                ~is_probed[query_rows][:, earlier_lists].any(axis=1)
            )
            cells = query_rows[query_idx], rows[replica_idx]
            scores[cells] = paired_dot_products(
                queries, cells[0], self.vectors, cells[1]
            )
            is_scored[cells] = True
        return scores, is_scored


def _scan(
    query_tile: pa.Table, postings: pa.Table, lists_per_shard: int, k: int
) -> Columns:
    """Return each query's top ``k`` matches in one shard.

    The first result row of each batch carries the number of inner products computed for the batch.
    """
    shard = _IndexShard(postings, lists_per_shard)
    results = []
    for batch_slice in blocks(len(query_tile), len(shard.ids)):
        batch = query_tile[batch_slice]
        queries = to_numpy_matrix(batch["vector"])
        probed_lists = Ragged.from_arrow(batch["lists"].combine_chunks())
        scores, is_scored = shard.scores(queries, probed_lists)
        query_idx, vector_idx = np.nonzero(top_k_mask(scores, k) & is_scored)
        n_products = (np.arange(len(vector_idx)) == 0) * is_scored.sum()
        results.append(
            (
                batch["id"].to_numpy()[query_idx],
                shard.ids[vector_idx],
                scores[query_idx, vector_idx],
                n_products,
            )
        )
    return [np.concatenate(chunks) for chunks in zip(*results)]


def _sample_by_hash(vectors: DataFrame, n: int) -> pa.Table:
    """Collect the ``n`` rows with the smallest hash, prefiltering so tasks emit only candidates."""
    id_hash = uniform(DEFAULT_SEED, "id")
    is_candidate = id_hash < (2 * n + 100) / max(vectors.count(), 1)
    return vectors.where(is_candidate).orderBy(id_hash).limit(n).toArrow()


def _brute_force_top_k(sample: pa.Table, postings: DataFrame, k: int) -> DataFrame:
    """Return the exact top ``k`` of a small query sample with ``node, lists``, minus self-matches."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        query_dimensions = sample["vector"].combine_chunks().value_lengths().to_numpy()
        for batch in batches:
            batch_dimensions = batch["vector"].value_lengths().to_numpy()
            for dimension in np.intersect1d(query_dimensions, batch_dimensions):
                query_rows = sample.filter(query_dimensions == dimension)
                vector_rows = batch.filter(batch_dimensions == dimension).sort_by("id")
                matrices = to_numpy_matrix(query_rows["vector"]), to_numpy_matrix(
                    vector_rows["vector"]
                )
                query_idx, vector_idx, scores = top_k_inner_products(*matrices, k)
                ids, *location_columns = (
                    vector_rows.select(["id", "node", "lists"]).take(vector_idx).columns
                )
                yield query_rows["id"].to_numpy()[
                    query_idx
                ], ids, scores, *location_columns

    top_k_df = _top_k_per_query(
        map_tasks(
            postings, score_batches, f"{_PAIRS_SCHEMA}, node bigint, lists array<int>"
        ),
        k,
    )
    return top_k_df.where(F.col("query_id") != F.col("vec_id"))


def _top_k_per_query(pairs_df: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(pairs_df, ["query_id"], [F.desc("score"), "vec_id"], k)


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id, embedding`` as ``id, vector``, dropping invalid rows.

    A row is invalid if its id is null, or if its vector is null, all zero, or contains a null or
    non-finite value. Rows are deduplicated by id, keeping the smallest vector.
    """
    is_valid_vector = is_finite_vector("embedding") & F.exists(
        "embedding", lambda x: x != 0
    )
    valid_df = df.where(F.isnotnull("vec_id") & is_valid_vector)
    by_id = valid_df.groupBy(F.col("vec_id").cast("bigint").alias("id"))
    return by_id.agg(F.min("embedding").alias("vector"))


@keeps_only_result
def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    layout: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Return up to ``k`` approximate neighbours per query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id, embedding``; other columns are ignored. All rows kept by
    ``select_valid_vectors`` are used. A query is compared only with vectors of the same dimension
    and never matches its own id. Scores are double-precision inner products, with ties broken by
    the smaller id. Identical vectors share one index entry. ``sampled_recall`` is the recall
    measured during calibration. If either input is empty, so is the result.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("needs at least one neighbour and a recall in (0, 1]")
    # Among identical vectors, only the first k + 1 ids can be returned: one may be a self-match.
    by_vector = top_k_per_group(
        select_valid_vectors(vectors), ["vector"], ["id"], k + 1
    ).groupBy("vector")
    distinct_df, (n_duplicated,) = materialize_with_metrics(
        by_vector.agg(F.min("id").alias("id"), F.collect_list("id").alias("ids")),
        F.count_if(F.size("ids") > 1),
    )
    index = PostingIndex.build(distinct_df, layout)
    queries = materialize(select_valid_vectors(queries))
    ratio, sampled_recall = index.calibrate(queries, k + 1, recall)
    matches_df, _ = index.search(queries, k + 1, ratio)
    if n_duplicated:
        duplicates_df = distinct_df.where(F.size("ids") > 1).select(
            F.col("id").alias("vec_id"), "ids"
        )
        matches_df = lookup(materialize(matches_df), duplicates_df, ["vec_id"], "left")
        matches_df = matches_df.withColumn(
            "vec_id", F.explode(F.coalesce("ids", F.array("vec_id")))
        )
    neighbours_df = _top_k_per_query(
        matches_df.where(F.col("query_id") != F.col("vec_id")), k
    )
    rank = F.col("pos").alias("rank")
    sampled_recall = F.lit(sampled_recall).alias("sampled_recall")
    return neighbours_df.select("query_id", rank, "vec_id", "score", sampled_recall)
