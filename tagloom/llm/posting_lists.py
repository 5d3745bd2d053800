"""Partition any number of vectors into posting lists of bounded length.

A *node* is a set of vectors with its own centroids, which are fitted on a bounded sample. Root
nodes group vectors of the same dimension whose norms are within a factor of two, so that one large
vector does not dominate the rest. An oversized posting list becomes a node at the next level.

Within a node, vectors are augmented with one coordinate that equalizes their norms, and queries are
padded with a zero. This reduces maximum inner product search to nearest neighbour search.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.hashing import DEFAULT_SEED, uniform
from tagloom.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    assign_posting_lists,
)
from tagloom.llm.tasks import Columns
from tagloom.llm.tiles import choose_tile_rows, scan_tiles
from tagloom.llm.vectors import to_numpy_matrix, squared_norm
from tagloom.llm.words import combine_hashes
from tagloom.operators.skew import lookup, materialize_groups
from tagloom.sources.scratch import materialize, materialize_with_metrics

_MIN_SAMPLE_SIZE = 32


@dataclass(frozen=True)
class IndexConfig:
    """Parameters for building and searching an index.

    A posting list has a target size of ``list_vectors``, and is split if it exceeds ``overflow``
    times that. A vector has up to ``max_replicas`` postings, replicated across cluster boundaries
    within ``replica_margin`` of it. A node's centroids are fitted on about ``sample_per_list``
    vectors each and ``max_sample_numbers`` scalar values in total; a lower limit adds levels rather
    than lengthening lists. ``beam`` is the minimum beam width of the centroid graph search. A task
    holds about ``tile_numbers`` scalar values of vectors and as many of queries.
    """

    list_vectors: int = 128
    overflow: int = 4
    max_replicas: int = 4
    replica_margin: float = 0.25
    beam: int = 12
    sample_per_list: int = 32
    max_sample_numbers: int = 2**22
    tile_numbers: int = 2**21
    recall_queries: int = 400

    def n_lists(self, n_rows: Column, dimension: Column) -> Column:
        """Return a node's list count, using an equal fan-out per level if one level cannot suffice."""
        max_lists = F.greatest(
            self.max_sample_numbers / self.sample_per_list / dimension, F.lit(2)
        )
        n_required = F.ceil(n_rows / self.list_vectors)
        n_levels = F.greatest(
            F.ceil(F.log(n_required) / F.log(F.least(max_lists, F.lit(2048)))), F.lit(1)
        )
        return F.ceil(F.pow(n_required, 1 / n_levels)).cast("int")

    def tile_rows(self, dimension: int) -> int:
        """Return the number of vectors per tile."""
        return max(self.tile_numbers // max(dimension, 16), 1)


@dataclass(frozen=True)
class PostingLists:
    """The materialized tables of an index.

    ``postings`` has ``id, vector, node, lists`` for every vector, with its primary list first.
    ``roots`` has ``node, dimension``. Each of the ``levels`` has ``node, centroids, links, sizes,
    split``: the centroid graph, the number of primary assignments per list, and the lists that were
    split into child nodes.
    """

    postings: DataFrame
    roots: DataFrame
    levels: list[DataFrame]
    n_vectors: int
    dimension: int


def child_node(node: Column, list_id: Column) -> Column:
    """Return the id of the child node created by splitting a list."""
    return F.xxhash64(node, list_id.cast("int"))


def load_centroid_graph(nodes: pa.Table) -> CentroidGraph:
    """Load the centroid graph from the table's first row."""
    centroids, links = (nodes[name][0].values for name in ("centroids", "links"))
    return CentroidGraph(to_numpy_matrix(centroids), to_numpy_matrix(links, np.int64))


def build_posting_lists(vectors: DataFrame, config: IndexConfig) -> PostingLists:
    """Index a materialized table of ``id, vector``. Each level shuffles its rows once."""
    n_vectors, dimension = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    tile_rows = choose_tile_rows(
        vectors.sparkSession, n_vectors, config.tile_rows(dimension or 1)
    )
    norm = F.greatest(F.sqrt(squared_norm("vector")), F.lit(math.sqrt(math.ulp(0))))
    root = F.xxhash64(F.size("vector"), F.floor(F.log2("scale") + 0.5))
    pending = vectors.select("id", "vector", norm.alias("scale")).withColumn(
        "node", root
    )
    roots, postings, levels = None, None, []
    while pending is not None:
        nodes, hot_nodes = materialize_groups(
            _compute_node_stats(pending, config), ["node"]
        )
        assigned, graphs = _assign_postings(
            hot_nodes.lookup(pending.drop("scale"), nodes), config, tile_rows
        )
        level, (n_split,) = materialize_with_metrics(
            graphs.join(_compute_list_sizes(assigned, config), "node"),
            F.sum(F.size("split")),
        )
        retained, pending = (
            _split_overflow_rows(assigned, level) if n_split else (assigned, None)
        )
        roots = roots or nodes
        postings = retained.unionByName(postings) if postings else retained
        levels.append(level)
    roots = roots.select("node", "dimension")
    return PostingLists(
        postings.drop("scale"), roots, levels, n_vectors, dimension or 1
    )


def _compute_node_stats(rows: DataFrame, config: IndexConfig) -> DataFrame:
    nodes = rows.groupBy("node", F.size("vector").alias("dimension"))
    nodes = nodes.agg(F.count("*").alias("n_rows"), F.max("scale").alias("scale"))
    return nodes.withColumn(
        "n_lists", config.n_lists(F.col("n_rows"), F.col("dimension"))
    )


def _lift_to_unit_sphere(rows: pa.Table) -> np.ndarray:
    scaled = to_numpy_matrix(rows["vector"]) / rows["scale"][0].as_py()
    return np.column_stack(
        [scaled, np.sqrt((1 - (scaled * scaled).sum(axis=1)).clip(min=0))]
    )


def _assign_postings(
    rows: DataFrame, config: IndexConfig, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their assigned ``lists``, and each node's centroid graph."""

    def fit_centroids(sample: pa.Table) -> pa.Table:
        n_lists = min(sample["n_lists"][0].as_py(), len(sample))
        graph = CentroidGraph.over(
            fit_balanced_centroids(_lift_to_unit_sphere(sample.sort_by("id")), n_lists)
        )
        arrays = {"centroids": [list(graph.centroids)], "links": [list(graph.links)]}
        return pa.table({"node": sample["node"][:1], **arrays})

    def assign_vectors(members: pa.Table, node: pa.Table) -> Columns:
        points = _lift_to_unit_sphere(members)
        centroids = load_centroid_graph(node).centroids
        hashes = combine_hashes(
            *(members[name].to_numpy().view(np.uint64) for name in ("node", "id"))
        )
        lists = assign_posting_lists(
            points, hashes, centroids, config.max_replicas, config.replica_margin
        )
        return (
            *members.select(["id", "vector", "scale", "node"]).columns,
            lists.to_lists(),
        )

    sample_size = F.greatest(
        F.col("n_lists") * config.sample_per_list, F.lit(_MIN_SAMPLE_SIZE)
    )
    samples = rows.where(
        uniform(DEFAULT_SEED, "id", "node") * F.col("n_rows") < sample_size
    )
    schema = "node bigint, centroids array<array<double>>, links array<array<bigint>>"
    graphs = materialize(samples.groupBy("node").applyInArrow(fit_centroids, schema))
    vector_type = rows.schema["vector"].dataType.simpleString()
    schema = (
        f"id bigint, vector {vector_type}, scale double, node bigint, lists array<int>"
    )
    assigned = scan_tiles(
        rows, graphs, "node", tile_rows, assign_vectors, schema, ids=("id", "node")
    )
    return materialize(assigned), graphs


def _compute_list_sizes(assigned: DataFrame, config: IndexConfig) -> DataFrame:
    lists = assigned.select("node", F.posexplode("lists").alias("place", "list"))
    lists = lists.groupBy("node", "list").agg(
        F.count_if(F.col("place") == 0).alias("n_homes"),
        (F.count("*") > config.overflow * config.list_vectors).alias("is_long"),
    )
    return lists.groupBy("node").agg(
        F.collect_list(F.struct("list", "n_homes")).alias("sizes"),
        F.collect_list(F.when(F.col("is_long"), F.col("list"))).alias("split"),
    )


def _split_overflow_rows(
    assigned: DataFrame, level: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return retained rows, minus replicas in split lists, and rows whose primary list was split."""
    split_lists = level.where(F.size("split") > 0).select(
        "node", F.explode("split").alias("list")
    )
    overflow = assigned.select("*", F.posexplode("lists").alias("place", "list"))
    overflow = materialize(lookup(overflow, split_lists, ["node", "list"], "left_semi"))
    child_rows = overflow.where("place = 0").withColumn(
        "node", child_node(F.col("node"), F.col("list"))
    )

    removed_lists = overflow.groupBy("id").agg(F.collect_list("list").alias("lost"))
    rows = assigned.join(removed_lists, "id", "left").withColumn(
        "lost", F.coalesce("lost", F.array())
    )
    retained = rows.where(~F.array_contains("lost", F.col("lists")[0]))
    retained = retained.withColumn("lists", F.array_except("lists", "lost")).drop(
        "lost"
    )
    return materialize(retained), child_rows.select("id", "vector", "scale", "node")
