"""Connected components of a predicate evaluated within groups, without materializing all pairs."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm.ragged import Ragged, run_offsets
from tagloom.llm.tasks import Columns, map_tasks
from tagloom.operators.skew import HotKeys, materialize_groups
from tagloom.sources.scratch import (
    IterationCheckpoint,
    keeps_only_result,
    materialize,
    materialize_with_metrics,
)
from tagloom.tuning import TILE_ROWS

# Maps the payloads of a tile to a boolean adjacency matrix.
LinkPredicate = Callable[[Ragged], np.ndarray]

# Number of members of a large group that are replicated to all of its chunks.
_NUM_PIVOTS = 16

_MEMBER_COLUMNS = ["group", "node", "weight", "in_crowd"]
_LINKS_SCHEMA = (
    "group bigint, node bigint, weight bigint, in_crowd boolean, root bigint"
)


@dataclass(frozen=True)
class FragmentedGroupPolicy:
    """Fallback for groups whose outliers fill more than ``stray_chunks`` chunks.

    Outliers are the members outside a group's main component. ``settle`` takes ``node, root`` for
    all members of these groups, with one root per group, and returns edges.
    """

    stray_chunks: int
    settle: Callable[[DataFrame], DataFrame]


@keeps_only_result
def components_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    linked: LinkPredicate,
    loose: FragmentedGroupPolicy | None = None,
) -> DataFrame:
    """Return ``node, component`` for each linked node; a component's ID is its smallest node.

    Two nodes are linked if they share a group and their payloads satisfy ``linked``. ``members`` has
    ``group, node, weight`` and ``payloads`` has ``node, payload``.

    Pairs are compared in tiles with a total weight of about ``TILE_ROWS``, each yielding at most one
    edge per member. A heavier group is split into chunks, and a few pivots are replicated to all of
    them, including the node whose ID equals the group's, if any. If the members are similar, this
    single pass connects them. Outliers left outside the group's main component are then compared
    with all other members, in tiles, so no link that could merge two components is missed.

    That second pass is quadratic for a group with many outliers. If ``loose`` is given, it supplies
    the edges for such groups instead, and the work here is linear.
    """
    group_sizes = members.groupBy("group").agg(*_size_aggregates())
    groups, hot_groups = materialize_groups(
        group_sizes.where(F.col("n_rows") > 1), ["group"]
    )
    n_chunks = _count_chunks(F.col("n_rows"), F.col("load"), TILE_ROWS.of(members))
    members = hot_groups.lookup(members, groups).withColumn("in_crowd", n_chunks > 1)

    n_pivots = F.least(F.lit(_NUM_PIVOTS), F.col("n_rows") / n_chunks)
    is_pivot = (F.pmod(F.xxhash64("node"), "n_rows") < n_pivots) | (
        F.col("node") == F.col("group")
    )
    all_chunk_ids = F.sequence(F.lit(0), n_chunks - 1)
    tile_ids = F.when(is_pivot, all_chunk_ids).otherwise(F.array(_chunk_id(n_chunks)))
    links = _link_within_tiles(
        members, payloads, tile_ids, is_pivot & F.col("in_crowd"), linked
    )
    links, (n_chunked_rows,) = materialize_with_metrics(links, F.count_if("in_crowd"))
    edges = [links.select("node", "root")]
    if n_chunked_rows:
        edges += _find_outlier_edges(links.where("in_crowd"), payloads, linked, loose)
    return connected_components(reduce(DataFrame.union, edges))


def _size_aggregates() -> list[Column]:
    return [F.count("*").alias("n_rows"), F.sum("weight").alias("load")]


def _count_chunks(n_rows: Column, total_weight: Column, tile_rows: int) -> Column:
    return F.least(n_rows, F.ceil(total_weight / tile_rows))


def _chunk_id(n_chunks: Column) -> Column:
    return F.pmod(F.xxhash64("group", "node"), n_chunks)


def _find_outlier_edges(
    links: DataFrame,
    payloads: DataFrame,
    linked: LinkPredicate,
    loose: FragmentedGroupPolicy | None,
) -> Iterator[DataFrame]:
    """Yield edge tables for the members that ``links`` leaves outside their group's main component."""
    members = materialize(
        links.groupBy(*_MEMBER_COLUMNS).agg(F.min("root").alias("root"))
    )
    component_sizes = members.groupBy("group", "root").agg(*_size_aggregates())
    main_component = F.max(F.struct("load", "n_rows", "root")).alias("main")
    totals = [F.sum(name).alias(name) for name in ("n_rows", "load")]
    groups = (
        component_sizes.groupBy("group")
        .agg(main_component, *totals)
        .where("n_rows > main.n_rows")
    )

    main_rows = F.col("main.n_rows")
    main_weight = F.col("main.load")
    tile_rows = TILE_ROWS.of(members)
    n_main_chunks = _count_chunks(main_rows, main_weight, tile_rows)
    n_outlier_chunks = _count_chunks(
        F.col("n_rows") - main_rows, F.col("load") - main_weight, tile_rows
    )
    is_fragmented = n_outlier_chunks > loose.stray_chunks if loose else F.lit(False)
    metrics = F.count("*"), F.count_if(is_fragmented)
    groups, (n_groups, n_fragmented) = materialize_with_metrics(groups, *metrics)
    if not n_groups:
        return
    members = HotKeys.from_counts(groups, ["group"]).lookup(members, groups)
    if n_fragmented:
        yield loose.settle(members.where(is_fragmented).select("node", "main.root"))
    if n_fragmented < n_groups:
        is_outlier = F.col("root") != F.col("main.root")
        tile_ids = _outlier_tile_ids(is_outlier, n_outlier_chunks, n_main_chunks)
        outlier_links = _link_within_tiles(
            members.where(~is_fragmented), payloads, tile_ids, ~is_outlier, linked
        )
        yield outlier_links.select("node", "root")


def _outlier_tile_ids(
    is_outlier: Column, n_outlier_chunks: Column, n_main_chunks: Column
) -> Column:
    """Return a member's tile IDs, where a tile is a pair of chunks with at least one outlier chunk.

    Outlier chunks are numbered first.
    """
    chunk_id = F.when(is_outlier, _chunk_id(n_outlier_chunks)).otherwise(
        n_outlier_chunks + _chunk_id(n_main_chunks)
    )
    paired_ids = F.sequence(
        F.lit(0), n_outlier_chunks + F.when(is_outlier, n_main_chunks).otherwise(0) - 1
    )
    return F.transform(
        paired_ids,
        lambda other: F.least(chunk_id, other) * 2**32 + F.greatest(chunk_id, other),
    )


def _link_within_tiles(
    members: DataFrame,
    payloads: DataFrame,
    tile_ids: Column,
    is_preferred_root: Column,
    linked: LinkPredicate,
) -> DataFrame:
    """Return one row per member and tile, with the member's component ``root`` in that tile.

    The root is a member that satisfies ``is_preferred_root``, if the component has one.
    """

    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, offsets in _rebatch_by_tile(batches):
            batch_payloads = Ragged.from_arrow(batch["payload"])
            roots = [
                start + _component_roots(linked(batch_payloads.between(start, end)))
                for start, end in pairwise(offsets)
            ]
            yield *batch.select(_MEMBER_COLUMNS).columns, batch["node"].take(
                np.concatenate(roots)
            )

    tiled = (
        members.join(payloads, "node")
        .select(
            *_MEMBER_COLUMNS,
            F.explode(tile_ids).alias("tile"),
            is_preferred_root.alias("leads"),
            "payload",
        )
        .repartition("group", "tile")
        .sortWithinPartitions("group", "tile", F.desc("leads"), "node")
    )
    return map_tasks(tiled, link_tiles, _LINKS_SCHEMA)


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Realign sorted batches on tile boundaries, and yield each batch with its tile offsets."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        offsets = run_offsets(batch["group"].to_numpy(), batch["tile"].to_numpy())[
            :-1
        ].tolist()
        pending = batch[offsets[-1] :]
        if len(offsets) > 1:
            yield batch[: offsets[-1]], offsets
    if pending is not None:
        yield pending, [0, len(pending)]


def _component_roots(linked: np.ndarray) -> np.ndarray:
    """Return the smallest index in each row's connected component.

    ``linked`` must be a symmetric adjacency matrix with a true diagonal.
    """
    roots = linked.argmax(axis=1)
    while roots.any():
        min_roots = np.where(linked, roots, len(roots)).min(axis=1)
        if (min_roots == roots).all():
            break
        np.minimum.at(min_roots, roots, min_roots.copy())
        roots = min_roots[min_roots]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for the nodes of a two-column edge table, ignoring self-loops.

    Edges are oriented towards the smaller node. In each iteration a node keeps only the edge to its
    smallest neighbour, moves its other edges to that neighbour, and relinks to its grandparent
    (pointer jumping), until every component is a star.
    """
    spark = edges.sparkSession
    node = F.col("node")
    parent = F.col("parent")
    edge_checkpoint = IterationCheckpoint(spark)
    node_checkpoint = IterationCheckpoint(spark)
    edges = edges.toDF("node", "parent")
    while True:
        oriented = F.greatest(node, parent).alias("node"), F.least(node, parent).alias(
            "parent"
        )
        edges = edge_checkpoint.store(
            edges.where(node != parent).select(*oriented).distinct()
        )
        endpoints = edges.union(edges.select(parent, parent))
        aggregates = F.min(parent).alias("lowest"), F.count("*").alias("n_rows")
        unconverged_count = F.count_if((F.col("lowest") < node) & (F.col("n_rows") > 1))
        nodes = endpoints.groupBy(node).agg(*aggregates)
        nodes, (n_unconverged,) = materialize_with_metrics(
            nodes, unconverged_count, store=node_checkpoint.store
        )
        if not n_unconverged:
            return nodes.select(node, F.col("lowest").alias("component"))

        parents = nodes.toDF("parent", "grandparent", "n_rows")
        hot_parents = HotKeys.from_counts(parents, ["parent"])
        edges = hot_parents.lookup(edges.join(nodes.drop("n_rows"), "node"), parents)
        new_source = F.when(parent == F.col("lowest"), node).otherwise(F.col("lowest"))
        edges = edges.select(
            new_source.alias("node"), F.col("grandparent").alias("parent")
        )
