"""Tag graph operations: link normalization, root resolution and connected components."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.scores import round_score
from tagloom.functions.text import orient_edge, shortest_tag, tag_sort_key
from tagloom.operators.skew import HotKeys, lookup
from tagloom.sources.scratch import (
    IterationCheckpoint,
    keeps_only_result,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    scratch_scope,
)
from tagloom.sources.tables import empty_table

# Each iteration removes a fixed fraction of the remaining work, so only a cycle can hit this limit.
MAX_PASSES = 128


def iterate_until(
    state: DataFrame,
    step: Callable[[DataFrame, float], DataFrame],
    stop_condition: Column,
) -> DataFrame:
    """Apply ``step`` until every row meets ``stop_condition``, keeping only the latest checkpoint.

    ``step`` also receives an upper bound on the number of rows that do not meet the condition yet.
    """
    checkpoint = IterationCheckpoint(state.sparkSession)
    n_pending = math.inf
    for _ in range(MAX_PASSES):
        with scratch_scope(state.sparkSession):
            next_state = step(state, n_pending)
            state, (n_pending,) = materialize_with_metrics(
                next_state, F.count_if(~stop_condition), store=checkpoint.store
            )
        if not n_pending:
            return state
    raise ValueError(f"unfinished after {MAX_PASSES} passes: the edges contain a cycle")


def links_to_edges(links: DataFrame) -> DataFrame:
    """Convert ``tag_a, tag_b, sim`` rows into oriented edges, one per pair.

    Drops nulls, self-links and similarities outside (0, 1]. Duplicate pairs keep the highest score.
    """
    is_valid = (
        (F.col("tag_a") != F.col("tag_b")) & (F.col("sim") > 0) & (F.col("sim") <= 1)
    )
    return (
        links.where(is_valid)
        .groupBy(*orient_edge("tag_a", "tag_b"))
        .agg(F.max("sim").alias("sim"))
    )


def select_strongest_edges(edges: DataFrame) -> DataFrame:
    """Return each tag's highest-similarity outgoing edge, with its out-degree as ``n_edges``.

    Ties go to the target that sorts first by ``tag_sort_key``.
    """
    sort_key = F.struct(
        (-round_score("sim")).alias("weakness"), tag_sort_key("dst").alias("dst"), "sim"
    )
    return (
        edges.groupBy("src")
        .agg(F.min(sort_key).alias("best"), F.count("*").alias("n_edges"))
        .select("src", F.col("best.dst.tag").alias("dst"), "best.sim", "n_edges")
    )


def resolve_roots(parents: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Follow ``src, dst, sim`` edges, one per source, to the root of each path.

    Adds ``root``, the number of ``hops`` to it and ``strength``, the product of the similarities
    along the path. Uses pointer jumping, so each iteration doubles the distance covered.
    ``partition_cols`` names the columns that identify independent graphs.
    """

    def extend_paths(paths: DataFrame, n_pending: float) -> DataFrame:
        next_segment = F.struct("root", "hops", "strength", "arrived").alias("onward")
        continuations = paths.select(
            *partition_cols, F.col("src").alias("root"), next_segment
        )
        updated_cols = {
            "root": F.coalesce("onward.root", "root"),
            "hops": F.col("hops") + F.coalesce("onward.hops", F.lit(0)),
            "strength": F.col("strength") * F.coalesce("onward.strength", F.lit(1.0)),
            "arrived": F.coalesce("onward.arrived", F.lit(True)),
        }
        pending = paths.where(~F.col("arrived"))
        hot_roots = HotKeys.among(pending, n_pending, [*partition_cols, "root"])
        pending = hot_roots.lookup(pending, continuations, "left")
        return paths.where("arrived").unionByName(
            pending.withColumns(updated_cols).drop("onward")
        )

    initial_cols = {"root": F.col("dst"), "hops": F.lit(1), "strength": F.col("sim")}
    paths = parents.withColumns({**initial_cols, "arrived": F.lit(False)})
    return iterate_until(paths, extend_paths, F.col("arrived")).drop("arrived")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of oriented edges, labelling each with its shortest tag.

    Each tag is linked to its shortest neighbour and the resulting trees are contracted to their
    roots, until no edges remain. Every two iterations at least halve the number of tags.
    """
    checkpoint = IterationCheckpoint(edges.sparkSession)
    edges, n_edges = materialize_with_count(
        edges.select("src", "dst"), checkpoint.store
    )
    parent_edges = empty_table(edges.sparkSession, "src string, dst string")
    while n_edges:
        roots = _find_roots(edges.groupBy("src").agg(shortest_tag("dst").alias("dst")))
        parent_edges = parent_edges.union(roots)
        with scratch_scope(edges.sparkSession):
            hot_sources, hot_targets = (
                HotKeys.among(edges, n_edges, [endpoint]) for endpoint in ("src", "dst")
            )
            with_src_roots = hot_sources.lookup(edges, roots.toDF("src", "one"))
            contracted = (
                hot_targets.lookup(
                    with_src_roots, roots.toDF("dst", "dst_root"), "left"
                )
                .withColumn("other", F.coalesce("dst_root", "dst"))
                .where(F.col("one") != F.col("other"))
                .select(*orient_edge("one", "other"))
            )
            edges, n_edges = materialize_with_count(
                contracted.distinct(), checkpoint.store
            )
    members = _find_roots(parent_edges).toDF("tag", "family")
    component_sizes = members.groupBy("family").agg(
        (F.count("*") + 1).alias("family_size")
    )
    component_roots = component_sizes.select(
        F.col("family").alias("tag"), "family", "family_size"
    )
    return component_roots.unionByName(lookup(members, component_sizes, ["family"]))


@keeps_only_result
def _find_roots(hooks: DataFrame) -> DataFrame:
    return resolve_roots(materialize(hooks).withColumn("sim", F.lit(1.0))).select(
        "src", "root"
    )
