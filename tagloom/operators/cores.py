"""K-core filtering of ratings: the largest subgraph in which all nodes meet a minimum degree.

Users and items are the nodes of a bipartite graph. Each node tracks its slack in ``spare``: its
degree minus the required minimum. Each iteration removes the nodes with negative slack and
decrements their neighbours' slack. The edges are materialized once and never rewritten.

Peeling usually converges in a few iterations, but a chain of nodes at the minimum degree loses only
one node per iteration. When the number of removals stops shrinking, low-slack nodes are grouped by
connected component and each component is peeled to completion within a task. A task that sees only
some of the edges may remove too few nodes but never too many, so the result is exact.
"""

from collections import deque
from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.hashing import hash_salt, count_salt_buckets
from tagloom.functions.peeling import doomed_nodes
from tagloom.functions.text import orient_edge
from tagloom.operators.graph import find_connected_components
from tagloom.operators.ratings import RatingRows, is_valid_rating
from tagloom.operators.skew import (
    HotKeys,
    KeySet,
    lookup_columns,
    materialize_groups,
    with_group_totals,
)
from tagloom.sources.scratch import (
    IterationCheckpoint,
    keeps_only_result,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    scratch_scope,
)
from tagloom.tuning import BLOCK_RATINGS, BROADCAST_BYTES, get_shuffle_partitions

_USER, _ITEM = "u", "i"

# If removals have not halved within this many iterations, assume chains and peel by component.
_PATIENCE = 4

# Upper bound on the broadcast size of a node id and one number.
_NODE_BYTES = 64


@dataclass(frozen=True)
class KCore:
    """The core's ``users`` (``user_id, n_items``) and ``items`` (``item_id, n_users``).

    Counts include only ratings within the core.
    """

    users: DataFrame
    items: DataFrame

    def with_reasons(self, ratings: DataFrame) -> DataFrame:
        """Add the ``reason`` a row is excluded from the core, or null if it is included.

        The reason is one of ``unusable``, ``sparse_user``, ``sparse_item`` or ``sparse_both``.
        """
        valid_ratings = RatingRows(ratings.where(is_valid_rating())).join(
            self.users, self.items, "left"
        )
        is_sparse_user = F.isnull("n_items")
        is_sparse_item = F.isnull("n_users")
        reason = F.when(is_sparse_user & is_sparse_item, "sparse_both").when(
            is_sparse_user, "sparse_user"
        )
        reason = reason.when(is_sparse_item, "sparse_item")
        labelled = valid_ratings.select(*ratings.columns, reason.alias("reason"))
        return labelled.union(
            ratings.where(~is_valid_rating()).withColumn("reason", F.lit("unusable"))
        )


def compute_k_core(
    ratings: DataFrame, min_items: int = 10, min_users: int = 10
) -> KCore:
    """Compute the k-core of valid ratings with ``min_items`` per user and ``min_users`` per item.

    Duplicate user-item pairs count once. The core is unique and may be empty.
    """
    if min(min_items, min_users) < 1:
        raise ValueError("both minimums must be at least 1")
    nodes = _find_core_nodes(ratings, min_items, min_users)

    def get_degrees(prefix: str, min_degree: int) -> DataFrame:
        matching_nodes = nodes.where(F.col("node").startswith(prefix))
        return matching_nodes.select(
            F.substr("node", F.lit(2)).cast("bigint"), F.col("spare") + min_degree
        )

    users = get_degrees(_USER, min_items)
    items = get_degrees(_ITEM, min_users)
    return KCore(users.toDF("user_id", "n_items"), items.toDF("item_id", "n_users"))


def _node_id(prefix: str, key: str) -> Column:
    return F.concat(F.lit(prefix), F.col(key).cast("string"))


@keeps_only_result
def _find_core_nodes(ratings: DataFrame, min_items: int, min_users: int) -> DataFrame:
    spark = ratings.sparkSession
    should_remove = F.col("spare") < 0
    graph = _BipartiteGraph(ratings)
    checkpoint = IterationCheckpoint(spark)
    min_degree = F.when(F.col("node").startswith(_USER), min_items).otherwise(min_users)
    nodes = graph.degrees.select("node", (F.col("n_rows") - min_degree).alias("spare"))
    n_to_remove = nodes.where(should_remove).count()
    recent_removals = deque(maxlen=_PATIENCE)
    # A high slack limit covers most chains. A low one splits components too large for one task.
    slack_limits = cycle([2 * max(min_items, min_users), 2, 0])
    while n_to_remove:
        with scratch_scope(spark):
            if (
                len(recent_removals) == _PATIENCE
                and 2 * n_to_remove > recent_removals[0]
            ):
                nodes = graph.follow_chains(nodes, next(slack_limits))
                recent_removals.clear()
            else:
                nodes = graph.remove_leaving(nodes, n_to_remove)
                recent_removals.append(n_to_remove)
            nodes, (n_to_remove,) = materialize_with_metrics(
                nodes, F.count_if(should_remove), store=checkpoint.store
            )
    return nodes


class _BipartiteGraph:
    """Stores each distinct user-item pair as two ``node, other`` edges, one per direction."""

    def __init__(self, ratings: DataFrame):
        user = _node_id(_USER, "user_id")
        item = _node_id(_ITEM, "item_id")
        both_directions = F.arrays_zip(F.array(user, item), F.array(item, user))
        pairs = ratings.select("user_id", "item_id").distinct()
        self._links = materialize(
            pairs.select(F.inline(both_directions)).toDF("node", "other")
        )
        degrees = self._links.groupBy("node").agg(F.count("*").alias("n_rows"))
        self.degrees, self._hubs = materialize_groups(degrees, ["node"])

    def remove_leaving(self, nodes: DataFrame, n_to_remove: int) -> DataFrame:
        """Remove the nodes with negative slack and decrement their neighbours' slack."""
        removed_nodes = nodes.where(F.col("spare") < 0).select("node")
        if n_to_remove * _NODE_BYTES <= BROADCAST_BYTES.of(nodes):
            removed_edges = self._links.join(
                F.broadcast(removed_nodes), "node", "left_semi"
            )
        else:
            removed_edges = self._hubs.lookup(self._links, removed_nodes, "left_semi")
        decrements = removed_edges.groupBy(F.col("other").alias("node")).agg(
            F.count("*").alias("lost")
        )
        remaining = (
            nodes.where(F.col("spare") >= 0)
            .join(decrements, "node", "left")
            .fillna(0, "lost")
        )
        return remaining.select("node", (F.col("spare") - F.col("lost")).alias("spare"))

    def follow_chains(self, nodes: DataFrame, max_slack: int) -> DataFrame:
        """Peel the subgraph of nodes with at most ``max_slack``; mark peeled nodes for removal."""
        low_slack_nodes = nodes.where(F.col("spare") <= max_slack)
        user_edges = self._links.where(F.col("node").startswith(_USER))
        edges = self._hubs.lookup(user_edges, low_slack_nodes, "left_semi").select(
            *orient_edge("node", "other")
        )
        slack_lookups = {
            end: low_slack_nodes.toDF(end, f"{end}_spare") for end in ("src", "dst")
        }
        edges, n_edges = materialize_with_count(lookup_columns(edges, slack_lookups))

        components = find_connected_components(edges).select(
            F.col("tag").alias("src"), "family"
        )
        edges = materialize(
            HotKeys.among(edges, n_edges, ["src"]).lookup(edges, components)
        )
        affected_components = KeySet(
            edges.where(F.least("src_spare", "dst_spare") < 0).select("family")
        )
        edges = with_group_totals(affected_components.holding(edges), "family")

        edges_per_block = BLOCK_RATINGS.of(nodes)
        n_blocks = max(
            get_shuffle_partitions(nodes.sparkSession), 4 * n_edges // edges_per_block
        )
        salted = edges.withColumn(
            "band", hash_salt(count_salt_buckets("n_rows", edges_per_block), "src")
        )
        blocks = salted.withColumn(
            "block", hash_salt(F.lit(n_blocks), "family", "band")
        )
        peeled_nodes = blocks.groupBy("block").applyInArrow(doomed_nodes, "node string")
        marked = nodes.union(peeled_nodes.withColumn("spare", F.lit(-1)))
        return marked.groupBy("node").agg(F.min("spare").alias("spare"))
