"""Item-based collaborative filtering: predict a rating from the user's ratings of similar items.

A user's *value* for an item is the mean of their ratings of it, and their *deviation* is that value
minus the item's mean value. Item similarity is the cosine of the deviations over all users (Sarwar,
Karypis, Konstan and Riedl, 2001).

The neighbours are exact, but the table of all item pairs is never materialized or shuffled. Items
are hash-partitioned into blocks, and each pair of blocks is processed by a task that computes the
inner products and keeps the top k. A deviation is shuffled once per block in which its user has
ratings. Two kinds of item are handled separately:

- An item with more raters than fit in a block is joined to its raters' lists and partially
  aggregated there; only the partial sums are shuffled.
- Neighbours must share ``min_users`` users, so candidate generation can skip ``min_users - 1`` of
  an item's users. If its most active users have far longer lists than the rest, they are
  *deferred*: looked up only for the candidate pairs. This prevents a user who rated every item
  from generating every item pair.
"""

import json
import math
from dataclasses import asdict, dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.functions.co_ratings import top_k_item_products
from tagloom.functions.hashing import hash_salt, count_salt_buckets
from tagloom.functions.scores import round_score
from tagloom.operators.ranking import top_k_per_group
from tagloom.operators.skew import (
    HotKeys,
    lookup,
    materialize_groups,
    tiled_join,
    with_group_totals,
)
from tagloom.parallel import run_concurrently
from tagloom.sources import files
from tagloom.sources.scratch import keeps_only_result, materialize, write_table
from tagloom.tuning import BLOCK_RATINGS, TILE_ROWS, repartition_without_coalescing

MEANS_SCHEMA = "item_id bigint, n_users bigint, mean double"
NEIGHBOURS_SCHEMA = (
    "item_id bigint, pos int, other_id bigint, sim double, n_common bigint"
)

_SETTINGS_FILE = "settings.json"
_PAIR_KEYS = ["user_id", "item_id"]
_PRODUCTS_SCHEMA = "item_id bigint, other_id bigint, n_common bigint, sim double"

# Items whose deviation vector has a smaller norm are excluded from the similarity search.
_MIN_NORM = 1e-6

# Similarities are rounded to this many decimal places for comparison.
_DECIMALS = 9

# Accumulating this many products in place costs about as much as shuffling one row.
_PRODUCTS_PER_ROW = 20

# Number of packed deviations that take up the same space in a task as one rating.
_ENTRIES_PER_RATING = 3

# Block pairs run in batches, each writing at most about this many copies of the entries to disk.
_COPIES_PER_WAVE = 6


@dataclass(frozen=True)
class NeighbourSettings:
    """Model parameters: up to ``k`` neighbours per item, each sharing at least ``min_users`` users."""

    k: int = 50
    min_users: int = 3

    def __post_init__(self) -> None:
        if min(self.k, self.min_users) < 1:
            raise ValueError(f"both numbers must be at least 1 in {self}")


@dataclass(frozen=True)
class NeighbourModel:
    """Item means and neighbours with positive ``sim``, ranked by descending ``sim`` and then id."""

    settings: NeighbourSettings
    means: DataFrame
    neighbours: DataFrame

    def predict(self, history: DataFrame, queries: DataFrame) -> DataFrame:
        """Add ``n_neighbours``, the unclipped ``prediction`` and the item's mean as ``baseline``.

        The prediction is the baseline plus the similarity-weighted mean of the user's deviations on
        the item's neighbours that they rated in ``history``. Any valid ratings can serve as history,
        so new users do not require a refit. Rows with unknown items are dropped; duplicates are kept.
        """
        neighbour_lists = self.neighbours.groupBy("item_id").agg(
            F.collect_list("other_id").alias("near")
        )
        query_pairs = lookup(
            materialize(queries.select(*_PAIR_KEYS).distinct()),
            neighbour_lists,
            ["item_id"],
        )
        deviations = lookup(
            materialize(_average_repeated_ratings(history)), self.means, ["item_id"]
        )
        deviations = materialize(
            deviations.select(
                *_PAIR_KEYS, (F.col("value") - F.col("mean")).alias("unit")
            )
        )
        deviations = _lists(
            with_group_totals(deviations, "user_id").withColumnRenamed(
                "n_rows", "n_rated"
            )
        )
        # Intersect the arrays before exploding, so only neighbours that the user rated become rows.
        rated_neighbour = F.explode(F.array_intersect("other_ids", "near"))
        deviation = F.element_at(
            "other_units", F.expr("int(array_position(other_ids, other_id))")
        )
        matches = tiled_join(
            query_pairs, deviations, "user_id", ("item_id", "part")
        ).withColumn("other_id", rated_neighbour)
        matches = materialize(
            matches.select(*_PAIR_KEYS, "other_id", deviation.alias("by"))
        )
        offset = F.sum(F.col("sim") * F.col("by")) / F.sum("sim")
        similarities = self.neighbours.select("item_id", "other_id", "sim")
        offsets = (
            lookup(matches, similarities, ["item_id", "other_id"])
            .groupBy(*_PAIR_KEYS)
            .agg(F.count("*").alias("n_neighbours"), offset.alias("shift"))
        )
        with_offsets = lookup(queries, materialize(offsets), _PAIR_KEYS, "left")
        baselines = self.means.select("item_id", F.col("mean").alias("baseline"))
        with_baselines = HotKeys.find(queries, ["item_id"]).lookup(
            with_offsets, baselines
        )
        with_baselines = with_baselines.fillna(0, ["n_neighbours", "shift"])
        return with_baselines.withColumn(
            "prediction", F.col("baseline") + F.col("shift")
        ).drop("shift")

    def save(self, folder: str) -> "NeighbourModel":
        """Write ``means``, ``neighbours`` and the settings, and return the reloaded model."""
        spark = self.means.sparkSession
        settings_file = files.join(folder, _SETTINGS_FILE)
        # An empty settings file marks the model as incomplete, so a partial overwrite cannot be loaded.
        files.write_note(spark, settings_file, "")
        write_table(self.means, files.join(folder, "means"))
        write_table(self.neighbours, files.join(folder, "neighbours"))
        files.write_note(spark, settings_file, json.dumps(asdict(self.settings)))
        return NeighbourModel.load(spark, folder)

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "NeighbourModel":
        """Load a saved model."""
        if not (
            settings := files.read_control_file(
                spark, files.join(folder, _SETTINGS_FILE)
            )
        ):
            raise FileNotFoundError(f"no complete model in {folder}")
        return NeighbourModel(
            NeighbourSettings(**json.loads(settings)),
            spark.read.schema(MEANS_SCHEMA).parquet(files.join(folder, "means")),
            spark.read.schema(NEIGHBOURS_SCHEMA).parquet(
                files.join(folder, "neighbours")
            ),
        )


def fit_neighbours(
    ratings: DataFrame, settings: NeighbourSettings = NeighbourSettings()
) -> NeighbourModel:
    """Fit the model to valid ratings."""
    values = materialize(_average_repeated_ratings(ratings))
    # var_pop is computed incrementally, avoiding the cancellation error of a difference of squares.
    norm = F.sqrt(F.var_pop("value") * F.count("*")).alias("length")
    aggregates = F.count("*").alias("n_rows"), F.avg("value").alias("mean"), norm
    item_stats, hot_items = materialize_groups(
        values.groupBy("item_id").agg(*aggregates), ["item_id"]
    )
    is_eligible = (F.col("n_rows") >= settings.min_users) & (
        F.col("length") >= _MIN_NORM
    )
    normalized_deviation = ((F.col("value") - F.col("mean")) / F.col("length")).alias(
        "unit"
    )
    entries = hot_items.lookup(values, item_stats.where(is_eligible)).select(
        *_PAIR_KEYS, normalized_deviation
    )
    means = item_stats.select("item_id", F.col("n_rows").alias("n_users"), "mean")
    return NeighbourModel(settings, means, _find_nearest_items(entries, settings))


def _average_repeated_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy(*_PAIR_KEYS).agg(F.avg("rating").alias("value"))


@keeps_only_result
def _find_nearest_items(entries: DataFrame, settings: NeighbourSettings) -> DataFrame:
    def select_top_k(pairs: DataFrame) -> DataFrame:
        sim = round_score("sim", _DECIMALS)
        eligible = pairs.where((F.col("n_common") >= settings.min_users) & (sim > 0))
        top_k = top_k_per_group(
            eligible, ["item_id"], [sim.desc(), "other_id"], settings.k
        )
        return top_k.select("item_id", "pos", "other_id", "sim", "n_common")

    products = ItemInnerProducts(materialize(entries), settings.min_users)
    compute_block_products = partial(products.of_plain_items, settings.k)
    pair_dfs = run_concurrently(
        entries.sparkSession, compute_block_products, products.of_other_items
    )
    return select_top_k(DataFrame.unionByName(*pair_dfs))


class ItemInnerProducts:
    """Inner products between items, computed from materialized ``user_id, item_id, unit`` entries.

    ``of_plain_items`` and ``of_other_items`` both return ``item_id, other_id, n_common, sim``. Their
    union contains each item's top pairs with at least ``min_users`` common users. ``items`` holds
    each item's ``deferred`` users, its ``n_users``, and its number of products as ``n_rows``.
    """

    def __init__(self, entries: DataFrame, min_users: int):
        self._min_users = min_users
        with_user_counts = with_group_totals(entries, "user_id").withColumnRenamed(
            "n_rows", "n_rated"
        )
        self._entries = materialize(with_user_counts)
        self._lists, self.items = run_concurrently(
            entries.sparkSession, self._pack, self._plan
        )
        self._block_entries = _ENTRIES_PER_RATING * BLOCK_RATINGS.of(entries)
        self._fits_block = F.col("n_users") <= self._block_entries
        self._is_plain = (F.size("deferred") == 0) & self._fits_block
        item_counts = self.items.select("item_id", F.col("n_users").alias("n_rows"))
        self._hot_items = HotKeys.from_counts(item_counts, ["item_id"])
        self._busy_items = HotKeys.from_counts(
            self.items.where(~self._is_plain), ["item_id"]
        )

    def of_plain_items(self, k: int) -> DataFrame:
        """Return the top ``k`` pairs per block for items that fit a block and have no deferred users."""
        min_users = self._min_users
        spark_context = self._entries.sparkSession.sparkContext
        min_blocks = math.ceil(self._entries.count() / self._block_entries)
        n_blocks = max(min_blocks, math.isqrt(2 * spark_context.defaultParallelism))
        n_tiles = math.comb(n_blocks + 1, 2)
        n_batches = math.ceil(n_blocks / _COPIES_PER_WAVE)
        block_lists = self._by_block(n_blocks).withColumn(
            "other_block", F.explode("blocks")
        )
        high_block = F.greatest("block", "other_block")
        low_block = F.least("block", "other_block")
        tile_id = (
            F.shiftright(high_block.cast("bigint") * (high_block + 1), 1) + low_block
        )

        def search_tile(tile_lists: pa.Table) -> pa.Table:
            return top_k_item_products(tile_lists, k, min_users, _DECIMALS)

        def process_batch(batch_index: int) -> DataFrame:
            tiles = block_lists.drop("blocks").where(tile_id % n_batches == batch_index)
            tiles = tiles.withColumn("tile", (tile_id / n_batches).cast("int"))
            tiles = tiles.repartitionById(
                math.ceil(n_tiles / n_batches), "tile"
            ).groupBy("tile")
            return materialize(tiles.applyInArrow(search_tile, _PRODUCTS_SCHEMA))

        return reduce(DataFrame.union, map(process_batch, range(n_batches)))

    def of_other_items(self) -> DataFrame:
        """Return the pairs that ``of_plain_items`` does not cover.

        These are the pairs of items that exceed a block or have deferred users, plus the pairs
        between the remaining items and those that exceed a block.
        """
        pairs = self._sum_in_shuffle(self.items.where(~self._is_plain))
        pairs = materialize(pairs.where(F.col("n_common") >= self._min_users))
        oversized_items = self.items.where(~self._fits_block).select("item_id")
        reversed_pairs = self._busy_items.lookup(pairs, oversized_items, "left_semi")
        reversed_pairs = reversed_pairs.toDF("other_id", "item_id", "n_common", "sim")
        plain_items = self.items.where(self._is_plain)
        return pairs.unionByName(
            reversed_pairs.join(plain_items, "item_id", "left_semi")
        )

    def _by_block(self, n_blocks: int) -> DataFrame:
        """Collect each user's entries into arrays per ``block``, listing all their ``blocks``."""
        items = self.items.where(self._fits_block).select(
            "item_id", self._is_plain.alias("asks")
        )
        entries = self._hot_items.lookup(self._entries.where("n_rated > 1"), items)
        user_entries = F.collect_list(F.struct("item_id", "unit", "asks")).alias("own")
        user_blocks = F.collect_list("block").over(Window.partitionBy("user_id"))
        return materialize(
            repartition_without_coalescing(entries, "user_id")
            .groupBy("user_id", hash_salt(F.lit(n_blocks), "item_id").alias("block"))
            .agg(user_entries)
            .select(
                "user_id", "block", user_blocks, "own.item_id", "own.unit", "own.asks"
            )
            .toDF("user_id", "block", "blocks", "item_ids", "units", "asks")
        )

    def _sum_in_shuffle(self, items: DataFrame) -> DataFrame:
        candidates = _sum_products(self._meet(items))
        candidates = candidates.where(
            F.col("n_common") + F.col("n_deferred") >= self._min_users
        )
        with_deferred = self._busy_items.lookup(
            materialize(candidates), items.select("item_id", "deferred")
        )
        other_entries = self._entries.select(*_PAIR_KEYS, "unit").toDF(
            "user_id", "other_id", "other_unit"
        )
        deferred_sum = F.coalesce(
            F.sum(F.col("unit") * F.col("other_unit")), F.lit(0.0)
        )
        return (
            with_deferred.select(
                "item_id", "other_id", "n_common", "sim", F.inline_outer("deferred")
            )
            .join(other_entries, ["user_id", "other_id"], "left")
            .groupBy("item_id", "other_id")
            .agg(
                (F.max("n_common") + F.count("other_unit")).alias("n_common"),
                (F.max("sim") + deferred_sum).alias("sim"),
            )
        )

    def _pack(self) -> DataFrame:
        return materialize(_lists(self._entries))

    def _plan(self) -> DataFrame:
        order_by = [F.desc("n_rated"), "user_id"]
        max_deferred = self._min_users - 1
        most_active_users = (
            top_k_per_group(self._entries, ["item_id"], order_by, max_deferred)
            .groupBy("item_id")
            .agg(
                F.collect_list(F.struct("user_id", "unit")).alias("busiest"),
                F.sum("n_rated").alias("n_theirs"),
            )
        )
        totals = F.sum("n_rated").alias("n_all"), F.count("*").alias("n_users")
        items = self._entries.groupBy("item_id").agg(*totals)
        n_remaining_products = F.col("n_all") - F.col("n_theirs")
        should_defer = F.col("n_theirs") > _PRODUCTS_PER_ROW * n_remaining_products
        item_plan = items.join(most_active_users, "item_id", "left").select(
            "item_id",
            "n_users",
            F.when(should_defer, F.col("busiest"))
            .otherwise(F.array())
            .alias("deferred"),
            F.when(should_defer, n_remaining_products)
            .otherwise(F.col("n_all"))
            .alias("n_rows"),
        )
        return materialize(item_plan)

    def _meet(self, items: DataFrame) -> DataFrame:
        """Join each non-deferred entry of ``items`` to all of its user's packed lists."""
        deferred_users = items.select(
            "item_id", F.col("deferred.user_id").alias("deferred")
        )
        entries = self._hot_items.lookup(self._entries, deferred_users)
        entries = entries.where(~F.array_contains("deferred", F.col("user_id")))
        entries = entries.select(
            *_PAIR_KEYS, "unit", F.size("deferred").alias("n_deferred")
        )
        return tiled_join(
            materialize(entries), self._lists, "user_id", ("item_id", "part")
        )


def _lists(entries: DataFrame) -> DataFrame:
    """Collect each user's entries into arrays, salted according to ``n_rated`` to keep them short."""
    salt = hash_salt(count_salt_buckets("n_rated", TILE_ROWS.of(entries)), "item_id")
    salted = repartition_without_coalescing(
        entries.withColumn("part", salt), "user_id", "part"
    )
    user_entries = F.collect_list(F.struct("item_id", "unit")).alias("own")
    packed = salted.groupBy("user_id", "part").agg(user_entries)
    packed = packed.select("user_id", "part", "own.item_id", "own.unit")
    return packed.toDF("user_id", "part", "other_ids", "other_units")


def _sum_products(joined_entries: DataFrame) -> DataFrame:
    other_items = F.posexplode("other_ids").alias("place", "other_id")
    product = F.col("unit") * F.col("other_units")[F.col("place")]
    return (
        joined_entries.select(
            "item_id", "n_deferred", "unit", "other_units", other_items
        )
        .where(F.col("item_id") != F.col("other_id"))
        .groupBy("item_id", "n_deferred", "other_id")
        .agg(F.count("*").alias("n_common"), F.sum(product).alias("sim"))
    )
