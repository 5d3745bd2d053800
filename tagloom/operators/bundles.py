"""Co-locate users' ratings with the tags of the rated items to avoid shuffling tag weights."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.hashing import hash_salt
from tagloom.operators.skew import HotKeys
from tagloom.parcels import shuffle_batches
from tagloom.sources.scratch import materialize, materialize_with_metrics
from tagloom.tuning import (
    BLOCK_RATINGS,
    CROWD_SIZE,
    HOT_KEY_ROWS,
    get_shuffle_partitions,
)

# Maximum number of tag lists in one packed profile.
_LISTS_PER_PROFILE = 5000

# Per-bundle capacity for ratings and for tags of rated items, in multiples of ``BLOCK_RATINGS``.
_BUNDLE_RATINGS, _BUNDLE_TAGS = 4, 8


class UserBundles:
    """Splits the ratings (``votes``), excluding ``hot_users``, into ``count`` bounded partitions.

    Each task receives one copy of the tags of the items its users rated. It therefore never
    receives more tags than it computes weight contributions, regardless of catalogue size.
    """

    def __init__(self, ratings: DataFrame, item_tags: DataFrame):
        hot_items = HotKeys.find(item_tags, ["item_id"], CROWD_SIZE.of(item_tags))
        lists_per_user = hot_items.with_band_count(ratings).groupBy("user_id")
        lists_per_user = lists_per_user.agg(F.sum("n_bands").alias("n_rows"))
        limit = min(HOT_KEY_ROWS.of(ratings), _LISTS_PER_PROFILE)
        self.hot_users = HotKeys.from_counts(lists_per_user, ["user_id"], limit)
        self.votes = self.hot_users.cold(ratings).selectExpr(
            "bigint(user_id) user_id", "item_id", "double(rating) rating"
        )
        tags = F.collect_list(F.struct(*item_tags.drop("item_id").columns)).alias(
            "tags"
        )
        tag_lists = hot_items.spread(item_tags, "tag").groupBy("item_id", "band")
        tag_lists = tag_lists.agg(tags, F.count("*").alias("n_tags"))
        self._lists, (n_tags,) = materialize_with_metrics(
            tag_lists, F.coalesce(F.sum("n_tags"), F.lit(0))
        )
        self.count = self._count_needed(n_tags)

    def by_hash(self) -> DataFrame:
        """Hash-partition by user, placing each bundle's batches in a single partition."""
        return self._delivered(self.count, self._hashed(self.count))

    def by_range(self, weights: DataFrame) -> DataFrame:
        """Like ``by_hash``, but range-partition by user and include hot users' stored ``weights``.

        A partition boundary may split a hot user's weights, but never a user's ratings.
        """
        n_extra = weights.count() // (_BUNDLE_RATINGS * BLOCK_RATINGS.of(weights))
        combined = self.votes.unionByName(weights, allowMissingColumns=True)
        partitioned = combined.repartitionByRange(
            self.count + n_extra, "user_id", "tag"
        )
        # Range boundaries are sampled, so materialize to give every reader the same partitioning.
        assigned = materialize(
            partitioned.withColumn("address", F.spark_partition_id())
        )
        ratings = assigned.where(F.isnull("weight")).select(
            *self.votes.columns, "address"
        )
        weights = assigned.where(F.isnotnull("weight")).select(
            *weights.columns, "address"
        )
        return self._delivered(self.count + n_extra, ratings, weights=weights)

    def _delivered(
        self, n_partitions: int, ratings: DataFrame, **extra_tables: DataFrame
    ) -> DataFrame:
        tags = self._lists_for(ratings).select("address", "item_id", F.inline("tags"))
        return shuffle_batches(n_partitions, ratings=ratings, tags=tags, **extra_tables)

    def _hashed(self, n_partitions: int) -> DataFrame:
        return self.votes.withColumn(
            "address", hash_salt(F.lit(n_partitions), "user_id")
        )

    def _lists_for(self, ratings: DataFrame) -> DataFrame:
        partition_items = ratings.select("address", "item_id").distinct()
        return partition_items.join(self._lists.hint("merge"), "item_id")

    def _count_needed(self, n_tags: int) -> int:
        spark = self.votes.sparkSession
        block_size = BLOCK_RATINGS.of(self.votes)
        n_cores = min(
            spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
        )
        tasks_per_core = math.ceil(
            self.votes.count() / (_BUNDLE_RATINGS * block_size * n_cores)
        )
        n_partitions = n_cores * max(tasks_per_core, 1)
        tag_capacity = _BUNDLE_TAGS * block_size
        while (
            n_tags > tag_capacity
            and self._n_sent(n_partitions) > tag_capacity * n_partitions
        ):
            n_partitions *= 2
        return n_partitions

    def _n_sent(self, n_partitions: int) -> int:
        return (
            self._lists_for(self._hashed(n_partitions)).agg(F.sum("n_tags")).first()[0]
            or 0
        )
