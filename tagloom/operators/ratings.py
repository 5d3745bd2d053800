"""Rating validation, aggregation and train/test splits."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.hashing import DEFAULT_SEED, percent_bucket, portable_hash
from tagloom.functions.parsing import is_finite
from tagloom.operators.ranking import add_group_row_numbers
from tagloom.operators.skew import HotKeys, repeat_rows
from tagloom.parallel import map_concurrently

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
TRAIN_PERCENT = 80
DEFAULT_SPLIT_WEIGHTS = (0.8, 0.2)


def is_valid_rating() -> Column:
    """Check that a row has a user, an item and a finite rating of any range. Never null."""
    has_ids = F.isnotnull("user_id") & F.isnotnull("item_id")
    return has_ids & F.isnotnull("rating") & is_finite(F.col("rating"))


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep the rows that pass ``is_valid_rating``, as all other rating operators expect."""
    return ratings.where(is_valid_rating())


def aggregate_user_item_ratings(ratings: DataFrame) -> DataFrame:
    """Aggregate to one row per user and item, with ``rating_sum`` and ``n_ratings``.

    Repeated ratings all count, and pre-aggregating them keeps duplicates out of downstream joins.
    """
    return ratings.groupBy("user_id", "item_id").agg(
        F.sum("rating").alias("rating_sum"), F.count("*").alias("n_ratings")
    )


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and item, by ``ts``, then ``load_date``, then highest rating."""
    latest = F.max(F.struct("ts", "load_date", "rating")).alias("latest")
    return (
        ratings.groupBy("user_id", "item_id")
        .agg(latest)
        .select("user_id", "item_id", "latest.rating", "latest.ts", "latest.load_date")
    )


class RatingRows:
    """User-item rows with precomputed hot keys, for repeated joins to user and item tables."""

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._hot_users, self._hot_items = map_concurrently(
            rows.sparkSession,
            lambda key: HotKeys.find(rows, [key]),
            ["user_id", "item_id"],
        )

    def join(
        self, per_user: DataFrame, per_item: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a table keyed by ``user_id`` and one keyed by ``item_id``."""
        with_users = self._hot_users.lookup(self._rows, per_user, how)
        return self._hot_items.lookup(with_users, per_item, how)


def _split_label(in_train: Column) -> Column:
    return F.when(in_train, TRAIN).otherwise(TEST).alias("split")


def hash_split(
    ratings: DataFrame,
    keys: tuple[str, ...] = ("user_id", "item_id"),
    train_percent: int = TRAIN_PERCENT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``bucket`` and ``split`` from a hash of the keys, so new rows never reassign existing ones."""
    bucketed = ratings.withColumn("bucket", percent_bucket(seed, *keys))
    return bucketed.select("*", _split_label(F.col("bucket") < train_percent))


def train_and_test(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets of a DataFrame with a ``split`` column."""
    return split_df.where(F.col("split") == TRAIN), split_df.where(
        F.col("split") == TEST
    )


def temporal_holdout_split(ratings: DataFrame, test_divisor: int = 5) -> DataFrame:
    """Number each user's ratings in time order as ``pos``, and hold out the last ``1/test_divisor``."""
    numbered = add_group_row_numbers(ratings, ["user_id"], ["ts", "item_id", "rating"])
    n_train = F.col("group_size") - F.floor(F.col("group_size") / test_divisor)
    return numbered.select("*", _split_label(F.col("pos") <= n_train)).drop(
        "group_size"
    )


def normalize_split_weights(weights: Sequence[float]) -> dict[str, float]:
    """Normalize train/test or train/validation/test weights to sum to 1, keyed by split name."""
    split_names = {2: (TRAIN, TEST), 3: (TRAIN, VALIDATION, TEST)}.get(len(weights))
    if not split_names or min(weights) < 0 or not 0 < sum(weights) < math.inf:
        raise ValueError(
            f"needs two or three shares, none negative and not all zero: {weights}"
        )
    return {name: weight / sum(weights) for name, weight in zip(split_names, weights)}


def random_split(
    rows: DataFrame,
    weights: Sequence[float] = DEFAULT_SPLIT_WEIGHTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a random ``split`` in proportion to ``weights``, assigning duplicate rows independently.

    The assignment hashes each row's values and its index among its duplicates. It is independent
    of row order and partitioning, stable under task retries, and unaffected by new rows.
    Duplicates are counted before the shuffle, and heavily duplicated rows are spread across tasks.
    """
    fractions = normalize_split_weights(weights)
    value_cols = [f"value_{n}" for n in range(len(rows.columns))]
    row_counts = (
        rows.toDF(*value_cols).groupBy(*value_cols).agg(F.count("*").alias("n_copies"))
    )
    row_hash = portable_hash(
        seed, "copy", *(F.col(column).cast("string") for column in value_cols)
    )
    hashed = repeat_rows(row_counts, "n_copies", "copy").withColumn(
        "draw", row_hash / 2**32
    )
    bounds = zip(list(fractions)[:-1], accumulate(fractions.values()))
    split_label = F.coalesce(
        *(F.when(F.col("draw") < bound, name) for name, bound in bounds), F.lit(TEST)
    )
    return hashed.select(*value_cols, split_label).toDF(*rows.columns, "split")
