"""Joins that stay balanced when one key holds a large share of the rows.

Adaptive execution splits a skewed join only if both sides come straight from a shuffle and no later
step reuses the join's partitioning, and it detects skew by input size alone. That usually suffices
for a join of two materialized tables. The joins here cover the remaining cases: an aggregate on the
join key before or after the join, and keys whose output is much larger than their input.

Each join starts by counting rows per key. A size-limited list of the most frequent keys is
broadcast so that their rows need not be shuffled. If the hot keys exceed that limit, the full set
is also materialized as a table, so every hot key can still be salted or tiled.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.hashing import (
    DEFAULT_SEED,
    hash_salt,
    count_salt_buckets,
    explode_salts,
)
from tagloom.sources.scratch import (
    Materializer,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from tagloom.tuning import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    MAX_HOT_KEYS,
    TILE_ROWS,
    repartition_without_coalescing,
    get_shuffle_partitions,
)

_SAMPLED_ROWS_PER_HOT_KEY = 50
_MIN_ROWS_PER_TASK = 1000


@dataclass(frozen=True)
class HotKeys:
    """The values of ``keys`` that have more than ``min_rows`` rows. Falsy if there are none.

    ``listed`` is a broadcast table of the most frequent hot keys. ``stored`` is a materialized
    table of all hot keys, set only when they do not all fit in ``listed``.
    """

    keys: list[str]
    min_rows: int
    listed: DataFrame | None = None
    stored: DataFrame | None = None

    @staticmethod
    def find(
        rows: DataFrame, keys: Sequence[str], min_rows: int | None = None
    ) -> "HotKeys":
        """Detect hot keys from exact row counts per key."""
        counts = rows.groupBy(*keys).agg(F.count("*").alias("n_rows"))
        return HotKeys.from_counts(counts, keys, min_rows)

    @staticmethod
    def among(rows: DataFrame, n_rows: float, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys, skipping the count if the total ``n_rows`` is too small to have any."""
        threshold = HOT_KEY_ROWS.of(rows)
        return (
            HotKeys.find(rows, keys)
            if n_rows > threshold
            else HotKeys(list(keys), threshold)
        )

    @staticmethod
    def estimate(rows: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Estimate hot keys by sampling a materialized table with too many keys to count cheaply.

        Detects keys that exceed the hot key threshold or one task's share of the rows. A key with
        twice that many rows is almost never missed, and a miss does not affect correctness.
        """
        rows_per_task = max(
            rows.count() // get_shuffle_partitions(rows.sparkSession),
            _MIN_ROWS_PER_TASK,
        )
        min_rows = min(HOT_KEY_ROWS.of(rows), rows_per_task)
        fraction = min(_SAMPLED_ROWS_PER_HOT_KEY / min_rows, 1.0)
        counts = rows.sample(fraction, DEFAULT_SEED).groupBy(*keys)
        counts = counts.agg(F.ceil(F.count("*") / fraction).alias("n_rows"))
        return HotKeys.from_counts(counts, keys, min_rows)

    @staticmethod
    def from_counts(
        counts: DataFrame,
        keys: Sequence[str],
        min_rows: int | None = None,
        *extra_columns: str,
    ) -> "HotKeys":
        """Select hot keys from precomputed ``n_rows`` per key, retaining ``extra_columns``."""
        min_rows = min_rows or HOT_KEY_ROWS.of(counts)
        max_keys = MAX_HOT_KEYS.of(counts)
        hot_counts = counts.select(*keys, "n_rows", *extra_columns).where(
            F.col("n_rows") > min_rows
        )
        top_keys = hot_counts.orderBy(F.desc("n_rows")).limit(max_keys + 1).toArrow()
        if not len(top_keys):
            return HotKeys(list(keys), min_rows)
        while max_keys > 1 and top_keys[:max_keys].nbytes > BROADCAST_BYTES.of(counts):
            max_keys //= 2
        broadcast_keys = F.broadcast(
            counts.sparkSession.createDataFrame(top_keys[:max_keys])
        )
        return HotKeys(
            list(keys),
            min_rows,
            broadcast_keys,
            materialize(hot_counts) if len(top_keys) > max_keys else None,
        )

    def __bool__(self) -> bool:
        return self.listed is not None

    def hot(self, rows: DataFrame) -> DataFrame:
        """Return the rows that have a hot key."""
        return self.join(rows, "left_semi") if self else rows.limit(0)

    def cold(self, rows: DataFrame) -> DataFrame:
        """Return the rows that do not have a hot key."""
        return self.join(rows, "left_anti") if self else rows

    def join(self, rows: DataFrame, how: str, *columns: Column) -> DataFrame:
        """Join ``rows`` to the hot key table, adding ``columns`` computed from that table.

        Requires at least one hot key.
        """
        if self.stored is None:
            return rows.join(self.listed.select(*self.keys, *columns), self.keys, how)
        return self._join_apart(
            rows,
            *(
                keys_df.select(*self.keys, *columns)
                for keys_df in (self.stored, self.listed)
            ),
            how,
        )

    def lookup(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a table with one row per key, broadcasting hot key matches to avoid a shuffle.

        Falls back to a salted join if the matching rows are too large to broadcast.
        """
        if not self:
            return rows.join(lookup_df, self.keys, how)
        matches = lookup_df.join(self.listed, self.keys, "left_semi")
        matches, (n_bytes,) = materialize_with_metrics(
            matches, _estimate_size_bytes(lookup_df)
        )
        if (n_bytes or 0) <= BROADCAST_BYTES.of(rows):
            return self._join_apart(rows, lookup_df, F.broadcast(matches), how)
        # Salt by a materialized row ID: it separates duplicate rows and is stable across retries.
        numbered = materialize(
            rows.withColumn("row_serial", F.monotonically_increasing_id())
        )
        salted = self.spread(numbered, "row_serial").drop("row_serial")
        return salted.join(self.replicate(lookup_df), [*self.keys, "band"], how).drop(
            "band"
        )

    def spread(self, rows: DataFrame, *salt_columns: str) -> DataFrame:
        """Salt hot keys by hashing ``salt_columns`` into ``band``; repartition by key and salt."""
        salted = self.with_band_count(rows).withColumn(
            "band", hash_salt(F.col("n_bands"), *salt_columns)
        )
        return repartition_without_coalescing(
            salted.drop("n_bands"), *self.keys, "band"
        )

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row for every salt value (``band``) that ``spread`` can give its key."""
        salted = self.with_band_count(lookup_df).withColumn(
            "band", explode_salts(F.col("n_bands"))
        )
        return salted.drop("n_bands")

    def with_band_count(self, rows: DataFrame) -> DataFrame:
        """Add ``n_bands``, the key's number of salt buckets of about ``min_rows`` rows each."""
        if not self:
            return rows.withColumn("n_bands", F.lit(1))
        n_buckets = count_salt_buckets("n_rows", self.min_rows).alias("n_bands")
        return self.join(rows, "left", n_buckets).fillna(1, "n_bands")

    def _join_apart(
        self, rows: DataFrame, lookup_df: DataFrame, broadcast_df: DataFrame, how: str
    ) -> DataFrame:
        """Join rows with a ``listed`` key to ``broadcast_df`` and the rest to ``lookup_df``.

        Each remaining key has only a small fraction of the rows, so it is safe to shuffle.
        """
        shuffle_joined = rows.join(self.listed, self.keys, "left_anti").join(
            lookup_df, self.keys, how
        )
        broadcast_joined = rows.join(self.listed, self.keys, "left_semi").join(
            broadcast_df, self.keys, how
        )
        return shuffle_joined.unionByName(broadcast_joined)


def lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed ``rows`` to a table with one row per key (inner, left, semi or anti join)."""
    return HotKeys.find(rows, keys).lookup(rows, lookup_df, how)


class KeySet:
    """The distinct non-null values of a single-column table, used to filter rows on that column.

    The values are broadcast if they are small enough; otherwise a skew-aware join is used.
    """

    def __init__(self, values: DataFrame):
        (self._key,) = values.columns
        self.values, (n_bytes,) = materialize_with_metrics(
            values.dropna().distinct(), _estimate_size_bytes(values)
        )
        self._is_small = (n_bytes or 0) <= BROADCAST_BYTES.of(values)

    def holding(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        return self._join(rows.where(F.isnotnull(self._key)), "left_semi")

    def lacking(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is null or not in the set."""
        if self._is_small:
            return self._join(rows, "left_anti")
        has_key = F.isnotnull(self._key)
        return self._join(rows.where(has_key), "left_anti").union(rows.where(~has_key))

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        if self._is_small:
            return rows.join(F.broadcast(self.values), self._key, how).select(
                *rows.columns
            )
        return lookup(rows, self.values, [self._key], how).select(*rows.columns)


def _estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the broadcast size of ``df`` in bytes."""
    return F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))


def lookup_columns(
    rows: DataFrame, tables_by_key: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Materialize ``rows`` and join one lookup table per key column, e.g. both edge endpoints."""
    joined, n_rows = materialize_with_count(rows)
    hot_keys_per_column = [
        HotKeys.among(joined, n_rows, [key]) for key in tables_by_key
    ]
    for hot_keys, lookup_df in zip(hot_keys_per_column, tables_by_key.values()):
        joined = hot_keys.lookup(joined, lookup_df, how)
    return joined


def with_group_totals(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add the group's ``n_rows`` and ``aggregates`` to each row, without a window function."""
    groups = rows.groupBy(key).agg(F.count("*").alias("n_rows"), *aggregates)
    groups, hot_keys = materialize_groups(groups, [key])
    return hot_keys.lookup(rows, groups)


def with_key_totals(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-key ``aggregates`` to materialized rows whose groups are mostly small.

    Non-hot keys use a window, which takes one shuffle. Hot keys are aggregated separately and
    joined back to avoid shuffling their rows.
    """
    hot_keys = HotKeys.estimate(rows, keys)
    window = Window.partitionBy(*keys)
    cold_rows = hot_keys.cold(rows).withColumns(
        {name: aggregates[name].over(window) for name in aggregates}
    )
    if not hot_keys:
        return cold_rows
    hot_rows = hot_keys.hot(rows)
    hot_totals = hot_rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return cold_rows.unionByName(hot_keys.lookup(hot_rows, materialize(hot_totals)))


def materialize_groups(
    groups: DataFrame, keys: Sequence[str], store: Materializer = materialize
) -> tuple[DataFrame, HotKeys]:
    """Materialize a table with ``n_rows`` per key and return it with its hot keys."""
    threshold = HOT_KEY_ROWS.of(groups)
    groups, (n_hot,) = materialize_with_metrics(
        groups, F.count_if(groups.n_rows > threshold), store=store
    )
    return groups, (
        HotKeys.from_counts(groups, keys) if n_hot else HotKeys(list(keys), threshold)
    )


@dataclass(frozen=True)
class AnchoredTable:
    """A large, pre-partitioned table for repeated joins to tables with one row per key."""

    rows: DataFrame
    hot_keys: HotKeys

    def join(self, lookup_df: DataFrame) -> DataFrame:
        """Inner join to ``lookup_df``, shuffling only that side."""
        return self.rows.join(
            self.hot_keys.replicate(lookup_df), [*self.hot_keys.keys, "band"]
        )


@contextmanager
def anchored(rows: DataFrame, key: str, spread_by: str) -> Iterator[AnchoredTable]:
    """Partition and cache ``rows`` for iterative joins. Lost partitions are recomputed."""
    hot_keys = HotKeys.find(rows, [key])
    cached = (
        hot_keys.spread(rows, spread_by).sortWithinPartitions(key, "band").persist()
    )
    try:
        # Populate the cache first; only then can later query plans use its partitioning.
        cached.count()
        yield AnchoredTable(cached, hot_keys)
    finally:
        cached.unpersist()


def fits_broadcast(rows: DataFrame, row_bytes: Column) -> bool:
    """Return whether ``rows`` fits the broadcast limit; False if auto-broadcast is disabled."""
    if rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES.of(rows)


def fan_out_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join at full parallelism, for joins whose output is much larger than their input."""
    return repartition_without_coalescing(left, *keys).join(
        repartition_without_coalescing(right, *keys).hint("merge"), list(keys)
    )


def split_into_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    id_columns: tuple[str, str],
    tile_rows: int,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt ``key`` on both sides so that a tile has at most about ``tile_rows`` rows per side.

    For a hot key, each side is hashed into salt buckets by its column in ``id_columns`` and
    replicated for every bucket of the other side, so each left-right pair of rows falls in exactly
    one tile. Returns both sides and the join keys that identify a tile.
    """
    combined = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    counts = combined.groupBy(key).agg(
        F.count_if("is_left").alias("n_left"),
        F.count_if(~F.col("is_left")).alias("n_right"),
    )
    counts = counts.where(F.least("n_left", "n_right") > 0)
    counts = counts.withColumn("n_rows", F.greatest("n_left", "n_right"))
    hot_keys = HotKeys.from_counts(counts, [key], tile_rows, "n_left", "n_right")
    if not hot_keys:
        return left, right, [key]

    bucket_counts = [
        count_salt_buckets(f"n_{s}", tile_rows).alias(f"{s}_bands")
        for s in ("left", "right")
    ]

    def add_salts(
        rows: DataFrame, id_column: str, side: str, other_side: str
    ) -> DataFrame:
        return (
            hot_keys.join(rows, "left", *bucket_counts)
            .fillna(1, ["left_bands", "right_bands"])
            .withColumn(f"{side}_band", hash_salt(F.col(f"{side}_bands"), id_column))
            .withColumn(
                f"{other_side}_band", explode_salts(F.col(f"{other_side}_bands"))
            )
            .drop("left_bands", "right_bands")
        )

    left_id, right_id = id_columns
    tile_keys = [key, "left_band", "right_band"]
    return (
        add_salts(left, left_id, "left", "right"),
        add_salts(right, right_id, "right", "left"),
        tile_keys,
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, id_columns: tuple[str, str]
) -> DataFrame:
    """Run a many-to-many inner join that distributes the output of a hot key across tasks.

    ``id_columns`` names one column per side that distinguishes rows with the same key.
    """
    left, right, tile_keys = split_into_tiles(
        left, right, key, id_columns, TILE_ROWS.of(left)
    )
    return fan_out_join(left, right, tile_keys).drop("left_band", "right_band")


def repeat_rows(rows: DataFrame, count_column: str, index_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times (at least once), with a 1-based ``index_column``.

    A row with a very large count is split into chunks and repartitioned before it is exploded.
    """
    chunk_size = HOT_KEY_ROWS.of(rows)
    extra_starts = F.sequence(
        F.lit(chunk_size + 1).cast("bigint"), F.col(count_column), F.lit(chunk_size)
    )
    first_chunks = rows.withColumn("chunk_start", F.lit(1).cast("bigint"))
    extra_chunks = rows.where(F.col(count_column) > chunk_size).withColumn(
        "chunk_start", F.explode(extra_starts)
    )
    chunks = first_chunks.union(
        repartition_without_coalescing(extra_chunks, "chunk_start", count_column)
    )
    indices = F.sequence(
        "chunk_start", F.least(count_column, F.col("chunk_start") + (chunk_size - 1))
    )
    return chunks.withColumn(index_column, F.explode(indices)).drop("chunk_start")
