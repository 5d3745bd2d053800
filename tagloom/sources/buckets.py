"""Parquet tables hash-partitioned on one column, so that an update rewrites few files."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.functions.hashing import hash_salt
from tagloom.functions.parcels import unpack
from tagloom.parallel import map_concurrently
from tagloom.parcels import pack_batches
from tagloom.session import overridden
from tagloom.sources import files
from tagloom.sources.scratch import write_table
from tagloom.sources.tables import column_names, empty_table

_BUCKET_COLUMN = "bucket"

# Prefixes of the directories where Spark stages files until a write is committed.
_STAGING_DIR_PREFIXES = (".spark-staging", "_temporary")

# A task that exceeds this limit holds only a small part of each bucket, so sorting is cheap.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent output writers to avoid a sort that spills to disk."""
    return overridden(spark, _CONCURRENT_WRITERS_CONF)


@dataclass(frozen=True)
class BucketedTable:
    """A table hash-partitioned on ``key`` into ``n_buckets`` subdirectories.

    Buckets are not versioned: overwriting one discards its previous contents.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: str
    n_buckets: int

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Read the table, optionally pruning the scan to the given buckets."""
        rows = self.spark.read.schema(f"{self.schema}, {_BUCKET_COLUMN} int").parquet(
            self.folder
        )
        return (
            rows if buckets is None else rows.where(rows[_BUCKET_COLUMN].isin(*buckets))
        ).drop(_BUCKET_COLUMN)

    def bucket(self) -> Column:
        """Return an expression that computes the bucket id from the key column."""
        return hash_salt(F.lit(self.n_buckets), self.key).alias(_BUCKET_COLUMN)

    def buckets_for(self, changed_rows: DataFrame) -> list[int]:
        """Return the buckets to overwrite when the keys in ``changed_rows`` are updated.

        If an interrupted write left staging files, return all buckets so those get cleared too.
        """
        if any(
            name.startswith(_STAGING_DIR_PREFIXES)
            for name in files.list_names(self.spark, self.folder)
        ):
            return list(range(self.n_buckets))
        return self._buckets_of(changed_rows)

    def write(self, rows: DataFrame) -> DataFrame:
        """Overwrite the whole table and read it back."""
        write_table(self._placed(rows), self.folder, _BUCKET_COLUMN)
        return self.read()

    def replace(self, buckets: Sequence[int], rows: DataFrame) -> None:
        """Overwrite the given buckets with ``rows``. Safe to retry after an interruption.

        ``rows`` should be a scan of an identically bucketed table, as it is not repartitioned.
        """
        bucketed_rows = rows.select(*column_names(self.schema), self.bucket())
        if len(buckets) == self.n_buckets:
            write_table(bucketed_rows, self.folder, _BUCKET_COLUMN)
        elif buckets:
            writer = bucketed_rows.write.option("partitionOverwriteMode", "dynamic")
            writer.parquet(self.folder, mode="overwrite", partitionBy=_BUCKET_COLUMN)
            map_concurrently(
                self.spark, self._write_empty, {*buckets} - {*self._buckets_of(rows)}
            )

    def _write_empty(self, bucket: int) -> None:
        folder = files.join(self.folder, f"{_BUCKET_COLUMN}={bucket}")
        write_table(empty_table(self.spark, self.schema), folder)

    def _buckets_of(self, rows: DataFrame) -> list[int]:
        return sorted(
            bucket for (bucket,) in rows.select(self.bucket()).distinct().collect()
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Repartition rows by bucket. AQE splits large buckets across tasks."""
        rows = rows.select(*column_names(self.schema))
        packed_batches = pack_batches(rows.withColumn("address", self.bucket())).hint(
            "rebalance", "address"
        )
        return packed_batches.mapInArrow(unpack, rows.schema).select("*", self.bucket())
