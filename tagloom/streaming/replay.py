"""Backfill a streaming job by replaying table rows in their original arrival order.

After each input batch is written, the job resumes from its checkpoint, catches up and stops.
"""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.hashing import hash_salt
from tagloom.sources import files
from tagloom.sources.lines import restore_files
from tagloom.streaming.job import StreamJob, UpsertJob

DEFAULT_NUM_BATCHES = 3


def replay_tables(
    job: StreamJob,
    tables_by_input_dir: Mapping[str, DataFrame],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay table scans in consecutive ``load_date`` ranges and return the job's result."""
    for date_filter in _build_date_range_filters(
        list(tables_by_input_dir.values()), num_batches
    ):
        for input_dir, df in tables_by_input_dir.items():
            df.where(date_filter).write.parquet(
                files.make_unique_path(input_dir, "delivery")
            )
        job.catch_up()
    return job.final_result()


def replay_files(
    job: UpsertJob, archive_df: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay a line archive's files in batches, split by name hash, and return the job's result."""
    for batch_index in range(num_batches):
        batch_df = archive_df.where(
            hash_salt(F.lit(num_batches), "file_name") == batch_index
        )
        restore_files(batch_df, job.inbox)
        job.catch_up()
    return job.final_result()


def _build_date_range_filters(tables: list[DataFrame], num_ranges: int) -> list[Column]:
    """Return predicates that split the tables' load dates into evenly sized ranges."""
    dates_df = reduce(DataFrame.union, [df.select("load_date") for df in tables])
    min_date, max_date = dates_df.agg(F.min("load_date"), F.max("load_date")).first()
    if min_date is None:
        return []
    num_days = (max_date - min_date).days + 1
    day_offsets = sorted({num_days * i // num_ranges for i in range(num_ranges + 1)})
    return [
        F.col("load_date").between(
            min_date + timedelta(start), min_date + timedelta(end - 1)
        )
        for start, end in pairwise(day_offsets)
    ]
