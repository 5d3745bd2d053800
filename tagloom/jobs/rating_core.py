"""Publish the k-core of the ratings and write the excluded rows to a separate table."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.operators.cores import compute_k_core
from tagloom.operators.ratings import filter_valid_ratings
from tagloom.parallel import map_concurrently
from tagloom.sources import files
from tagloom.sources.scratch import new_scratch_path, scratch_scope, write_table


def publish_rating_core(
    ratings: DataFrame, output_dir: str, min_items: int = 10, min_users: int = 10
) -> DataFrame:
    """Write each row unchanged to the ``core`` or ``set_aside`` table, and return ``core``.

    The ``users`` and ``items`` tables list the members of the k-core. ``summary.json`` is empty
    until all four tables are written, then records the thresholds and the row count per reason.
    """
    spark = ratings.sparkSession
    summary_path = files.join(output_dir, "summary.json")
    with scratch_scope(spark):
        core = compute_k_core(filter_valid_ratings(ratings), min_items, min_users)
        labelled_df = core.with_reasons(ratings).fillna("core", "reason")
        labelled_df = write_table(
            labelled_df, new_scratch_path(spark, "table"), partition_by="reason"
        )
        tables = {
            "core": labelled_df.where("reason = 'core'").drop("reason"),
            "set_aside": labelled_df.where("reason != 'core'").drop("reason"),
            "users": core.users,
            "items": core.items,
        }
        files.write_note(spark, summary_path, "")
        core_df, *_ = map_concurrently(
            spark,
            lambda name: write_table(tables[name], files.join(output_dir, name)),
            tables,
        )
        row_counts = dict(sorted(labelled_df.groupBy("reason").count().collect()))
    summary = {"min_items": min_items, "min_users": min_users, "n_rows": row_counts}
    files.write_note(spark, summary_path, json.dumps(summary, indent=2))
    return core_df
