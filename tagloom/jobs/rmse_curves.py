"""Build the table for an RMSE-by-rank chart from hyperparameter tuning logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tagloom.jobs.ingest import ingest_afresh
from tagloom.operators.tuning_logs import CHARTED_REG_PARAMS, rmse_curves
from tagloom.sources import files
from tagloom.sources.feeds import TUNING_LOGS
from tagloom.sources.scratch import write_table


def build_rmse_curves(
    spark: SparkSession,
    logs_path: str,
    output_dir: str,
    reg_params: Sequence[float] = CHARTED_REG_PARAMS,
) -> DataFrame:
    """Ingest the logs, including rejected lines, into ``logs``, then write and return ``curves``."""
    logs = ingest_afresh(spark, TUNING_LOGS, logs_path, files.join(output_dir, "logs"))
    return write_table(rmse_curves(logs, reg_params), files.join(output_dir, "curves"))
