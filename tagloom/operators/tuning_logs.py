"""Summarize the logs of past hyperparameter tuning runs. Each file is one run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.operators.ranking import first_per_group, add_group_row_numbers

CHARTED_REG_PARAMS = (0.01, 0.1, 1.0)
HYPERPARAMETER_COLUMNS = ["rank", "reg_param"]


def rmse_curves(
    logs: DataFrame, reg_params: Sequence[float] = CHARTED_REG_PARAMS
) -> DataFrame:
    """Return an RMSE-by-rank series per run and ``reg_param``, with points numbered by ``pos``."""
    filtered_logs = logs.where(F.col("reg_param").isin(*reg_params))
    points = add_group_row_numbers(
        filtered_logs, ["file_name", "reg_param"], ["rank", "rmse"]
    )
    return points.select("file_name", "reg_param", "pos", "rank", "rmse")


def build_leaderboard(logs: DataFrame) -> DataFrame:
    """Aggregate RMSE across runs for each hyperparameter setting and count the runs it won.

    If a run logs a setting more than once, the line with the largest ``line_id`` is used. Ties go
    to the simpler model: the smaller rank, then the stronger regularisation.
    """
    results = logs.groupBy("file_name", *HYPERPARAMETER_COLUMNS).agg(
        F.max_by("rmse", "line_id").alias("rmse")
    )
    best_per_run = first_per_group(
        results, ["file_name"], ["rmse", "rank", F.desc("reg_param")]
    )
    return (
        results.groupBy(*HYPERPARAMETER_COLUMNS)
        .agg(
            F.count("*").alias("n_runs"),
            F.avg("rmse").alias("mean_rmse"),
            F.min("rmse").alias("min_rmse"),
        )
        .join(
            best_per_run.groupBy(*HYPERPARAMETER_COLUMNS).agg(
                F.count("*").alias("n_wins")
            ),
            HYPERPARAMETER_COLUMNS,
            "left",
        )
        .fillna(0, "n_wins")
    )
