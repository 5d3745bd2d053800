"""Mean and bias rating predictors, used as baselines for factor models."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.operators.evaluation import error_summary, prediction_errors
from tagloom.operators.ratings import aggregate_user_item_ratings
from tagloom.operators.skew import AnchoredTable, anchored
from tagloom.sources.scratch import IterationCheckpoint, materialize


def compute_mean_ratings(train: DataFrame, *keys: str) -> DataFrame:
    """Return the mean rating per key as ``prediction``, or the global mean if no keys are given."""
    return train.groupBy(*keys).agg(F.avg("rating").alias("prediction"))


def evaluate_baselines(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute the test error of the global, per-user and per-item mean predictors."""
    predictions = {
        "global_mean": test.withColumn(
            "prediction", compute_mean_ratings(train).scalar()
        ),
        "user_mean": prediction_errors(compute_mean_ratings(train, "user_id"), test),
        "item_mean": prediction_errors(compute_mean_ratings(train, "item_id"), test),
    }
    errors = [
        error_summary(predicted).select(F.lit(model).alias("model"), "*")
        for model, predicted in predictions.items()
    ]
    return reduce(DataFrame.union, errors)


@dataclass(frozen=True)
class BiasModel:
    """Models a rating as the global ``mean`` plus a user ``bias`` and an item ``bias``."""

    mean: float
    users: DataFrame
    items: DataFrame


def fit_biases(
    ratings: DataFrame, damping: float = 10.0, sweeps: int = 10
) -> BiasModel:
    """Fit user and item biases by alternately averaging the residuals per item and per user.

    ``damping`` is added to every count, which shrinks biases with few ratings towards zero.
    """
    if sweeps < 1:
        raise ValueError("at least one sweep is needed")
    rating_totals = materialize(aggregate_user_item_ratings(ratings))
    mean = rating_totals.agg(F.sum("rating_sum") / F.sum("n_ratings")).first()[0] or 0.0
    residual = F.col("rating_sum") - F.col("n_ratings") * (mean + F.col("bias"))
    damped_mean = (F.sum(residual) / (F.sum("n_ratings") + damping)).alias("bias")

    def average_residuals(residuals: DataFrame, key: str) -> DataFrame:
        return residuals.groupBy(key).agg(
            F.sum("n_ratings").alias("n_ratings"), damped_mean
        )

    def refit(ratings: AnchoredTable, fixed_biases: DataFrame, key: str) -> DataFrame:
        return average_residuals(ratings.join(fixed_biases.drop("n_ratings")), key)

    with (
        anchored(rating_totals, "user_id", spread_by="item_id") as by_user,
        anchored(rating_totals, "item_id", spread_by="user_id") as by_item,
    ):
        item_biases = average_residuals(
            rating_totals.withColumn("bias", F.lit(0.0)), "item_id"
        )
        checkpoint = IterationCheckpoint(ratings.sparkSession)
        for _ in range(sweeps - 1):
            item_biases = checkpoint.store(
                refit(by_user, refit(by_item, item_biases, "user_id"), "item_id")
            )
        return BiasModel(
            mean, materialize(refit(by_item, item_biases, "user_id")), item_biases
        )
