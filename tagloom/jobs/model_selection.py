"""Tune, evaluate and release a factor model, using the buckets from ``hash_split``."""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tagloom.operators.alternation import fits_at_once
from tagloom.operators.evaluation import error_summary, errors_against_baseline
from tagloom.operators.factorization import (
    DEFAULT_SETTINGS,
    FactorSettings,
    families,
    fit_factors,
    settings_grid,
    trainer_for,
)
from tagloom.operators.ratings import RatingRows, hash_split, train_and_test
from tagloom.parallel import DEFAULT_PARALLELISM, map_concurrently
from tagloom.sources import files
from tagloom.sources.scratch import (
    materialize,
    new_scratch_path,
    tidy_scope,
    write_table,
)

RELEASE_GRID = settings_grid((4, 10), (0.01, 0.1, 1.0))
TRAIN_PERCENT = 60

_REPORT_SCHEMA = (
    "rank int, reg_param double, n_validation bigint, validation_rmse double, chosen boolean, "
    "n_test bigint, test_rmse double"
)


def release_model(
    ratings: DataFrame, output_dir: str, grid: Sequence[FactorSettings] = RELEASE_GRID
) -> DataFrame:
    """Select hyperparameters on the validation set, refit the model and save it to ``model``.

    The test set is held out until the saved model is reloaded to score it. Writes and returns
    ``report``, with one row per grid point. Ties are broken in favour of the simpler model.
    """
    spark = ratings.sparkSession

    def evaluate_family(
        family: Sequence[FactorSettings],
    ) -> list[tuple[FactorSettings, Row]]:
        models = trainer.fit(family)
        return [
            (model.settings, error_summary(model.predict(validation)).first())
            for model in models
        ]

    def selection_key(settings: FactorSettings) -> tuple:
        rmse = validation_metrics[settings].rmse
        return math.inf if rmse is None else rmse, settings.rank, -settings.reg_param

    with tidy_scope(spark):
        train, test = train_and_test(_assign_split_buckets(ratings))
        validation = RatingRows(train.where(F.col("bucket") >= TRAIN_PERCENT))
        tuning_train = train.where(F.col("bucket") < TRAIN_PERCENT)
        with trainer_for(tuning_train, grid) as trainer:
            parallelism = fits_at_once(tuning_train, DEFAULT_PARALLELISM)
            validation_metrics = dict(
                chain(
                    *map_concurrently(
                        spark, evaluate_family, families(grid), parallelism
                    )
                )
            )
        best_settings = min(grid, key=selection_key)
        saved_model = fit_factors(train, best_settings).save(
            files.join(output_dir, "model")
        )
        test_metrics = error_summary(saved_model.predict(RatingRows(test))).first()

    report_rows = [
        (
            settings.rank,
            settings.reg_param,
            metrics.n_scored,
            metrics.rmse,
            settings == best_settings,
        )
        + (
            test_metrics.n_scored,
            test_metrics.rmse if settings == best_settings else None,
        )
        for settings, metrics in validation_metrics.items()
    ]
    report_df = spark.createDataFrame(report_rows, _REPORT_SCHEMA)
    return write_table(report_df, files.join(output_dir, "report"))


def cross_validate(
    ratings: DataFrame, n_folds: int = 5, settings: FactorSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run k-fold cross-validation and return each fold's model and item-mean baseline errors."""
    spark = ratings.sparkSession
    fold_paths = [new_scratch_path(spark, "fold") for _ in range(n_folds)]

    def evaluate_fold(fold: int) -> DataFrame:
        with tidy_scope(spark):
            model = fit_factors(folds_df.where(F.col("fold") != fold), settings)
            held_out = RatingRows(folds_df.where(F.col("fold") == fold))
            predictions = model.predict(held_out, keep_unknown=True)
            metrics = predictions.agg(
                F.count("*").alias("n_test"), *errors_against_baseline()
            )
            return write_table(
                metrics.select(F.lit(fold).alias("fold"), "*"), fold_paths[fold]
            )

    with tidy_scope(spark):
        folds_df = _assign_split_buckets(ratings).withColumn(
            "fold", F.floor(F.col("bucket") * n_folds / 100)
        )
        parallelism = fits_at_once(folds_df, DEFAULT_PARALLELISM)
        return reduce(
            DataFrame.union,
            map_concurrently(spark, evaluate_fold, range(n_folds), parallelism),
        )


def _assign_split_buckets(ratings: DataFrame) -> DataFrame:
    return materialize(hash_split(ratings.select("user_id", "item_id", "rating")))
