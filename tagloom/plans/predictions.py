"""Queries for rating filtering, train/test splits and prediction without a factor model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.jobs.neighbour_model import build_neighbour_model
from tagloom.jobs.rating_core import publish_rating_core
from tagloom.operators.baselines import (
    evaluate_baselines,
    fit_biases,
    compute_mean_ratings,
)
from tagloom.operators.evaluation import cold_start_counts, prediction_errors
from tagloom.operators.ratings import (
    hash_split,
    temporal_holdout_split,
    random_split,
    train_and_test,
)
from tagloom.operators.tag_predictions import predict_from_profiles, predict_new_items
from tagloom.plans.catalogue import Catalogue
from tagloom.sources.scratch import materialize, write_table


def rating_core_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the 10-core of the ratings: at least ten items per user and ten users per item."""
    data = Catalogue(spark, data_dir, output_dir)
    return publish_rating_core(data.table("ratings"), data.output())


def keyed_rating_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deterministic 80/20 split by user and item hash, partitioned by ``split``."""
    data = Catalogue(spark, data_dir, output_dir)
    stored = write_table(
        hash_split(data.ratings), data.output("ratings"), partition_by="split"
    )
    return stored.drop("load_date")


def random_rating_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deterministic row-level 80/20 split, partitioned by ``split``.

    Duplicate rows are assigned independently.
    """
    data = Catalogue(spark, data_dir, output_dir)
    return write_table(
        random_split(data.ratings), data.output("ratings"), partition_by="split"
    )


def latest_rating_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each user's ratings chronologically and hold out the latest 20%."""
    split = temporal_holdout_split(Catalogue(spark, data_dir).ratings.drop("load_date"))
    return split.select("user_id", "pos", "item_id", "rating", "ts", "split")


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test ratings by whether their user and item appear in the training set."""
    return cold_start_counts(*Catalogue(spark, data_dir).train_and_test)


def baseline_prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item-mean prediction and squared error for each test rating of a known item."""
    train, test = Catalogue(spark, data_dir).train_and_test
    errors = prediction_errors(compute_mean_ratings(train, "item_id"), test)
    return errors.select("user_id", "item_id", "rating", "prediction", "sq_error")


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the global-mean, user-mean and item-mean baselines on the test set."""
    return evaluate_baselines(*Catalogue(spark, data_dir).train_and_test)


def rating_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item mean ratings adjusted for user bias, and user means adjusted for item bias."""
    model = fit_biases(Catalogue(spark, data_dir).ratings)

    def compute_adjusted_means(entity: str, biases: DataFrame) -> DataFrame:
        means = biases.select(
            F.lit(entity), f"{entity}_id", "n_ratings", F.col("bias") + model.mean
        )
        return means.toDF("side", "id", "n_ratings", "adjusted_mean")

    return compute_adjusted_means("user", model.users).union(
        compute_adjusted_means("item", model.items)
    )


def item_neighbour_model_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store an item-based k-NN model (k = 50), then predict the test ratings."""
    data = Catalogue(spark, data_dir, output_dir)
    return build_neighbour_model(data.table("ratings"), data.output()).drop("baseline")


def tag_based_rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test ratings from the user's ratings of other items with the same tags."""
    data = Catalogue(spark, data_dir)
    predictions = predict_from_profiles(*data.train_and_test, data.item_tags)
    return predictions.select("user_id", "item_id", "rating", "n_tags", "prediction")


def new_item_rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 20% of the items and predict all their ratings to simulate item cold start."""
    data = Catalogue(spark, data_dir)
    item_split = hash_split(
        data.ratings.select("user_id", "item_id", "rating"), keys=("item_id",)
    )
    predictions = predict_new_items(
        *train_and_test(materialize(item_split)), data.item_tags
    )
    return predictions.select("user_id", "item_id", "rating", "prediction")
