"""Train, save and evaluate the item-neighbour model."""

from pyspark.sql import DataFrame

from tagloom.operators.evaluation import errors_against_baseline
from tagloom.operators.item_neighbours import NeighbourSettings, fit_neighbours
from tagloom.operators.ratings import hash_split, train_and_test, filter_valid_ratings
from tagloom.sources import files
from tagloom.sources.scratch import materialize, scratch_scope, write_table


def build_neighbour_model(
    ratings: DataFrame,
    output_dir: str,
    settings: NeighbourSettings = NeighbourSettings(),
) -> DataFrame:
    """Fit on the training set from ``hash_split`` and score the test set with the saved model.

    Writes ``model``, ``predictions`` and ``errors``. The last compares the model with the item-mean
    baseline, separately for rows with and without a rated neighbour. The factor model uses the same
    split, so the two models' errors are comparable. Returns the written predictions.
    """
    with scratch_scope(ratings.sparkSession):
        split_df = hash_split(
            filter_valid_ratings(ratings).select("user_id", "item_id", "rating")
        )
        train, test = train_and_test(materialize(split_df.drop("bucket")))
        model = fit_neighbours(train, settings).save(files.join(output_dir, "model"))
        predictions = model.predict(train, test.drop("split"))
        columns = (
            "user_id",
            "item_id",
            "rating",
            "n_neighbours",
            "prediction",
            "baseline",
        )
        predictions = write_table(
            predictions.select(*columns), files.join(output_dir, "predictions")
        )
    grouped = predictions.groupBy(
        (predictions.n_neighbours > 0).alias("has_neighbours")
    )
    write_table(
        grouped.agg(*errors_against_baseline()), files.join(output_dir, "errors")
    )
    return predictions
