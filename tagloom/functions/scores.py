"""Similarity scores and error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_score(score: Column | str, decimals: int = 12) -> Column:
    """Round a score to remove floating-point noise before thresholding or tie-breaking.

    Uses ``rint`` because Spark's ``round`` converts to decimal and is many times slower.
    """
    scale = 10.0**decimals
    return F.rint((F.col(score) if isinstance(score, str) else score) * scale) / scale


def single_cell_nmi(
    n_left: Column, n_right: Column, n_both: Column, n_items: int
) -> Column:
    """Compute normalised mutual information (NMI) for the single event "the item has both tags".

    Standard NMI sums over all four cells of the contingency table. This variant ignores items
    that lack either tag, and is null when both tags are on every item.
    """
    a = n_left.cast("double")
    b = n_right.cast("double")
    c = n_both.cast("double")
    n = F.lit(float(n_items))
    return F.try_divide(
        2 * c * F.log(n * c / (a * b)), a * F.log(n / a) + b * F.log(n / b)
    )


def jaccard(n_left: Column, n_right: Column, n_both: Column) -> Column:
    """Compute the Jaccard similarity of two sets: intersection size divided by union size."""
    return n_both / (n_left + n_right - n_both)


def squared_error(prediction_col: str = "prediction") -> Column:
    """Compute the squared difference between the prediction column and ``rating``."""
    error = F.col(prediction_col) - F.col("rating")
    return error * error


def rmse(prediction_col: str = "prediction") -> Column:
    """Aggregate the root mean squared error over rows with a prediction; null if there are none."""
    return F.sqrt(F.avg(squared_error(prediction_col)))
