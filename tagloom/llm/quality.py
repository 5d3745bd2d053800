"""Filter out documents whose text statistics are outliers for their language and source.

Two fixed rules first reject texts that are too short or too repetitive. The rest are described by a
few ratio features. A robust covariance estimate is fitted per language and source, and a document
is rejected if its Mahalanobis distance exceeds a chi-square threshold. A numeric table therefore
passes among other tables but fails among essays, and no feature needs its own threshold.

The texts are read once and never shuffled. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm.robust_covariance import (
    EstimatorConfig,
    chi_square_isf,
    fit_robust_models,
    in_blocks,
    robust_distances,
)
from tagloom.llm.text_statistics import text_statistics
from tagloom.sources.scratch import keeps_only_result

# Maps each ratio feature (numerator, denominator) to its resolution: the spread treated as noise.
# Ratios use the variance-stabilizing arcsine square root transform.
_RATIO_RESOLUTIONS = {
    ("n_symbols", "word_chars"): 0.03,
    ("n_capitals", "word_chars"): 0.04,
    ("n_non_letters", "word_chars"): 0.04,
    ("n_dup_lines", "n_lines"): 0.1,
    ("n_repeat_words", "n_words"): 0.1,
}

# Resolution of the log mean word length feature.
_WORD_LENGTH_RESOLUTION = 0.1


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and grouping for the quality filter.

    A text needs at least ``min_words`` words, with at most ``max_repeat_percent`` of them in
    repeated runs. ``false_alarms`` is the outlier test's false positive rate for normally
    distributed features. ``by`` lists the grouping columns. A group that is too small falls back to
    its parent group, formed by dropping the last column, and so on up to the whole table.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    false_alarms: float = 1e-4
    by: Sequence[str] = ("lang", "source")
    estimator: EstimatorConfig = EstimatorConfig(
        (_WORD_LENGTH_RESOLUTION, *_RATIO_RESOLUTIONS.values())
    )


@keeps_only_result
def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, the ``text_statistics`` and ``base_failed, kept, distance, stratum`` per row.

    ``base_failed`` marks texts that violate a fixed rule, including null and empty ones. They are
    rejected, have no distance and are excluded from fitting. ``stratum`` holds the key of the group
    used to score the row, with null treated as a regular value. Duplicate texts count once in a
    group's estimate and get the same result. If the whole table is too small for an estimate, only
    the fixed rules apply. Other columns are ignored, and an empty table gives an empty result.
    """
    text = F.col("text").cast("string")
    group_path = F.array(*(F.col(name).cast("string") for name in rules.by)).cast(
        "array<string>"
    )
    stats = docs.select(
        "doc_id",
        F.inline(F.array(text_statistics(text))),
        group_path.alias("path"),
        F.xxhash64(text).alias("text_hash"),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < max(rules.min_words, 1)) | is_repetitive
    featurized = in_blocks(stats).withColumn(
        "features", F.when(~base_failed, _quality_features())
    )

    deduplicated = featurized.select("path", "text_hash", "features").distinct()
    models = fit_robust_models(deduplicated, rules.estimator)
    threshold = chi_square_isf(rules.false_alarms, len(rules.estimator.resolution))
    return robust_distances(featurized, models, rules.estimator).select(
        *stats.columns[:-2],
        base_failed.alias("base_failed"),
        (~base_failed & (F.coalesce("distance", F.lit(0.0)) <= threshold)).alias(
            "kept"
        ),
        F.sqrt(F.abs("distance")).alias("distance"),
        "stratum",
    )


def _quality_features() -> Column:
    ratios = (
        F.asin(F.sqrt(F.try_divide(numerator, denominator)))
        for numerator, denominator in _RATIO_RESOLUTIONS
    )
    return F.array(F.log(F.try_divide("word_chars", "n_words")), *ratios)
