"""Minimum covariance determinant (MCD) estimation per group, using only built-in Spark functions.

The MCD estimate is the mean and covariance of the fixed-size subset of a group's rows whose
covariance has the smallest determinant, which makes it robust to outliers. It is computed with
concentration steps (C-steps; Rousseeuw and Van Driessen, 1999): keep the rows nearest to the
current estimate, re-estimate, and repeat. Each step is one aggregation over all rows of all groups.

Rows have a numeric ``features`` array and a ``path``, such as a language and a source. Every prefix
of a path is a *stratum*. A row is scored against its longest stratum that has enough rows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.functions.hashing import hash_salt, count_salt_buckets, explode_salts
from tagloom.sources.scratch import (
    IterationCheckpoint,
    keeps_only_result,
    materialize,
    materialize_with_metrics,
)
from tagloom.tuning import (
    HOT_KEY_ROWS,
    repartition_without_coalescing,
    get_shuffle_partitions,
)

# Features are quantized to this step so that sums are exact in any order and the frequency table
# needed for a median stays bounded.
_QUANTIZATION_STEP = 2**-10

# Rows are ordered by distance bins that are 2% wide. The bin at the cutoff gets a partial weight.
_BINS_PER_DOUBLING = 32

# The final estimate uses all rows within this quantile of the distance under a normal distribution.
_REWEIGHTING_QUANTILE = 0.975

_NORMAL_IQR = 1.349
_STRATA_PER_TASK = 1000


@dataclass(frozen=True)
class EstimatorConfig:
    """Parameters of the MCD estimator.

    ``resolution`` is the spread considered negligible for each feature. Its square is added to the
    variance, so a feature that is constant in most rows does not make all other rows outliers. The
    estimate uses the ``support`` fraction of a stratum with at least ``min_rows`` rows. Iteration
    stops when the log-determinant decreases by less than ``tolerance``, or after ``max_steps``.
    """

    resolution: Sequence[float]
    support: float = 0.6
    min_rows: int = 50
    tolerance: float = 0.01
    max_steps: int = 20

    def __post_init__(self):
        if min(self.resolution) <= 0 or not 0.5 <= self.support < 1:
            raise ValueError(
                "needs positive resolutions and a support from 0.5 to below 1"
            )


def chi_square_sf(value: float, dof: int) -> float:
    """Return the chi-square survival function ``P(X > value)`` for ``dof`` degrees of freedom."""
    half = value / 2
    powers = (k / 2 for k in range(dof % 2, dof, 2))
    terms = (math.exp(-half) * half**power / math.gamma(power + 1) for power in powers)
    return dof % 2 * math.erfc(math.sqrt(half)) + sum(terms)


def chi_square_isf(tail_prob: float, dof: int) -> float:
    """Return the inverse of ``chi_square_sf`` at ``tail_prob``, computed by bisection."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if chi_square_sf(mid, dof) > tail_prob else (low, mid)
    return high


class _EllipsoidExpressions:
    """Column expressions for models defined by a ``centre`` and a flattened ``precision`` matrix."""

    def __init__(self, resolution: Sequence[float]):
        self.resolution = resolution
        self.size = len(resolution)
        self.pairs = list(combinations_with_replacement(range(self.size), 2))

    @cached_property
    def distance(self) -> Column:
        """The squared Mahalanobis distance of ``features``."""
        deltas = [F.col("features")[i] - F.col("centre")[i] for i in range(self.size)]
        return sum(
            (1 if i == j else 2)
            * F.col("precision")[i * self.size + j]
            * deltas[i]
            * deltas[j]
            for i, j in self.pairs
        )

    @cached_property
    def sums(self) -> dict[str, Column]:
        """Aggregate expressions that sum the features and their pairwise products."""
        x = [F.col("features")[i] for i in range(self.size)]
        terms = {f"m_{i}": x[i] for i in range(self.size)}
        terms |= {f"m_{i}_{j}": x[i] * x[j] for i, j in self.pairs}
        return {name: F.sum(term).alias(name) for name, term in terms.items()}

    @cached_property
    def means(self) -> list[Column]:
        """Aggregate expressions for means from per-bin ``sums`` and ``n``, weighted by ``share``."""
        n_rows = F.sum(F.col("share") * F.col("n"))
        return [
            (F.sum(F.col("share") * F.col(name)) / n_rows).alias(name)
            for name in self.sums
        ]

    def from_means(self, coverage: float) -> list[Column]:
        """Return ``centre, inverse`` of a Gaussian from the moments of its central ``coverage``."""
        inner_prob = 1 - chi_square_sf(
            chi_square_isf(1 - coverage, self.size), self.size + 2
        )
        centre = [F.col(f"m_{i}") for i in range(self.size)]
        covariance = [
            (F.col(f"m_{min(i, j)}_{max(i, j)}") - centre[i] * centre[j])
            * (coverage / inner_prob)
            + (i == j) * self.resolution[i] ** 2
            for i, j in product(range(self.size), repeat=2)
        ]
        inverse = self._invert(F.array(*covariance))
        return [F.array(*centre).alias("centre"), inverse.alias("inverse")]

    def starts(self) -> Column:
        """Aggregate two initial models: one median/IQR-based, one that weights all rows equally."""
        x = F.col("features")
        indices = list(product(range(self.size), repeat=2))
        quartiles = [F.percentile(x[i], [0.25, 0.5, 0.75]) for i in range(self.size)]
        scales = [(q[2] - q[0]) / _NORMAL_IQR for q in quartiles]
        variances = [
            scale**2 + min_scale**2 for scale, min_scale in zip(scales, self.resolution)
        ]

        def make_model(start_id: int, precision: Column) -> Column:
            medians = F.array(*(q[1] for q in quartiles)).alias("centre")
            return F.struct(
                F.lit(start_id).alias("start"), medians, precision.alias("precision")
            )

        diagonal = F.array(
            *(1 / variances[i] if i == j else F.lit(0.0) for i, j in indices)
        )
        return F.array(
            make_model(0, diagonal),
            make_model(1, F.array_repeat(F.lit(0.0), len(indices))),
        )

    def _invert(self, matrix: Column) -> Column:
        """Return ``precision, log_det`` of a positive definite matrix by Gauss-Jordan elimination."""

        def make_state(cells: Column, log_det: Column) -> Column:
            return F.struct(cells.alias("precision"), log_det.alias("log_det"))

        def eliminate(acc: Column, k: Column) -> Column:
            cells = acc["precision"]
            pivot = cells[k * self.size + k]

            def update_cell(value: Column, index: Column) -> Column:
                i = (index / self.size).cast("int")
                j = index % self.size
                return (
                    F.when(i == k, F.when(j == k, 1).otherwise(value) / pivot)
                    .when(j == k, -value / pivot)
                    .otherwise(
                        value
                        - cells[i * self.size + k] * cells[k * self.size + j] / pivot
                    )
                )

            return make_state(
                F.transform(cells, update_cell), acc["log_det"] + F.log(pivot)
            )

        return F.aggregate(
            F.lit(list(range(self.size))), make_state(matrix, F.lit(0.0)), eliminate
        )


class _CovarianceFitter:
    """Runs C-steps without reshuffling ``members``. Large strata are salted across many bands."""

    def __init__(
        self,
        members: DataFrame,
        estimator: EstimatorConfig,
        n_bands: Column,
        n_strata: int,
    ):
        self.members = members
        self.estimator = estimator
        self.n_bands = n_bands
        self.n_tasks = n_strata // _STRATA_PER_TASK + 1
        self.shapes = _EllipsoidExpressions(estimator.resolution)

    def run(self) -> DataFrame:
        checkpoint = IterationCheckpoint(self.members.sparkSession)
        starts = self.shapes.starts()
        stats = self.members.groupBy("stratum")
        stats = stats.agg(F.count("*").alias("n_rows"), starts.alias("starts"))
        inf_cols = [F.lit(math.inf).alias(name) for name in ("log_det", "fall")]
        models = checkpoint.store(
            stats.select("stratum", "n_rows", F.inline("starts"), *inf_cols)
        )
        is_improving = F.col("fall") >= self.estimator.tolerance
        estimate_cols = self.shapes.from_means(self.estimator.support)
        for _ in range(self.estimator.max_steps):
            updated = self._step(
                models.where(is_improving), estimate_cols, self.estimator.support
            )
            models, (n_improving,) = materialize_with_metrics(
                updated.unionByName(models.where(~is_improving)),
                F.count_if(is_improving),
                store=checkpoint.store,
            )
            if not n_improving:
                break

        rank = F.row_number().over(
            Window.partitionBy("stratum").orderBy("log_det", "start")
        )
        best = models.withColumn("place", rank).where("place = 1")
        cutoff = chi_square_isf(1 - _REWEIGHTING_QUANTILE, self.shapes.size)
        reweighted = self._step(
            best, self.shapes.from_means(_REWEIGHTING_QUANTILE), 1.0, cutoff
        )
        return reweighted.select("stratum", "n_rows", "centre", "precision", "log_det")

    def _step(
        self,
        models: DataFrame,
        estimate_cols: list[Column],
        support: float,
        cutoff: float = math.inf,
    ) -> DataFrame:
        """Refit each model on the nearest ``support`` fraction of its rows within ``cutoff``."""
        salted = models.withColumn("band", explode_salts(self.n_bands))
        scored = self.members.join(salted.hint("shuffle_hash"), ["stratum", "band"])
        scored = scored.withColumn("distance", self.shapes.distance)
        bin_id = F.ceil(_BINS_PER_DOUBLING * F.log2(1 + 16 * F.col("distance")))
        model_keys = ["stratum", "start", "n_rows", "log_det"]
        bins = scored.groupBy(
            *model_keys, F.when(F.col("distance") <= cutoff, bin_id).alias("bin")
        )
        bins = bins.agg(F.count("*").alias("n"), *self.shapes.sums.values()).dropna(
            subset="bin"
        )

        bin_window = Window.partitionBy(*model_keys).orderBy("bin")
        n_nearer = F.sum("n").over(bin_window) - F.col("n")
        full_window = bin_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        n_support = F.ceil(support * F.sum("n").over(full_window))
        weight = F.least(
            F.greatest((n_support - n_nearer) / F.col("n"), F.lit(0.0)), F.lit(1.0)
        )
        weighted = bins.repartition(self.n_tasks, "stratum").withColumn("share", weight)
        fitted = (
            weighted.groupBy(*model_keys)
            .agg(*self.shapes.means)
            .select(*model_keys, *estimate_cols)
        )
        improvement = (F.col("log_det") - F.col("inverse.log_det")).alias("fall")
        return fitted.select(
            "stratum", "n_rows", "start", "centre", "inverse.*", improvement
        )


@keeps_only_result
def fit_robust_models(rows: DataFrame, estimator: EstimatorConfig) -> DataFrame:
    """Return ``stratum, n_rows, centre, precision, log_det`` for each stratum used to score a row.

    All rows with features are used. Of the two initializations, the one that ends with the smaller
    determinant is kept and reweighted. The result is independent of the input partitioning, and a
    stratum's model is independent of rows outside it.
    """
    quantized = F.transform(
        "features", lambda x: F.rint(x / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
    ).alias("features")
    rows = in_blocks(rows.where(F.isnotnull("features")).select("path", quantized))
    strata, (n_strata, n_members) = materialize_with_metrics(
        _find_required_strata(rows, estimator.min_rows), F.count("*"), F.sum("n_rows")
    )
    target_rows = (n_members or 0) // (2 * get_shuffle_partitions(rows.sparkSession))
    n_bands = count_salt_buckets(
        "n_rows", min(max(target_rows, 100), HOT_KEY_ROWS.of(rows))
    )
    members = rows.join(_lookup_strata(rows, strata), ["path", "block"])
    members = members.select(
        "stratum", hash_salt(n_bands, "serial").alias("band"), "features"
    )
    members = repartition_without_coalescing(members, "stratum", "band").persist()
    try:
        return materialize(
            _CovarianceFitter(members, estimator, n_bands, n_strata).run()
        )
    finally:
        members.unpersist()


def in_blocks(rows: DataFrame) -> DataFrame:
    """Materialize rows with a unique ``serial`` and a bounded-size ``block`` for salting joins."""
    with_ids = rows.withColumn("serial", F.monotonically_increasing_id())
    return materialize(with_ids).withColumn(
        "block", F.expr(f"serial div {HOT_KEY_ROWS.of(rows)}")
    )


def robust_distances(
    rows: DataFrame, models: DataFrame, estimator: EstimatorConfig
) -> DataFrame:
    """Add the scoring ``stratum`` and squared Mahalanobis ``distance`` to rows from ``in_blocks``.

    Both are null for a row with no matching model. The distance is also null without features.
    """
    model = F.max_by(
        F.struct("stratum", "centre", "precision"), F.size("stratum")
    ).alias("model")
    path_models = _lookup_strata(rows, models).groupBy("path", "block").agg(model)
    joined = rows.join(
        path_models.select("path", "block", "model.*"), ["path", "block"], "left"
    )
    scored = joined.withColumn(
        "distance", _EllipsoidExpressions(estimator.resolution).distance
    )
    return scored.drop("serial", "block", "centre", "precision")


def _explode_path_prefixes() -> Column:
    lengths = F.sequence(F.lit(0), F.size("path"))
    return F.explode(F.transform(lengths, lambda n: F.slice("path", 1, n))).alias(
        "stratum"
    )


def _find_required_strata(rows: DataFrame, min_rows: int) -> DataFrame:
    """Return ``stratum, n_rows`` of large enough strata that are full paths or have a small child."""
    prefixes = rows.select(_explode_path_prefixes(), F.size("path").alias("depth"))
    sizes = prefixes.groupBy("stratum", "depth").agg(F.count("*").alias("n_rows"))
    flagged = sizes.select(
        "stratum", "n_rows", (F.size("stratum") == F.col("depth")).alias("judges")
    )
    small = sizes.where((F.col("n_rows") < min_rows) & (F.size("stratum") > 0))
    fallbacks = small.select(
        F.slice("stratum", 1, F.size("stratum") - 1), F.lit(0), F.lit(True)
    )
    candidates = flagged.union(fallbacks).groupBy("stratum")
    candidates = candidates.agg(
        F.sum("n_rows").alias("n_rows"), F.max("judges").alias("judges")
    )
    return candidates.where(F.col("judges") & (F.col("n_rows") >= min_rows)).drop(
        "judges"
    )


def _lookup_strata(rows: DataFrame, strata: DataFrame) -> DataFrame:
    """Join each distinct ``path, block`` to the entries of ``strata`` that are prefixes of the path.

    Each stratum is looked up once per block, which avoids skew however many rows or paths it has.
    """
    prefixes = (
        rows.select("path", "block").distinct().select("*", _explode_path_prefixes())
    )
    per_block = prefixes.select("stratum", "block").distinct().join(strata, "stratum")
    return prefixes.join(per_block, ["stratum", "block"])
