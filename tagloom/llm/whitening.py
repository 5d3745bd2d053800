"""PCA whitening of embeddings: rotate and scale vectors so their components are uncorrelated.

The centred vectors form a distributed ``BlockMatrix``. Multiplying its transpose by itself gives
the scatter matrix, which is small enough to eigendecompose on the driver. A second multiplication,
by the whitening matrix, projects the rows. Only the scatter matrix and column sums are collected.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.ragged import Ragged
from tagloom.llm.row_blocks import BlockConfig, RowBlocks
from tagloom.llm.vectors import is_finite_vector
from tagloom.sources.scratch import keeps_only_result, materialize, scratch_scope

# Variances below this fraction of the largest variance are treated as rounding error.
_MIN_VARIANCE = 1e-12


@dataclass(frozen=True)
class WhiteningModel:
    """Whitening parameters fitted on ``n`` distinct vectors with column sums ``sums``.

    The columns of ``axes`` are unit eigenvectors of the covariance matrix, sorted by descending
    ``variances`` and signed so that their largest entry is positive. ``identity_error`` is the
    maximum absolute difference between the whitened training covariance and the identity matrix.
    """

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)

    @property
    def projection(self) -> np.ndarray:
        """The whitening matrix applied to centred rows."""
        return self.axes / np.sqrt(self.variances)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


def fit_whitening(
    rows: DataFrame,
    n_components: int | None = None,
    blocking: BlockConfig = BlockConfig(),
) -> WhiteningModel:
    """Fit the top ``n_components`` (default: all) on the ``vector`` column, ignoring other columns.

    Vectors are deduplicated so that duplicates do not bias the fit. Vectors that are null or empty,
    contain null or non-finite values, or differ from the most common dimension are excluded.
    Covariances are normalized by ``n``. Zero-variance directions are dropped, so fewer than two
    vectors yield no components. Axes with equal variances are chosen arbitrarily.
    """
    if n_components is not None and n_components < 1:
        raise ValueError("needs at least one component")
    size = F.size("vector").alias("size")
    with scratch_scope(rows.sparkSession):
        valid_vectors = rows.select("vector").where(
            is_finite_vector("vector") & (size > 0)
        )
        distinct_vectors = materialize(valid_vectors.distinct())
        most_common = (
            distinct_vectors.groupBy(size)
            .count()
            .orderBy(F.desc("count"), "size")
            .first()
        )
        if not most_common:
            return WhiteningModel(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
        dimension = most_common["size"]
        blocks = RowBlocks.pack(
            distinct_vectors.where(size == dimension), dimension, blocking
        )
        model = _compute_principal_axes(blocks, n_components)
        return replace(model, identity_error=_max_identity_error(blocks, model))


def _compute_principal_axes(
    blocks: RowBlocks, n_components: int | None
) -> WhiteningModel:
    n, sums = blocks.totals()
    covariance = np.zeros((blocks.dimension, blocks.dimension))
    for panel in blocks.panels():
        with panel.centred(sums / n) as centred:
            covariance += panel.scatter(centred) / n
    variances, axes = np.linalg.eigh(covariance)
    selected = np.flatnonzero(variances > _MIN_VARIANCE * variances[-1])[::-1][
        :n_components
    ]
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(axes))])
    return WhiteningModel(
        n, sums, (axes * signs)[:, selected], variances[selected], covariance.trace()
    )


def _max_identity_error(blocks: RowBlocks, model: WhiteningModel) -> float:
    if not len(model.variances):
        return 0.0
    errors = -np.eye(len(model.variances))
    for panel in blocks.panels():
        with panel.projected(model.mean, model.projection) as whitened:
            errors += panel.scatter(whitened) / model.n
    return float(np.abs(errors).max())


@keeps_only_result
def whiten(
    rows: DataFrame, model: WhiteningModel, blocking: BlockConfig = BlockConfig()
) -> DataFrame:
    """Replace ``vector`` with a ``whitened`` array column, overwriting any existing one.

    Other columns and duplicate rows are preserved. Rows without a finite vector of the model's
    dimension are dropped. A model with no components yields empty arrays; empty input yields no rows.
    """
    dimension, n_components = model.axes.shape
    rows = rows.drop("whitened").where(
        is_finite_vector("vector") & (F.size("vector") == dimension)
    )
    placeholder_df = rows.drop("vector").withColumn(
        "whitened", F.array().cast("array<double>")
    )
    if not n_components:
        return placeholder_df

    def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            offsets = n_components * np.arange(block["n_rows"] + 1)
            whitened = Ragged(
                np.frombuffer(block["product"])[: offsets[-1]], offsets
            ).to_lists()
            passthrough = pa.ipc.open_stream(block["others"]).read_next_batch()
            yield pa.record_batch(
                [*passthrough.columns, whitened],
                [*passthrough.schema.names, "whitened"],
            )

    def project_panel(panel: RowBlocks) -> DataFrame:
        with panel.projected(model.mean, model.projection) as product:
            blocks_rdd = product.blocks.map(
                lambda block: (block[0][0], block[1].toArray().tobytes())
            )
            products = materialize(blocks_rdd.toDF("block bigint, product binary"))
        return panel.table.drop("numbers").join(products, "block")

    panels = list(
        map(project_panel, RowBlocks.pack(rows, dimension, blocking).panels())
    )
    if not panels:
        return placeholder_df
    return reduce(DataFrame.union, panels).mapInArrow(
        unpack_blocks, placeholder_df.schema
    )
