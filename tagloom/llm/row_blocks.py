"""Store a table of vectors as row blocks of an MLlib ``BlockMatrix`` and multiply such matrices.

By default, ``BlockMatrix.multiply`` sends all blocks of ``X'X`` to one task, and those of ``XW`` to
the square root of the number of tasks. It also collects every block index on the driver. This
module therefore splits the inner dimension and multiplies very tall matrices one panel at a time.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tagloom.llm.tasks import Columns, map_tasks, sum_over_tasks
from tagloom.llm.vectors import to_numpy_matrix
from tagloom.operators.ranking import add_row_numbers_without_shuffle


@dataclass(frozen=True)
class BlockConfig:
    """Upper bounds on elements per block, blocks per multiplication task, and blocks per panel."""

    block_numbers: int = 2**18
    task_blocks: int = 16
    panel_blocks: int = 2**16


def _to_dense_matrix(array: np.ndarray) -> DenseMatrix:
    return DenseMatrix(*array.shape, array.ravel("F"))


def _multiply(left: BlockMatrix, right: BlockMatrix, inner_splits: int) -> BlockMatrix:
    # Call the JVM method directly because the Python API does not expose numMidDimSplits.
    java_right = right._java_matrix_wrapper._java_model
    product = left._java_matrix_wrapper.call("multiply", java_right, inner_splits)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def _serialize_rows(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


@dataclass(frozen=True)
class RowBlocks:
    """Vectors packed into a ``table`` of zero-based ``block``, ``n_rows``, ``numbers``, ``others``.

    ``numbers`` holds the vector values and ``others`` the remaining columns as an Arrow IPC stream.
    In a matrix, every block is zero-padded to ``height`` rows, which does not affect any product.
    """

    table: DataFrame
    dimension: int
    n_blocks: int
    height: int
    blocking: BlockConfig

    @staticmethod
    def pack(df: DataFrame, dimension: int, config: BlockConfig) -> "RowBlocks":
        """Pack rows with a ``vector`` of the given dimension into blocks, without a shuffle."""
        max_rows = max(config.block_numbers // dimension, 1)

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in filter(len, batches):
                size = math.ceil(len(batch) / math.ceil(len(batch) / max_rows))
                for block in (
                    batch[start : start + size] for start in range(0, len(batch), size)
                ):
                    other_cols = _serialize_rows(block.drop_columns("vector"))
                    yield [len(block)], [to_numpy_matrix(block["vector"]).tobytes()], [
                        other_cols
                    ]

        packed = map_tasks(df, pack_blocks, "n_rows int, numbers binary, others binary")
        table = add_row_numbers_without_shuffle(packed, "block", start=0)
        n_blocks, height = table.agg(F.count("*"), F.max("n_rows")).first()
        return RowBlocks(table, dimension, n_blocks, height or 0, config)

    def totals(self) -> tuple[int, np.ndarray]:
        """Return the row count and the element-wise sum of the vectors."""
        dimension = self.dimension

        def sum_rows(batches: Iterator[tuple]) -> Iterator[np.ndarray]:
            for (packed,) in batches:
                rows = np.frombuffer(packed.values, np.float64).reshape(-1, dimension)
                yield np.append(len(rows), rows.sum(axis=0))

        totals = sum_over_tasks(self.table.select("numbers"), sum_rows, 1 + dimension)
        return int(totals[0]), totals[1:]

    def panels(self) -> Iterator["RowBlocks"]:
        """Yield ranges of blocks small enough for one multiplication, each renumbered from 0."""
        for start in range(0, self.n_blocks, self.blocking.panel_blocks):
            n_blocks = min(self.n_blocks - start, self.blocking.panel_blocks)
            panel = self.table.where(
                F.col("block").between(start, start + n_blocks - 1)
            )
            yield replace(
                self,
                table=panel.withColumn("block", panel.block - start),
                n_blocks=n_blocks,
            )

    @contextmanager
    def centred(self, mean: np.ndarray, n_col_blocks: int = 1) -> Iterator[BlockMatrix]:
        """Yield the rows minus ``mean``, with block ``i`` in column block ``i % n_col_blocks``."""
        height, dimension = self.height, self.dimension

        def centre_block(row: Row) -> tuple[tuple[int, int], DenseMatrix]:
            vectors = np.frombuffer(row.numbers, np.float64).reshape(-1, dimension)
            block = np.zeros((height, dimension))
            block[: len(vectors)] = vectors - mean
            return (row.block, row.block % n_col_blocks), _to_dense_matrix(block)

        blocks = self.table.select("block", "numbers").rdd.map(centre_block)
        matrix = BlockMatrix(
            blocks, height, dimension, self.n_blocks * height, n_col_blocks * dimension
        )
        try:
            # Multiplication rereads its operands. A lost block is recomputed from the table.
            yield matrix.persist(StorageLevel.MEMORY_AND_DISK)
        finally:
            matrix._java_matrix_wrapper._java_model.blocks().unpersist(False)

    @contextmanager
    def projected(
        self, mean: np.ndarray, projection: np.ndarray
    ) -> Iterator[BlockMatrix]:
        """Yield the centred rows times ``projection``, which is replicated per column block."""
        n_splits = math.ceil(
            self._n_tasks() / math.isqrt(self.table.rdd.getNumPartitions() or 1)
        )
        block, (height, width) = _to_dense_matrix(projection), projection.shape
        split_ids = self.table.sparkSession.sparkContext.parallelize(range(n_splits), 1)
        replicas = split_ids.map(lambda split_id: ((split_id, 0), block))
        with self.centred(mean, n_splits) as matrix:
            yield _multiply(
                matrix,
                BlockMatrix(replicas, height, width, n_splits * height, width),
                n_splits,
            )

    def scatter(self, matrix: BlockMatrix) -> np.ndarray:
        """Return the scatter matrix ``X'X`` of a matrix ``X`` built from these blocks."""
        return (
            _multiply(matrix.transpose(), matrix, self._n_tasks())
            .toLocalMatrix()
            .toArray()
        )

    def _n_tasks(self) -> int:
        n_cores = self.table.sparkSession.sparkContext.defaultParallelism
        min_tasks = math.ceil(self.n_blocks / self.blocking.task_blocks)
        return max(min_tasks, min(self.n_blocks, n_cores))
