"""Serialize rows into Parquet blobs (parcels), which are much smaller than the individual rows."""

import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle

# Pickle this module by value so executors need numpy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_MAX_BUFFER_BYTES = 32 * 2**20
_ROWS_PER_BATCH = 2**16


def pack(name: str, batches: Batches) -> Batches:
    """Group rows by ``address`` and serialize them as ``address, table, parcel``.

    Input is processed in size-bounded chunks, so one address may produce several blobs.
    """
    for table in _coalesce_batches(batches):
        addresses = table["address"].to_numpy()
        order = np.argsort(addresses, kind="stable")
        starts = run_starts(addresses[order])
        table = table.drop_columns("address").take(order)
        table = pa.table(table.columns, names=table.column_names)
        blobs = [
            _serialize_table(table[start:end])
            for start, end in zip(starts, [*starts[1:], len(table)])
        ]
        columns = addresses[order[starts]], [name] * len(starts), blobs
        yield pa.record_batch(list(columns), names=["address", "table", "parcel"])


def unpack(batches: Batches) -> Batches:
    """Deserialize a single table's blobs into record batches, preserving input order."""
    for _, table in _iter_deserialized_tables(batches):
        yield from table.to_batches()


def deserialize_tables(batches: Batches) -> dict[str, pa.Table]:
    """Deserialize a partition's blobs into tables keyed by name. Empty tables are omitted."""
    chunks_by_name = defaultdict(list)
    for name, table in _iter_deserialized_tables(batches):
        chunks_by_name[name].append(table)
    return {name: pa.concat_tables(chunks) for name, chunks in chunks_by_name.items()}


def sum_parcels(keys: list[str], measures: list[str], batches: Batches) -> Batches:
    """Sum ``measures`` by ``keys`` over a partition's blobs.

    The output is sorted by string keys first, so equal strings are adjacent and compress well.
    """
    for table in deserialize_tables(batches).values():
        sums = table.group_by(keys, use_threads=False).aggregate(
            [(m, "sum") for m in measures]
        )
        columns = [sums[key] for key in keys] + [
            sums[f"{name}_sum"] for name in measures
        ]
        sort_keys = sorted(keys, key=lambda key: sums[key].type == pa.string())
        order = np.lexsort([dense_ranks(sums[key]) for key in sort_keys])
        yield from pa.table(columns, names=keys + measures).take(order).to_batches(
            _ROWS_PER_BATCH
        )


def dense_ranks(values: pa.ChunkedArray) -> np.ndarray:
    """Return zero-based dense ranks, with nulls first and strings in code-point order."""
    encoded = values.combine_chunks().dictionary_encode(null_encoding="encode")
    order = pc.array_sort_indices(
        encoded.dictionary, null_placement="at_start"
    ).to_numpy()
    return np.argsort(order).astype(np.int32)[encoded.indices.to_numpy()]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_boundary = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(np.append(True, is_boundary))


def _coalesce_batches(batches: Batches) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _MAX_BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _serialize_table(table: pa.Table) -> bytes:
    # Ids have too many distinct values for dictionary encoding, but their high bytes rarely
    # vary, so byte stream split compresses them well.
    int64_cols = [field.name for field in table.schema if field.type == pa.int64()]
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_dictionary=[name for name in table.column_names if name not in int64_cols],
        column_encoding=dict.fromkeys(int64_cols, "BYTE_STREAM_SPLIT"),
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _iter_deserialized_tables(batches: Batches) -> Iterator[tuple[str, pa.Table]]:
    for batch in batches:
        for name, blob in zip(batch["table"].to_pylist(), batch["parcel"]):
            yield name, pq.ParquetFile(pa.BufferReader(blob.as_buffer())).read(
                use_threads=False
            )
