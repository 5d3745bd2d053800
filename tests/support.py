"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagloom.sources.tables import TABLE_SCHEMAS

# Thresholds low enough that even tiny inputs exercise the hot-key and large-group code paths.
LOW_THRESHOLDS_CONF = {
    "spark.tagloom.hotKeyRows": "5",
    "spark.tagloom.tileRows": "6",
    "spark.tagloom.crowdSize": "4",
    "spark.tagloom.cellVectors": "16",
    "spark.tagloom.tileVectors": "100",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema))


def write_parquet(path: Path, rows: Iterable[Sequence], schema: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)


def write_lines(path: Path, lines: Iterable[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def read_output_lines(output_dir: Path) -> list[str]:
    """Read the lines of all part files in a directory, in file name order."""
    parts = [
        part.read_text(encoding="utf-8") for part in sorted(output_dir.glob("part-*"))
    ]
    return [line for text in parts for line in text.split("\n")[:-1]]


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def collect_records(rows: DataFrame) -> list[dict]:
    return rows.toArrow().to_pylist()


def tuples(rows: DataFrame) -> list[tuple]:
    return [tuple(record.values()) for record in collect_records(rows)]


def _sort_key(value: object) -> object:
    """Return a sort key for any value, with floats last so rounding error cannot reorder distinct keys."""
    if isinstance(value, dict):
        value = tuple(value.values())
    if isinstance(value, tuple | list):
        return [
            _sort_key(element)
            for element in sorted(value, key=lambda element: isinstance(element, float))
        ]
    return [f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(actual, dict) and isinstance(expected, dict):
        return _is_close(list(actual.items()), list(expected.items()))
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    return actual == expected


def assert_same_rows(actual: DataFrame | Iterable, expected: Iterable) -> None:
    """Assert that the rows are equal as multisets, with a relative tolerance of 1e-9 for floats."""
    actual = sorted(
        tuples(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


class InjectedFailure(Exception):
    """Raised by tests to simulate a failure."""


def crash(*_args: object, **_options: object) -> None:
    raise InjectedFailure("injected by the test")
