import duckdb
import pytest

from tagloom.llm import queries, queries_sql
from tests.support import assert_same_rows, collect_records


@pytest.mark.parametrize(
    "name",
    [
        "benchmark_contamination",
        "near_duplicate_components",
        "repeated_passage_removal",
    ],
)
def test_query_matches_reference_sql(spark, medium_tables, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{medium_tables}/{table}.parquet'"
            )
        result = connection.sql(getattr(queries_sql, name.upper()))
        expected = [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]
    assert_same_rows(
        collect_records(getattr(queries, name)(spark, medium_tables)), expected
    )
