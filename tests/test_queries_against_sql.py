"""Compare each query with its reference SQL, if it has one, on sample and edge-case tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tagloom.plans.directory import discover_queries
from tagloom.session import overridden
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import (
    LOW_THRESHOLDS_CONF,
    assert_same_rows,
    collect_records,
    run_sql,
)

QUERIES = discover_queries()


def _get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if _get_reference_sql(name)]


@pytest.fixture(scope="module", params=["sample", "odd"])
def results(
    request, spark, small_tables, tmp_path_factory
) -> Iterator[tuple[str, dict]]:
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    if request.param == "sample":
        data_dir, thresholds = small_tables, {}
    else:
        data_dir, thresholds = (
            write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables()),
            LOW_THRESHOLDS_CONF,
        )
    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["results"] == request.param
    ]

    def run_query(name: str) -> list[dict]:
        return collect_records(QUERIES[name](spark, data_dir))

    conf = {**thresholds, "spark.sql.shuffle.partitions": "3"}
    with overridden(spark, conf), ThreadPoolExecutor(8) as pool:
        futures: dict[str, Future] = {
            name: pool.submit(run_query, name) for name in selected_queries
        }
    yield data_dir, futures


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, name):
    data_dir, futures = results
    expected = run_sql(data_dir, _get_reference_sql(name))
    assert expected
    assert_same_rows(futures[name].result(), expected)
