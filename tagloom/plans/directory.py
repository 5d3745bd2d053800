"""Discover the built-in queries and run them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagloom.plans import (
    factors,
    files,
    merging,
    predictions,
    profiles,
    refreshes,
    similarity,
    streams,
    vocabulary,
)

QUERY_MODULES = (
    files,
    vocabulary,
    similarity,
    merging,
    profiles,
    predictions,
    factors,
    streams,
    refreshes,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str
) -> DataFrame:
    """Run a query by name, passing ``output_dir`` if the query accepts it."""
    query = discover_queries()[name]
    if "output_dir" in inspect.signature(query).parameters:
        return query(spark, data_dir, output_dir)
    return query(spark, data_dir)
