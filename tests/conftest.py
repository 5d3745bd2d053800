import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tagloom.session import build_session, overridden
from tests.support import LOW_THRESHOLDS_CONF, create_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # Keep the working directory off the workers' sys.path, so tasks must ship their own code.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.log.level": "OFF",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "8",
        # Deliberately not UTC, to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("tagloom-tests", "local[*]", conf)
    yield session
    session.stop()


@pytest.fixture
def tiny_limits(spark: SparkSession) -> Iterator[None]:
    with overridden(spark, LOW_THRESHOLDS_CONF):
        yield


@pytest.fixture
def shuffle_bytes(spark) -> Callable[[], int]:
    """Return a function that sums the sizes of this test's shuffle files still on disk."""
    local_dirs = list(
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    def get_file_size(path: Path) -> int:
        try:
            return path.stat().st_size
        except FileNotFoundError:
            return 0

    existing_files = list_shuffle_files()
    return lambda: sum(map(get_file_size, list_shuffle_files() - existing_files))


def _tables(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _tables("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _tables("sf0.01")


@pytest.fixture(scope="session")
def stop_words(spark: SparkSession) -> DataFrame:
    return create_df(spark, [(word,) for word in "a for on the".split()], "word string")
