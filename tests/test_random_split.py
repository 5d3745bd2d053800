"""Tests for randomly splitting DataFrames and raw files. All input lines are synthetic."""

import json
import math
import random
from collections import Counter

import pytest

from tagloom.jobs import rating_split
from tagloom.jobs.rating_split import split_rating_files
from tagloom.operators.ratings import random_split
from tagloom.session import overridden
from tagloom.tuning import SHUFFLE_PARTITIONS
from tests.support import (
    LOW_THRESHOLDS_CONF,
    InjectedFailure,
    crash,
    create_df,
    tuples,
    write_lines,
    read_output_lines,
)

LINES = (
    ["1::47::5"] * 1000 + [f"{n % 1500}::1::3" for n in range(2000)] + ["", " padded\t"]
)


def test_split_is_independent_of_file_layout_row_order_and_config(spark, tmp_path):
    def run_split(name: str, n_files: int, conf: dict[str, str]) -> Counter:
        shuffled = random.Random(name).sample(LINES, len(LINES))
        for file_index in range(n_files):
            write_lines(
                tmp_path / name / f"{name}{file_index}.dat",
                shuffled[file_index::n_files],
            )
        with overridden(spark, conf):
            paths = str(tmp_path / name), str(tmp_path / "out" / name)
            return Counter(tuples(split_rating_files(spark, *paths)))

    small_partitions_conf = {
        "spark.sql.files.maxPartitionBytes": "1000",
        SHUFFLE_PARTITIONS: "13",
    }
    baseline = run_split("whole", 1, {SHUFFLE_PARTITIONS: "1"})
    assert (
        baseline
        == run_split("dealt", 7, {})
        == run_split("cut", 2, small_partitions_conf | LOW_THRESHOLDS_CONF)
    )


def test_duplicate_rows_are_assigned_independently(spark):
    df = create_df(
        spark, [(n // 2, None) for n in range(20_000)], "user_id bigint, rating double"
    )
    train_counts = Counter(
        user for user, _, split in tuples(random_split(df)) if split == "train"
    )
    histogram = Counter(train_counts[user] for user in range(10_000))
    assert [histogram[0], histogram[1], histogram[2]] == pytest.approx(
        [400, 3200, 6400], abs=150
    )


def test_adding_rows_preserves_existing_assignments(spark):
    def run_split(lines: list[str]) -> Counter:
        return Counter(
            tuples(random_split(create_df(spark, zip(lines), "line string")))
        )

    assert run_split(LINES[500:2500]) <= run_split(LINES)


def test_heavily_duplicated_row_is_distributed_across_partitions(spark):
    duplicates_df = create_df(spark, [("1::47::5",)] * 4000, "line string")
    with overridden(spark, {"spark.tagloom.hotKeyRows": "50"}):
        partition_sizes = Counter(
            tuples(random_split(duplicates_df).selectExpr("spark_partition_id()"))
        )
    assert partition_sizes.total() == 4000 and max(partition_sizes.values()) <= 1000


def test_preserves_arbitrary_column_names_and_values(spark):
    rows = [(1, math.inf, None), (1, math.inf, None), (None, None, "x")]
    split_df = random_split(
        create_df(spark, rows, "copy int, n_copies double, chunk_start string")
    )
    assert split_df.columns == ["copy", "n_copies", "chunk_start", "split"]
    assert Counter(tuples(split_df.drop("split"))) == Counter(rows)


@pytest.mark.parametrize("shares", [(1,), (1, 1, 1, 1), (0, 0), (2, -1), (math.nan, 1)])
def test_rejects_invalid_shares(spark, shares):
    with pytest.raises(ValueError, match="shares"):
        random_split(spark.range(1), shares)


def test_rerun_overwrites_all_splits_and_summary(spark, tmp_path, monkeypatch):
    write_lines(tmp_path / "ratings.dat", LINES)
    output_dir = tmp_path / "out"
    paths = (str(tmp_path / "ratings.dat"), str(tmp_path / "out"))

    def read_splits() -> dict[str, list[str]]:
        return {
            split_dir.name[6:]: read_output_lines(split_dir)
            for split_dir in output_dir.glob("lines/split=*")
        }

    split_rating_files(spark, *paths, shares=(7, 1, 2))
    three_way = read_splits()
    assert len(three_way["validation"]) == pytest.approx(300, abs=70)
    split_rating_files(spark, *paths)
    two_way = read_splits()
    assert Counter(two_way["train"]) == Counter(
        three_way["train"] + three_way["validation"]
    )
    assert json.loads((output_dir / "summary.json").read_text()) == {
        "seed": 42,
        "shares": {"train": 0.8, "test": 0.2},
        "n_lines": {split: len(lines) for split, lines in two_way.items()},
    }

    monkeypatch.setattr(rating_split.files, "make_folder", crash)
    with pytest.raises(InjectedFailure):
        split_rating_files(spark, *paths, seed=1)
    assert (output_dir / "summary.json").read_text() == ""


def test_empty_input_produces_empty_splits(spark, tmp_path):
    write_lines(tmp_path / "ratings.dat", [])
    assert split_rating_files(
        spark, str(tmp_path / "ratings.dat"), str(tmp_path / "out")
    ).isEmpty()
    assert (
        json.loads((tmp_path / "out/summary.json").read_text())["n_lines"]["train"] == 0
    )
