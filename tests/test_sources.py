from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagloom.functions.parsing import parse_integer, parse_number
from tagloom.operators.graph import iterate_until
from tagloom.sources.lines import read_lines, read_stop_words
from tagloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
    get_scratch_root,
)
from tagloom.sources.upserts import UpsertTable, latest, make_sum_reducer
from tests.support import (
    assert_same_rows,
    create_df,
    tuples,
    write_lines,
    write_parquet,
)

LINES_SCHEMA = "file_name string, line string"
COUNTS_SCHEMA = "name string, n bigint"
SPECIAL_CHAR_TEXT_STRATEGY = st.text(':%3A25"\\ \n\r\ufeffé')


def test_integer_and_number_parsing_is_strict(spark):
    cases = [
        (" +007 ", 7, 7.0),
        ("-9223372036854775808", -(2**63), -(2.0**63)),
        ("9223372036854775808", None, 2.0**63),
        ("4.", None, 4.0),
        (".5", None, 0.5),
        ("3.5e+00", None, 3.5),
        *[
            (text, None, None)
            for text in ("", ".", "3,5", "NaN", "Infinity", "1e999", "4d", "0x1")
        ],
        *[(text, None, None) for text in ("\t4", "4\u2028", "٤", "1 2", "+ 1", None)],
    ]
    text_df = create_df(spark, [case[:1] for case in cases], "text string")
    parsed_df = text_df.select(
        "text", parse_integer(F.col("text")), parse_number(F.col("text"))
    )
    assert tuples(parsed_df) == cases


def test_read_lines_includes_source_file_name(spark, tmp_path):
    write_lines(tmp_path / "a b+c.csv", ["one", ""])
    write_lines(tmp_path / "nested" / "file_name=_big.csv" / "part-0", ["two"])
    expected = [("a b+c.csv", "one"), ("a b+c.csv", ""), ("_big.csv", "two")]
    assert_same_rows(read_lines(spark, str(tmp_path)), expected)


def test_stop_words_load_from_file_or_spark_defaults(spark, tmp_path):
    write_lines(tmp_path / "stop.txt", [" und "])
    assert tuples(read_stop_words(spark, str(tmp_path / "stop.txt"))) == [("und",)]
    assert {("the",), ("isn",)} < set(tuples(read_stop_words(spark, None)))


def test_upserts_are_idempotent_and_survive_compaction(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        COUNTS_SCHEMA,
        make_sum_reducer(["name"], ["n"]),
        snapshot_every=2,
    )
    assert table.read().count() == 0
    for version in (1, 2, 2, 5, 1, 6):
        table.upsert(
            version, create_df(spark, [("all", 1), (f"v{version}", 1)], COUNTS_SCHEMA)
        )
    assert (tmp_path / "snapshot-000000000005").exists()
    assert_same_rows(
        table.read(), [("all", 4), ("v1", 1), ("v2", 1), ("v5", 1), ("v6", 1)]
    )
    assert_same_rows(table.read(before=5), [("all", 2), ("v1", 1), ("v2", 1)])
    with pytest.raises(ValueError, match="arrived after"):
        table.upsert(3, create_df(spark, [], COUNTS_SCHEMA))


def test_small_changes_do_not_rewrite_a_large_table(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        COUNTS_SCHEMA,
        make_sum_reducer(["name"], ["n"]),
        snapshot_every=1,
    )
    table.upsert(
        1, spark.range(20_000).select(F.md5(F.hex("id")), "id").toDF("name", "n")
    )
    table.upsert(2, create_df(spark, [("a", 1)], COUNTS_SCHEMA))
    assert not list(tmp_path.glob("snapshot-*"))
    assert table.read().count() == 20_001


def test_version_expiration_keeps_directory_count_bounded(spark, tmp_path):
    def open_table() -> UpsertTable:
        reducer = make_sum_reducer(["name"], ["n"])
        return UpsertTable(
            spark,
            str(tmp_path),
            COUNTS_SCHEMA,
            reducer,
            snapshot_every=1,
            keep_snapshots=2,
        )

    increment_df = create_df(spark, [("a", 1)], COUNTS_SCHEMA)
    table = open_table()
    path_counts = []
    open_table().upsert(0, increment_df)
    for version in (*range(1, 8), 2):
        table.upsert(version, increment_df)
        path_counts.append(len([*tmp_path.iterdir(), *tmp_path.glob("_commits/[cs]*")]))
    assert len(set(path_counts[2:])) == 1
    assert_same_rows(table.read(), [("a", 8)])
    assert_same_rows(table.read(before=7), [("a", 7)])
    # Expired data written by an earlier run is reported but not deleted.
    assert table.expired() == [str(tmp_path / "changes-000000000000")]
    with pytest.raises(ValueError, match="expired"):
        table.read(before=3)


def test_iterate_until_keeps_only_latest_checkpoint(spark):
    scratch_root = Path(get_scratch_root(spark))
    paths_before = set(scratch_root.iterdir())
    stop_condition = F.col("id") == 6
    result_df = iterate_until(
        spark.range(1), lambda df, _: df.selectExpr("id + 1 id"), stop_condition
    )
    assert (
        tuples(result_df) == [(6,)]
        and len(set(scratch_root.iterdir()) - paths_before) == 1
    )


def test_metrics_are_observed_for_empty_and_non_empty_tables(spark):
    for df, expected in (spark.range(4), [4, 3]), (spark.range(4).limit(0), [0, None]):
        assert (
            materialize_with_metrics(df.distinct(), F.count("*"), F.max("id"))[1]
            == expected
        )


def test_uncommitted_upsert_is_ignored_and_overwritten_on_retry(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), COUNTS_SCHEMA, latest(["name"], ["n"]))
    table.upsert(1, create_df(spark, [("a", 1)], COUNTS_SCHEMA))
    write_parquet(
        tmp_path / "changes-000000000002" / "part-0.parquet", [("b", 99)], COUNTS_SCHEMA
    )
    assert_same_rows(table.read(), [("a", 1)])
    table.upsert(2, create_df(spark, [("a", None)], COUNTS_SCHEMA))
    assert_same_rows(table.read(), [("a", None)])


def test_scratch_scope_removes_only_its_own_tables(spark):
    scratch_root = Path(get_scratch_root(spark))
    outer_df = materialize(spark.range(3))
    paths_before = set(scratch_root.iterdir())
    with scratch_scope(spark):
        assert materialize(spark.range(2)).count() == 2
        assert set(scratch_root.iterdir()) > paths_before
    assert set(scratch_root.iterdir()) == paths_before
    assert outer_df.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
