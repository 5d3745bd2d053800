from datetime import date

import pytest

from tagloom import cli
from tests.odd_tables import write_tables
from tests.support import tuples, write_lines, read_output_lines


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda **_: spark)
    return lambda command: cli.main(command.split())


def test_ingest_command(spark, run, tmp_path):
    write_lines(tmp_path / "tags.csv", ['1,2,"a, b",3'])
    run(f"ingest quoted-tags --input {tmp_path}/tags.csv --output {tmp_path}/tags")
    assert tuples(spark.read.parquet(f"{tmp_path}/tags/table").select("tag")) == [
        ("a, b",)
    ]


def test_tag_clouds_for_selected_users(spark, run, tmp_path):
    write_lines(
        tmp_path / "weights",
        ["1::fog::4.0", "1::sun::1.0", "1::sea::2.0", "2::fog::9.0"],
    )
    run(
        f"tag-clouds --weights {tmp_path}/weights --users 1 --size 2 --output {tmp_path}"
    )
    clouds = spark.read.parquet(f"{tmp_path}/clouds")
    assert sorted(tuples(clouds)) == [(1, 1, "fog", 4.0, 1.0), (1, 2, "sea", 2.0, 0.5)]


def test_split_grid_search_and_rmse_curves_end_to_end(spark, run, tmp_path):
    lines = [
        f"{u}::{i}::{1 + (u % 5) * (i % 5) / 4}" for u in range(60) for i in range(40)
    ]
    write_lines(tmp_path / "ratings.dat", lines)
    run(f"split-ratings --ratings {tmp_path}/ratings.dat --output {tmp_path}")
    split_args = (
        f"--ratings {tmp_path}/lines/split=train --test {tmp_path}/lines/split=test"
    )
    run(
        f"search-grid {split_args} --ranks 3 --reg-params 0.01 --output {tmp_path}/grid"
    )
    run(f"rmse-curves --logs {tmp_path}/grid/log --output {tmp_path}")

    result = spark.read.parquet(f"{tmp_path}/grid/results/*").first()
    assert result.n_scored == len(read_output_lines(tmp_path / "lines" / "split=test"))
    assert spark.read.parquet(f"{tmp_path}/curves").first().rmse == result.rmse < 0.1


def test_query_command_writes_result_alongside_query_outputs(
    spark, run, small_tables, tmp_path
):
    run(f"query keyed_rating_split --data {small_tables} --output {tmp_path}")
    folders = ("ratings/split=train", "ratings/split=test", "result")
    train, test, result = [spark.read.parquet(f"{tmp_path}/{name}") for name in folders]
    assert "load_date" in train.columns
    assert train.count() + test.count() == result.count() > 0


def test_stream_command_processes_available_data_and_stops(spark, run, tmp_path):
    write_lines(tmp_path / "inbox" / "tags.csv", ["1,2,Fog,3", "1,2,The,3"])
    run(f"stream-item-tags --inbox {tmp_path}/inbox --output {tmp_path}/out")
    changes = spark.read.parquet(f"{tmp_path}/out/item_tags/changes-*")
    assert tuples(changes.drop("version")) == [(2, "fog", 1, 3)]
    assert not spark.streams.active


def test_invalid_options_fail_before_writing_output(run, tmp_path, capsys):
    command = f"tag-profiles --tags {tmp_path} --ratings {tmp_path} --output {tmp_path}"
    with pytest.raises(ValueError, match="threshold"):
        run(f"{command} --threshold 6")
    with pytest.raises(SystemExit):
        run(f"--conf oops {command}")
    assert "expected KEY=VALUE" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "command, mention",
    [("--help", "stream-matches"), ("query --help", "tag_merge_mapping")],
)
def test_help(capsys, command, mention):
    with pytest.raises(SystemExit):
        cli.main(command.split())
    assert mention in capsys.readouterr().out


def test_build_store_erase_users_and_rating_core_commands(spark, run, tmp_path):
    events = [(user, 10, "fog", 0, date(2024, 1, 1)) for user in (1, 2)]
    ratings = [(user, 10, 3.0, 0, date(2024, 1, 1)) for user in (1, 2)]
    data_dir = write_tables(
        tmp_path / "data", {"tag_events": events, "ratings": ratings}
    )
    write_lines(tmp_path / "users.txt", ["1", "7"])
    run(f"build-store --data {data_dir} --buckets 2 --output {tmp_path}/store")
    run(f"erase-users --users-file {tmp_path}/users.txt --output {tmp_path}/store")
    assert tuples(spark.read.parquet(f"{tmp_path}/store/changes")) == [
        (2, "fog", 6.0, 3.0)
    ]

    run(
        f"rating-core --data {data_dir} --min-items 1 --min-users 2 --output {tmp_path}/dense"
    )
    assert tuples(spark.read.parquet(f"{tmp_path}/dense/items")) == [(10, 2)]
