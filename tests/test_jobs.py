from collections import Counter
from pathlib import Path

import pytest

from tagloom.jobs import tag_profiles
from tagloom.jobs.rating_split import split_rating_files
from tagloom.jobs.stages import StageRunner
from tagloom.session import overridden
from tagloom.sources import files
from tests.support import InjectedFailure, crash, tuples, write_lines, read_output_lines

RAW_TAGS = {
    1: ["Pixar", "pixar", "Animation"],
    2: ["pixar", "animation"],
    3: ["Time-Travel", "based on a true story"],
    4: ["DVD"],
    5: ["The Force", "story"],
}
RATING_LINES = [
    "1::1::5",
    "1::2::3",
    "1::3::4",
    "2::3::2.5",
    "2::4::5",
    "2::5::4",
    "3::9::1",
    "?",
]


def list_part_files(folder: Path) -> set[Path]:
    """Return all part files. Their names are unique per write, so they show whether a stage ran."""
    return set(folder.rglob("part-*"))


def test_tag_workflow_resumes_from_last_completed_stage(
    spark, stop_words, tmp_path, monkeypatch
):
    tags = tmp_path / "tags.csv"
    ratings = tmp_path / "ratings"
    out = tmp_path / "out"
    lines = [
        f"7,{item},{tag},0" for item, raw_tags in RAW_TAGS.items() for tag in raw_tags
    ]
    write_lines(tags, ["userId,movieId,tag,timestamp", *lines])
    write_lines(ratings / "first.dat", RATING_LINES)

    def run():
        return tag_profiles.build_tag_profiles(
            spark, str(tags), str(ratings), str(out), stop_words
        )

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(tag_profiles, "canonicalize_tags", crash)
        run()
    completed_files = list_part_files(out)
    run()
    assert completed_files < list_part_files(out)

    assert sorted(read_output_lines(out / "similarity")) == [
        "animation::pixar::1.0",
        "time - travel::true::1.0",
    ]
    assert sorted(read_output_lines(out / "mapping")) == [
        "animation::pixar",
        "time - travel::true",
    ]
    assert sorted(read_output_lines(out / "item_tags")) == [
        "1::pixar::3",
        "2::pixar::2",
        "3::story::1",
        "3::true::2",
        "5::story::1",
        "5::the force::1",
    ]
    assert read_output_lines(out / "user_tags") == [
        "1::pixar::21.0",
        "1::story::4.0",
        "1::true::8.0",
        "2::story::6.5",
        "2::the force::4.0",
        "2::true::5.0",
    ]
    quarantine = spark.read.parquet(str(out / "ratings" / "quarantine"))
    assert tuples(quarantine) == [("first.dat", "?", "field_count")]

    item_tag_files = list_part_files(out / "item_tags")
    write_lines(ratings / "second.dat", ["10::2::1"])
    assert (10, "pixar", 2.0) in tuples(run())
    assert list_part_files(out / "item_tags") == item_tag_files


def test_interrupted_rerun_clears_stage_completion_marker(spark, tmp_path):
    stages = StageRunner(spark, str(tmp_path))
    stages.run("stage", "old inputs", lambda folder: None)
    assert stages.is_finished("stage", "old inputs")
    with pytest.raises(InjectedFailure):
        stages.run("stage", "new inputs", crash)
    assert not stages.is_finished("stage", "old inputs")
    assert not stages.is_finished("stage", "new inputs")


def test_line_split_is_lossless_unbiased_and_deterministic(
    spark, tiny_limits, tmp_path
):
    lines = (
        ["1::47::5"] * 1000
        + [f"{n}::1::3" for n in range(2000)]
        + ["", " padded\t", "bad"]
    )
    write_lines(tmp_path / "in" / "a.dat", lines[::2])
    write_lines(tmp_path / "in" / "b.dat", lines[1::2])

    def run_split(**options) -> Counter:
        folders = str(tmp_path / "in"), str(tmp_path / "out")
        return Counter(tuples(split_rating_files(spark, *folders, **options)))

    first_run = run_split()
    assert Counter(line for line, _ in first_run.elements()) == Counter(lines)
    assert sum(split == "train" for _, split in first_run.elements()) == pytest.approx(
        2400, abs=110
    )
    assert first_run["1::47::5", "train"] == pytest.approx(800, abs=65)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert run_split() == first_run
    assert run_split(seed=1) != first_run
    assert run_split(shares=(1, 0)) == Counter((line, "train") for line in lines)
