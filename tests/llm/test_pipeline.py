from pathlib import Path

import pytest

import corpus_pipeline
from tagloom.llm.bpe import decode_documents
from tagloom.sources import scratch
from tests.llm.corpora import documents, generate_text
from tests.support import assert_same_rows, write_parquet

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
QUESTION = generate_text(100, 20)
PASSAGE = generate_text(101, 70)


def write_corpus(spark, data_dir: Path, texts: list[tuple]) -> str:
    rows = [
        (doc_id, text, "en", None, text and len(text) or None) for doc_id, text in texts
    ]
    documents(spark, rows, SCHEMA).write.parquet(str(data_dir / "documents.parquet"))
    write_parquet(
        data_dir / "benchmark.parquet", [(1, QUESTION)], "item_id bigint, text string"
    )
    return str(data_dir)


@pytest.fixture
def executor_lost_after_every_step(spark, monkeypatch):
    """Simulate executor loss by discarding all shuffle output after each intermediate write."""
    spark_env = spark._jsc.sc().env()
    write_table = scratch.write_table

    def write_and_drop_shuffle_output(df, path):
        table = write_table(df, path)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return table

    monkeypatch.setattr(scratch, "write_table", write_and_drop_shuffle_output)


@pytest.mark.usefixtures("executor_lost_after_every_step")
def test_each_stage_receives_previous_stage_output(
    spark, ranks_file, tmp_path, monkeypatch
):
    clean = [
        (1, f"{generate_text(1, 200)}\n{PASSAGE}"),
        (2, "Short."),
        (3, generate_text(3, 100_000)),
    ]
    clean += [(4, f"{generate_text(4, 500)} {QUESTION}"), (None, "Has no id.")]
    non_alphabetic = [(10, None), (11, ""), (12, "404 !!!")]
    duplicates = [clean[1], (20, clean[0][1].upper()), (21, f"{clean[0][1]} and more")]
    repeated_passages = [(30, f"{PASSAGE} {generate_text(30, 90)}"), (31, PASSAGE)]
    contaminated = [
        (40, f"{generate_text(40, 100)} {QUESTION}"),
        (41, f"{generate_text(3, 900)} {QUESTION}"),
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        clean + non_alphabetic + duplicates + repeated_passages + contaminated,
    )

    stage_inputs = []

    def record_inputs(stage):
        def run(spark, docs, data_dir):
            stage_inputs.append((docs.count(), docs.dtypes))
            return stage(spark, docs, data_dir)

        return run

    stages = [(name, record_inputs(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    scratch_root = Path(scratch.get_scratch_root(spark))
    existing_paths = set(scratch_root.iterdir())
    decoded_df = decode_documents(corpus_pipeline.run(spark, data_dir), ranks_file)

    assert_same_rows(
        decoded_df,
        [(n, text.encode()) for n, text in [*clean, (30, generate_text(30, 90))]],
    )
    assert stage_inputs == [
        (n_rows, stage_inputs[0][1]) for n_rows in (15, 12, 9, 8, 6)
    ]
    assert len(set(scratch_root.iterdir()) - existing_paths) == 1


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
