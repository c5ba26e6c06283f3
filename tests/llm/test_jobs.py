"""Tests for the jobs that read a data directory and for the corpus pipeline."""

import inspect
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from countersign.llm import jobs, plain_sql
from countersign.stores.scratch import materialize
from tests.comparing import assert_matches_sql
from tests.llm.corpus import make_df, prose

TABLES = ("benchmark", "conversations", "documents", "embeddings", "labels", "pages")
JOBS = [
    job
    for _, job in inspect.getmembers(jobs, inspect.isfunction)
    if list(inspect.signature(job).parameters) == ["spark", "data_dir"]
    and job is not jobs.toxicity_model
]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.format_chats, plain_sql.FORMATTED_CHATS),
        (jobs.benchmark_contamination, plain_sql.BENCHMARK_CONTAMINATION),
        (jobs.repeated_passages, plain_sql.REPEATED_PASSAGES),
    ],
    ids=["chats", "contamination", "passages"],
)
def test_job_matches_reference_sql(spark, sample_estate, job, statement):
    assert assert_matches_sql(job(spark, sample_estate), statement, sample_estate) > 0


@pytest.mark.parametrize(
    "job", [*JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_input_returns_no_rows(spark, sample_estate, tmp_path, job):
    for name in TABLES:
        schema = pq.read_schema(f"{sample_estate}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert job(spark, str(tmp_path)).collect() == []


def write_table(data_dir: Path, name: str, **columns: list) -> None:
    pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    # "glorp" is a synthetic toxic word.
    train_texts = [f"{prose(n, 10, 200)} {'glorp' * (n % 2)}" for n in range(200)]
    passage = prose(-1, 55)
    benchmark_text = prose(1000, 20)
    long_text = prose(1001, 4000)
    write_table(tmp_path, "documents", doc_id=list(range(200)), text=train_texts)
    write_table(
        tmp_path, "labels", doc_id=list(range(200)), toxic=[n % 2 for n in range(200)]
    )
    write_table(tmp_path, "benchmark", item_id=[1], text=[benchmark_text])
    texts = {
        1: f"  {prose(1002, 80)}\n",
        2: "what a glorp",
        3: long_text,
        4: long_text,
        5: f"{long_text} more",
        6: f"first\n{passage} end",
        7: f"second {passage}",
        8: f"see {benchmark_text}",
        9: None,
        None: "no id",
    }
    rows = [
        (doc_id, text, text and len(text), "mine", None)
        for doc_id, text in [*texts.items(), (1, texts[1])]
    ]
    docs_df = make_df(
        spark,
        "doc_id long, text string, n_chars long, n_removed string, rest int",
        rows,
    )
    schema, expected = docs_df.dtypes, dict(texts)
    stage_changes = [
        ([2], {}),
        ([4, 5], {}),
        ([], {6: "first\nend", 7: "second "}),
        ([8], {}),
    ]
    for (name, stage), (dropped_ids, updated_texts) in zip(
        corpus_pipeline.STAGES, stage_changes
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        expected = {
            doc_id: text
            for doc_id, text in (expected | updated_texts).items()
            if doc_id not in dropped_ids
        }
        assert docs_df.dtypes == schema
        assert set(docs_df.collect()) == {
            (k, text, text and len(text), "mine", None) for k, text in expected.items()
        }
    encoded_rows = corpus_pipeline.STAGES[-1][1](
        spark, docs_df, str(tmp_path)
    ).collect()
    assert len(encoded_rows) == len(expected)
    assert {(2, "first</w> end</w>"), (0, "")} < {
        (row.n_tokens, row.decoded) for row in encoded_rows
    }
