"""Tests for resuming the pipeline from checkpoints, using stub stages that record their calls."""

import json

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import documents
from tests.support import collect_sorted_rows


@pytest.fixture
def inputs(spark, tmp_path):
    docs_df = documents(spark, ["one", "two words", "and three more", "four"])
    docs_df.write.parquet(f"{tmp_path}/in/documents.parquet")
    docs_df.select("doc_id", F.lit(0).alias("toxic")).write.parquet(
        f"{tmp_path}/in/labels.parquet"
    )
    return f"{tmp_path}/in"


def patch_pipeline_filters(monkeypatch, **conditions):
    """Replace the pipeline stages with filters and return a list recording each call by name."""
    stage_calls = []

    def make_stage(name):
        def run_stage(spark, docs_df, sf_dir):
            stage_calls.append(name)
            return docs_df.filter(conditions[name])

        return name, run_stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, conditions)))
    return stage_calls


def test_failed_run_resumes_after_last_completed_stage(
    spark, inputs, tmp_path, monkeypatch
):
    work_dir = f"{tmp_path}/work"
    patch_pipeline_filters(
        monkeypatch,
        first="doc_id > 0",
        second="if(doc_id = 3, raise_error('stop'), true)",
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.run_stages(spark, inputs, work_dir)

    stage_calls = patch_pipeline_filters(monkeypatch, first="doc_id > 0", second="true")
    results = corpus_pipeline.run_stages(spark, inputs, work_dir)
    assert stage_calls == ["second"]
    assert collect_sorted_rows(results["second"], "doc_id") == [(1,), (2,), (3,)]


def test_changed_inputs_invalidate_checkpoints(spark, inputs, tmp_path, monkeypatch):
    stage_calls = patch_pipeline_filters(monkeypatch, only="doc_id > 2")
    work_dir = f"{tmp_path}/work"
    corpus_pipeline.run_stages(spark, inputs, work_dir)
    documents(spark, {9: "late"}).write.parquet(
        f"{inputs}/documents.parquet", mode="append"
    )
    results = corpus_pipeline.run_stages(spark, inputs, work_dir)
    assert stage_calls == ["only", "only"]
    assert collect_sorted_rows(results["only"], "doc_id") == [(3,), (9,)]


def test_default_run_returns_final_result_and_reruns_all_stages(
    spark, inputs, monkeypatch
):
    stage_calls = patch_pipeline_filters(
        monkeypatch, first="doc_id > 0", second="doc_id < 2"
    )
    for _ in range(2):
        assert collect_sorted_rows(corpus_pipeline.run(spark, inputs), "doc_id") == [
            (1,)
        ]
    assert stage_calls == ["first", "second"] * 2


def test_job_writes_sequences_and_reports_row_counts(
    inputs, tmp_path, monkeypatch, capsys
):
    patch_pipeline_filters(monkeypatch, chosen="doc_id > 0")
    corpus_pipeline.STAGES.append(("packed", corpus_pipeline.pack))
    corpus_pipeline.main([inputs, f"{tmp_path}/out", "--work", f"{tmp_path}/work"])
    report = json.loads(capsys.readouterr().out)
    assert report == {"documents": 4, "chosen": 3, "packed": 3, "sequences": 1}
