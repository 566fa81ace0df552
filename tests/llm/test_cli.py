"""Tests for the corpus CLI commands. The texts and the email address are synthetic."""

import inspect
import json

import pytest

from shelfcast.llm import cli
from shelfcast.storage.scratch import create_small_dataframe
from tests.llm.corpora import documents
from tests.support import collect_sorted_rows

TEXTS = ["menu\nwrite to kim@example.org", "menu\nred green blue", "MIT License"]


@pytest.fixture
def run(spark, tmp_path, capsys):
    documents(spark, TEXTS).write.parquet(f"{tmp_path}/docs")

    def run_command(name, *options):
        cli.main([name, f"{tmp_path}/docs", f"{tmp_path}/out", *options])
        report = json.loads(capsys.readouterr().out)
        output_df = spark.read.parquet(report["output"])
        assert (report["rows"], report["columns"]) == (
            output_df.count(),
            output_df.columns,
        )
        return output_df

    return run_command


def test_redact_replaces_pii_with_placeholders(run):
    redacted = dict(
        collect_sorted_rows(run("redact", "--precision", "0.99"), "doc_id", "text")
    )
    assert redacted == {0: "menu\nwrite to <EMAIL>", 1: TEXTS[1], 2: TEXTS[2]}


def test_search_reads_queries_from_table(spark, run, tmp_path):
    queries_df = create_small_dataframe(
        spark, [(7, "green menu")], "query_id long, text string"
    )
    queries_df.write.parquet(f"{tmp_path}/queries")
    result_df = run("search", "--queries", f"{tmp_path}/queries", "--k", "1")
    assert collect_sorted_rows(result_df, "query_id", "doc_id") == [(7, 1)]


def test_toxicity_trains_on_separate_examples_table(spark, run, tmp_path):
    texts = [
        f"a{n} b{n} menu c{n}" + " red green blue" * (n % 5 == 0) for n in range(200)
    ]
    examples_df = documents(spark, texts).selectExpr(
        "*", "int(doc_id % 5 = 0) AS toxic"
    )
    examples_df.write.parquet(examples_path := f"{tmp_path}/examples")
    scored_df = run("toxicity", "--labels", examples_path, "--examples", examples_path)
    assert collect_sorted_rows(scored_df.filter("toxicity >= 0.5"), "doc_id") == [(1,)]


def test_pack_writes_complete_sequences(run):
    (sequence,) = run("pack", "--max-tokens", "64").collect()
    assert sorted(sequence.doc_ids) == [0, 1, 2]


def test_exits_without_overwriting_existing_output(run, tmp_path):
    (tmp_path / "out").write_text("mine")
    with pytest.raises(SystemExit):
        run("licenses")
    assert (tmp_path / "out").read_text() == "mine"


@pytest.mark.parametrize(
    "line",
    [
        "licenses --min-similarity 0.9",
        "lines --min-documents 2 --keep-first",
        "passages --window 50",
        "texts --threshold 0.7 --n 3 --no-count-links",
        "vectors --threshold 0.9 --within label --count-links",
        "mix --token-share 0.5 --n-topics 4",
        "texts",
    ],
)
def test_only_explicit_options_are_passed_to_operator(line):
    options = vars(cli._build_parser().parse_args([*line.split(), "in", "out"]))
    operator, source, _ = (
        options.pop(name) for name in ("operator", "input", "output")
    )
    assert len(
        inspect.signature(operator).bind(source, **options).arguments
    ) == 1 + line.count("--")
