"""Tests for the corpus queries and pipeline against the shared test datasets."""

import hashlib
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfcast.llm import queries
from shelfcast.llm.frames import read_table
from shelfcast.llm.license_templates import FAMILY_NAMES
from shelfcast.llm.pii.candidates import KINDS
from tests.llm.corpora import by_id
from tests.llm.test_pii import find_reference_spans
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    get_test_data_dir,
    get_reference_sql,
)


@pytest.fixture(scope="module")
def folder():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return dict(
        collect_sorted_rows(read_table(spark, folder, "documents"), "doc_id", "text")
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_classes,
        queries.similar_documents,
        queries.embedding_duplicates,
        queries.substring_dedup,
        queries.line_dedup,
    ],
)
def test_query_matches_reference_sql(spark, folder, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        assert_same_rows(
            query(spark, folder),
            connection.sql(get_reference_sql(query)).to_arrow_table(),
        )


def test_pii_report_matches_reference_regexes(spark, folder, texts):
    rows_by_id = by_id(queries.personal_data_spans(spark, folder))
    for doc_id, text in texts.items():
        spans, row = find_reference_spans(text), rows_by_id[doc_id]
        serialized_spans = [
            f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans
        ]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in range(4)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert bool(row.spans) == bool(spans)


def test_license_report_matches_brute_force_search(spark, folder, texts):
    rows_by_id = by_id(queries.license_labels(spark, folder))
    phrases = {name.label: name.text.lower().encode().split() for name in FAMILY_NAMES}
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())
        matches = {
            offset: label
            for label, phrase in phrases.items()
            for offset in range(len(words))
            if words[offset : offset + len(phrase)] == phrase
        }
        offset_bounds = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        assert rows_by_id[doc_id][1:6] == (
            len(words),
            len(matches),
            *offset_bounds,
            labels,
        )
        assert set(matches.values()) <= set(rows_by_id[doc_id].labels.split(","))


def test_toxicity_is_accurate_on_held_out_documents(spark):
    data_dir = get_test_data_dir("sf0.1")
    labels_df = read_table(spark, data_dir, "labels")
    scored_df = queries.toxicity_scores(spark, data_dir).join(labels_df, "doc_id")
    # Some low-quality documents are labelled toxic even though they no longer contain any insults.
    eval_df = scored_df.filter("held_out AND (quality = 1 OR toxic = 0)")
    confusion_matrix = Counter(collect_sorted_rows(eval_df, "toxic", "predicted"))
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.97
    )
    assert (
        confusion_matrix[0, 1] / (confusion_matrix[0, 1] + confusion_matrix[0, 0])
        < 0.01
    )


def test_held_out_labels_do_not_leak_into_scores(spark, folder, tmp_path):
    flipped_label = F.when(queries._is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df = read_table(spark, folder, "labels").withColumn("toxic", flipped_label)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    score_dfs = (
        queries.toxicity_scores(spark, data_dir) for data_dir in (str(tmp_path), folder)
    )
    assert_same_rows(*score_dfs)


def test_each_pipeline_stage_applies_its_transformation(spark, folder, texts):
    *stage_dfs, pieces_df = corpus_pipeline.run_stages(spark, folder).values()
    non_toxic, line_deduped, doc_deduped, sampled = map(by_id, stage_dfs)

    labels = collect_sorted_rows(read_table(spark, folder, "labels"), "doc_id", "toxic")
    outcomes = Counter((toxic, doc_id in non_toxic) for doc_id, toxic in labels)
    assert outcomes[1, True] <= 0.1 * outcomes[1, False]
    assert outcomes[0, False] <= 0.01 * outcomes[0, True]
    assert all(row.text == texts[doc_id] for doc_id, row in non_toxic.items())

    def count_docs_per_line(docs):
        lowercase_texts = (row.text.encode().lower() for row in docs.values())
        line_sets = (
            {line.strip() for line in text.split(b"\n")} for text in lowercase_texts
        )
        return Counter(line for doc_lines in line_sets for line in doc_lines if line)

    counts_before = count_docs_per_line(non_toxic)
    assert (
        count_docs_per_line(line_deduped)
        == {line: n if n < 10 else 1 for line, n in counts_before.items()}
        != counts_before
    )
    assert all(row.n_chars == len(row.text) for row in line_deduped.values())

    assert doc_deduped.items() < line_deduped.items()
    assert (
        len({row.text for row in doc_deduped.values()})
        == len(doc_deduped)
        > 0.85 * len(line_deduped)
    )
    assert sampled.items() < doc_deduped.items()
    assert collect_sorted_rows(pieces_df.filter("piece = 0"), "doc_id") == [
        (doc_id,) for doc_id in sorted(sampled)
    ]
