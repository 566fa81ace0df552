"""Edge cases: nulls, empty and very long texts, duplicate rows, column conflicts, empty tables."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfcast.llm import queries
from shelfcast.llm.frames import deduplicate_by_id, read_table
from shelfcast.llm.lines import drop_repeated_lines
from shelfcast.storage.scratch import create_small_dataframe
from tests.llm.corpora import generate_words
from tests.support import collect_sorted_rows

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
CONFLICTING_COLUMNS = (
    "id content key count row n first n_words n_lines removed dropped_lines licenses pii_spans "
    "toxicity score fold topic n_tokens cell probability sampled kept length piece query_id"
).split()

SHARED_TEXT = " ".join(generate_words("shared", 20))
LONG_TEXT = "MIT License\n" + " ".join(generate_words("long", 300_000))
ROWS = {
    "documents": [
        (0, SHARED_TEXT, "en", "a", 1),
        (0, SHARED_TEXT, "en", "a", 1),
        (1, None, None, None, None),
        (2, "", "en", None, 0),
        (3, " \n\t", None, "a", 3),
        (4, LONG_TEXT, "fr", "b", None),
        (5, "loses to the other row of its id", "en", "a", 1),
        (5, SHARED_TEXT, "en", "a", 1),
        (50, None, "en", "a", 1),
        (None, SHARED_TEXT, "en", "a", 1),
    ],
    "labels": [(0, 0), (0, 0), (1, 1), (2, None), (None, 1), (4, 0), (5, 0)],
    "embeddings": [
        (0, [1.0], 1),
        (0, [1.0], 1),
        (1, None, None),
        (2, [2.0], 1),
        (None, [1.0], 1),
    ],
}
IDS = [0, 1, 2, 3, 4, 5, 50]


def write_tables(spark, output_dir, rows_by_table):
    for name, schema in SCHEMAS.items():
        df = create_small_dataframe(
            spark, rows_by_table.get(name, []), schema
        ).coalesce(2)
        df = df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("odd"), ROWS)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("none"), {})


@pytest.mark.parametrize(
    ("query", "column", "expected"),
    [
        (queries.personal_data_spans, "spans", [""] * 7),
        (queries.toxicity_scores, "predicted", [0] * 7),
        (queries.license_labels, "first_word", [None, None, None, None, 0, None, None]),
        (queries.near_duplicate_classes, "class_id", [0, 1, 2, 3, 4, 0, 50]),
        (queries.balanced_mix, "n_tokens", [20, 0, 0, 0, 300_002, 20, 0]),
        (queries.substring_dedup, "n_removed", [0, 0, 0, 0, 0, 20, 0]),
        (queries.line_dedup, "n_lines", [1, 1, 1, 2, 2, 1, 1]),
    ],
)
def test_returns_one_row_per_document(
    spark, odd_tables, empty_tables, query, column, expected
):
    result_df = query(spark, odd_tables)
    empty_df = query(spark, empty_tables)
    assert collect_sorted_rows(result_df, "doc_id", column) == list(
        zip(IDS, expected, strict=True)
    )
    assert (empty_df.collect(), empty_df.dtypes) == ([], result_df.dtypes)


def test_search_breaks_ties_by_id(spark, odd_tables, empty_tables):
    result_df = queries.similar_documents(spark, odd_tables)
    # The long document ranks first because the query terms occur in it many times.
    assert collect_sorted_rows(result_df, "query_id", "rank", "doc_id") == [
        (0, 1, 4),
        (0, 2, 0),
        (0, 3, 5),
    ]
    assert queries.similar_documents(spark, empty_tables).collect() == []


def test_duplicate_embedding_rows_are_counted_once(spark, odd_tables, empty_tables):
    result_df = queries.embedding_duplicates(spark, odd_tables)
    assert collect_sorted_rows(result_df) == [
        (0, 1, 0, True),
        (1, 0, 1, True),
        (2, 1, 0, False),
    ]
    assert queries.embedding_duplicates(spark, empty_tables).collect() == []


def test_blank_texts_are_packed_as_single_eos_token(spark, odd_tables):
    result_df = queries.packed_pieces(spark, odd_tables)
    assert collect_sorted_rows(
        result_df.filter("length = 1 AND piece = 0"), "doc_id"
    ) == [(1,), (2,), (3,), (50,)]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_input(
    spark, odd_tables, empty_tables, name, stage
):
    result_df = stage(spark, read_table(spark, odd_tables, "documents"), odd_tables)
    if name == "best_fit_packing":
        result_df = result_df.filter("piece = 0")
    else:
        assert (
            result_df.dtypes
            == create_small_dataframe(spark, [], SCHEMAS["documents"]).dtypes
        )
    ids = [doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")]
    if name == "source_mixing":
        mix_df = queries.balanced_mix(spark, odd_tables)
        assert ids == [
            doc_id
            for (doc_id,) in collect_sorted_rows(mix_df.filter("sampled"), "doc_id")
        ]
    else:
        assert ids == [
            doc_id for doc_id in IDS if (name, doc_id) != ("ngram_jaccard_join", 5)
        ]
    assert (
        stage(
            spark, read_table(spark, empty_tables, "documents"), empty_tables
        ).collect()
        == []
    )


def test_extra_columns_pass_through_unless_overwritten_by_output(spark, odd_tables):
    cleaned_df = drop_repeated_lines(read_table(spark, odd_tables, "documents"))
    row = cleaned_df.filter("doc_id = 1").first()
    assert (row.text, row.n_lines, row.dropped_lines) == ("", 1, [])
    assert {
        row[name] for name in set(CONFLICTING_COLUMNS) - {"n_lines", "dropped_lines"}
    } == {"mine"}


def test_deduplicate_by_id_is_independent_of_row_order(spark):
    rows = [(1, "a"), (1, "c"), (1, "b"), (2, None), (None, "x")]
    for ordered_rows in (rows, rows[::-1]):
        deduplicated_df = deduplicate_by_id(
            create_small_dataframe(spark, ordered_rows, "doc_id int, text string")
        )
        assert collect_sorted_rows(deduplicated_df) == [(1, "c"), (2, None)]
