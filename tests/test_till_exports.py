"""Tests for till export ingestion. The malformed lines are synthetic; see `tests.datasets`."""

import pytest
from pyspark.errors import PySparkException

from shelfcast.jobs.exports import ExportLanding, merge_backlog
from shelfcast.plans import exports
from shelfcast.sources.retail import EXPORT_LINES_SCHEMA, RetailTables
from shelfcast.sources.till_exports import number_lines, parse_lines, with_file_metadata
from shelfcast.storage.scratch import create_small_dataframe
from tests.datasets import EXPORT_FILES, HEADER, to_csv_line_rows
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    spark_settings,
    stop_before_commit,
)


def test_parse_lines_classifies_each_line_type(spark):
    expected = {
        HEADER: ("header", None),
        "03.08.2015,31,20,17,-1,-2": ("loaded", None),
        '"a,b",,"", +7 ,1e2,.5': ("loaded", None),
        "  ": ("blank", None),
        f" {HEADER}": ("rejected", "repeated_header"),
        "03.08.2015,31,20": ("rejected", "bad_fields"),
        '"03.08.2015","31","20","17","5","1': ("rejected", "bad_fields"),
        "03.08.2015,1O,20,17,5,1": ("rejected", "bad_date_block_num"),
        "03.08.2015,31,20,17.5,5,1": ("rejected", "bad_item_id"),
        '03.08.2015,31,20,17,"5,00",1': ("rejected", "bad_item_price"),
        "03.08.2015,31,20,17,5,NaN": ("rejected", "bad_item_cnt_day"),
    }
    lines = [
        ("till.csv", line_no, text) for line_no, text in enumerate(expected, start=1)
    ]
    parsed_df = parse_lines(
        spark.createDataFrame(lines, ["file_name", "line_no", "line_text"])
    )
    assert {
        row.line_text: (row.outcome, row.reason) for row in parsed_df.collect()
    } == expected
    assert tuple(parsed_df.filter("line_no = 3").first())[-6:] == (
        "a,b",
        None,
        None,
        7,
        100.0,
        0.5,
    )


def test_reload_does_not_duplicate_sales_or_quarantined_lines(
    spark, awkward_dir, tmp_path
):
    lines = RetailTables(spark, awkward_dir).export_lines
    landing = ExportLanding(spark, str(tmp_path))
    landing.load(lines.filter("file_name < 'q'"))
    landing.load(lines)
    landing.load(lines)
    assert_matches_sql(landing.sales(), exports.SALES_CSV_INGEST_SQL, awkward_dir)

    quarantined_rows = landing.quarantine().collect()
    n_data_lines = sum(
        bool(text.strip(" "))
        for file_lines in EXPORT_FILES.values()
        for text in file_lines[1:]
    )
    assert len(quarantined_rows) == n_data_lines - landing.sales().count()
    for file_name, line_no, line_text, reason in quarantined_rows:
        assert line_text == EXPORT_FILES[file_name][line_no - 1]
        assert reason


def test_backlog_merge_is_idempotent_across_failure_and_retries(
    spark, awkward_dir, tmp_path
):
    tables = RetailTables(spark, awkward_dir)
    output = str(tmp_path)
    lines = tables.export_lines
    merge_backlog(tables.sales, lines.filter("file_name = 'quoted.csv'"), output)
    with stop_before_commit("monthly_sales"):
        merge_backlog(tables.sales, lines.filter("file_name = 'plain.csv'"), output)
    merge_backlog(tables.sales, lines, output)
    merged_df = merge_backlog(tables.sales, lines, output).read().drop("price_sum")
    assert_matches_sql(merged_df, exports.CSV_BACKLOG_MERGE_SQL, awkward_dir)


def test_corrected_file_replaces_previous_load_after_interruption(
    spark, empty_dir, tmp_path
):
    def make_export_lines(**files):
        return create_small_dataframe(
            spark, to_csv_line_rows(files), EXPORT_LINES_SCHEMA
        )

    sales = RetailTables(spark, empty_dir).sales
    output = str(tmp_path)
    landing = ExportLanding(spark, output)
    unchanged_lines = [HEADER, "x,31,1,10,4,1", "cut"]
    bad_header_lines = [HEADER.replace("item_cnt_day", "qty"), "x,31,1,10,8,2"]
    merge_backlog(
        sales,
        make_export_lines(
            a=unchanged_lines, b=bad_header_lines, c=[HEADER, "x,30,1,10,5,9"]
        ),
        output,
    )

    corrected_df = make_export_lines(
        a=unchanged_lines,
        b=[HEADER, bad_header_lines[1]],
        c=[HEADER, "x,32,1,10,5,9"],
        d=[HEADER],
    )
    with stop_before_commit("till_exports"):
        landing.load(corrected_df)
    assert collect_sorted_rows(landing.by_file()) == [
        ("a", 1, 1, 1),
        ("b", 0, 1, 0),
        ("c", 1, 0, 9),
    ]
    actions = dict(collect_sorted_rows(landing.load(corrected_df)))
    assert actions == {"a": "unchanged", "b": "replaced", "c": "replaced", "d": "new"}
    assert collect_sorted_rows(landing.by_file())[:3] == [
        ("a", 1, 1, 1),
        ("b", 1, 0, 2),
        ("c", 1, 0, 9),
    ]

    merged_df = merge_backlog(sales, corrected_df, output).read()
    assert landing.table.version() == 2
    assert collect_sorted_rows(merged_df, "date_block_num", "n_rows", "item_price") == [
        (31, 2, 6),
        (32, 1, 5),
    ]


def test_strict_statistics_raise_on_non_numeric_text(spark, awkward_dir):
    with pytest.raises(PySparkException, match="is not a number"):
        exports.numeric_string_stats(spark, awkward_dir, strict=True).collect()


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines_by_file = {
        "a.csv": ["" if n % 7 == 0 else f"line {n}" for n in range(500)],
        "b.csv": ["only"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        text_df = with_file_metadata(spark.read.text(str(tmp_path)))
        assert text_df.rdd.getNumPartitions() > 10
        assert collect_sorted_rows(number_lines(text_df)) == [
            (name, n, line)
            for name, lines in lines_by_file.items()
            for n, line in enumerate(lines, 1)
        ]
