"""Tests for reading and writing CSV. All edge-case strings and malformed files are synthetic."""

import csv
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from shelfcast.jobs.neighbours import run_neighbour_forecast, split_by_shop
from shelfcast.plans import features, files, samples
from shelfcast.sources.retail import PAIRS_SCHEMA, RetailTables
from shelfcast.sources.shop_files import read_shop_files
from shelfcast.storage.formats import CSV, read_csv
from tests import datasets
from tests.support import assert_same_rows, read_csv_folder, collect_sorted_rows


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory):
    """Write the edge-case tables as CSV files with CRLF line endings and reversed column order."""
    data_dir = tmp_path_factory.mktemp("csv")
    for name, rows in datasets.make_edge_case_tables().items():
        header = [CSV.stored_name(column) for column in datasets.SCHEMAS[name]]
        with open(data_dir / f"{name}.csv", "w", encoding="utf-8", newline="") as file:
            csv.writer(file).writerows(row[::-1] for row in [header, *rows])
    return str(data_dir)


@pytest.mark.parametrize(
    "query", [features.feature_table, samples.sample_table, files.split_sales_by_shop]
)
def test_csv_and_parquet_inputs_give_same_results(spark, csv_dir, awkward_dir, query):
    assert_same_rows(query(spark, csv_dir), query(spark, awkward_dir))


def test_error_names_missing_column_or_table(spark, tmp_path):
    (tmp_path / "pairs.csv").write_text("ID,shop_id\n1,2\n")
    with pytest.raises(ValueError, match="item_id"):
        read_csv(spark, str(tmp_path / "pairs.csv"), PAIRS_SCHEMA)
    with pytest.raises(FileNotFoundError, match="daily_sales"):
        features.zero_filled_panel(spark, str(tmp_path))


def test_read_fails_on_inconsistent_column_order_across_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("ID,shop_id,item_id\n1,2,3\n")
    (tmp_path / "b.csv").write_text("ID,item_id,shop_id\n4,6,5\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), PAIRS_SCHEMA).collect()


TEXTS = st.text(st.sampled_from('",\\\n\r\t #a\x00\x85 ﻿'), max_size=6) | st.text()


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(names=st.lists(TEXTS, min_size=100, max_size=200))
def test_csv_round_trip_preserves_item_names(spark, tmp_path_factory, names):
    items = [(n, name, None if n % 3 else n) for n, name in enumerate(names)]
    data_dir = datasets.write_tables(
        tmp_path_factory.mktemp("names"), {"item_catalog": items}
    )
    expected = [(item, name or None, category) for item, name, category in items]
    assert (
        collect_sorted_rows(files.catalog_csv_round_trip(spark, data_dir)) == expected
    )


def test_shop_files_are_partitioned_by_shop_and_overwritten_on_rerun(
    spark, hand_dir, tmp_path
):
    tables = RetailTables(spark, hand_dir)
    split_by_shop(tables, str(tmp_path))
    store = split_by_shop(tables, str(tmp_path))
    partitions = {
        Path(folder).name: read_csv_folder(folder) for folder in store.folders()
    }
    assert {name: len(rows) for name, rows in partitions.items()} == {
        "shop_id=1": 5,
        "shop_id=2": 2,
        "shop_id=3": 2,
    }
    assert list(partitions["shop_id=1"].columns) == ["item", "month", "cnt"]
    assert spark.read.csv(store.root, header=True).count() == 9


def test_pair_lookup_reads_only_matching_shop_partition(spark, hand_dir, tmp_path):
    store = split_by_shop(RetailTables(spark, hand_dir), str(tmp_path))
    series_df = files.look_up_pair(store, shop=1, item=10)
    assert all("/shop_id=1/" in path for path in series_df.inputFiles())
    last_months = collect_sorted_rows(
        series_df, "date_block_num", "cnt", "neighbour_mean"
    )[-3:]
    assert last_months == [(32, None, 15.5), (33, 6, None), (34, None, 6)]


def test_flat_shop_files_resolve_columns_from_each_header(spark, hand_dir, tmp_path):
    shops_dir = tmp_path / "shops"
    shops_dir.mkdir()
    (shops_dir / "1.csv").write_text("item,month,cnt\n10,33,25.0\n10,32,4\n")
    (shops_dir / "2.csv").write_text('"cnt","item","month"\r\n-1.0,11,33\r\n')
    (shops_dir / "-5000000000.csv").write_text("month,cnt,item\n")
    totals_df = read_shop_files(spark, str(shops_dir))
    assert collect_sorted_rows(totals_df) == [
        (1, 10, 32, 4, 4),
        (1, 10, 33, 25, 20),
        (2, 11, 33, -1, 0),
    ]

    tables = RetailTables(spark, hand_dir)
    output_dir = str(tmp_path / "output")
    report = run_neighbour_forecast(
        tables, output_dir, suffix="_v2", totals=totals_df
    ).report
    assert "/submission_v2/" in report["submission"]
    assert list(read_csv_folder(report["submission"]).item_cnt_month) == [
        12,
        0.5,
        0,
        0.5,
        0.5,
        0.5,
    ]
    assert report["support"] == [
        pytest.approx({"share_none": 4 / 6, "share_one": 1 / 6, "share_many": 1 / 6})
    ]


@pytest.mark.parametrize("text", ["10,33,25.0\n", "item,mon,cnt\n10,33,25.0\n"])
def test_shop_file_with_missing_or_invalid_header_fails(spark, tmp_path, text):
    (tmp_path / "1.csv").write_text(text)
    with pytest.raises(PySparkException, match="1.csv lacks the header"):
        read_shop_files(spark, str(tmp_path)).collect()
