"""Tests that incrementally updated totals and features match a full rebuild from all sales."""

from datetime import datetime

import pytest

from shelfcast.columns import CELL_KEYS, LABEL, TOTAL
from shelfcast.functions.dates import received_before
from shelfcast.jobs.deliveries import merge_sales, refresh_features, totals_store
from shelfcast.jobs.features import feature_store
from shelfcast.plans.features import FEATURE_TABLE_SQL, feature_table
from shelfcast.plans.streams import STREAM_MONTHLY_TOTALS_SQL
from shelfcast.settings import Timeline
from shelfcast.sources.retail import TILL_SCHEMA, RetailTables
from shelfcast.storage.table import IdempotencyKey
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    stop_before_commit,
)


@pytest.fixture
def store(spark, tmp_path):
    return totals_store(spark, str(tmp_path))


def make_single_sale(spark, month: int, units: float):
    return spark.createDataFrame([("", month, 1, 10, 5.0, units)], TILL_SCHEMA)


def test_late_return_is_subtracted_from_unclipped_total(spark, hand_dir, store):
    merge_sales(store, RetailTables(spark, hand_dir).sales, IdempotencyKey("history"))
    other_month_files = set(store.read([22, 32, 33]).inputFiles())
    merge_sales(store, make_single_sale(spark, 31, -7.0), IdempotencyKey("return"))
    assert collect_sorted_rows(store.read([31]), *CELL_KEYS, "n_rows", TOTAL, LABEL)[
        0
    ] == (1, 10, 31, 3, 18, 18)
    assert set(store.read([22, 32, 33]).inputFiles()) == other_month_files


def test_delivery_is_merged_exactly_once_despite_failures_and_retries(
    spark, awkward_dir, store
):
    sales_df = RetailTables(spark, awkward_dir).sales
    is_early = received_before(datetime(2015, 3, 9))
    assert merge_sales(store, sales_df.filter(is_early), IdempotencyKey("early"))
    with stop_before_commit("monthly_totals"):
        merge_sales(store, sales_df.filter(~is_early), IdempotencyKey("late"))
    assert merge_sales(store, sales_df.filter(~is_early), IdempotencyKey("late"))
    assert not merge_sales(store, sales_df.filter(is_early), IdempotencyKey("early"))
    assert_matches_sql(store.read(), STREAM_MONTHLY_TOTALS_SQL, awkward_dir)


def test_refreshed_features_match_full_rebuild(spark, awkward_dir, tmp_path, store):
    tables = RetailTables(spark, awkward_dir)
    output_dir = str(tmp_path)
    before_first_cutoff = received_before(datetime(2014, 6, 1))
    before_second_cutoff = received_before(datetime(2015, 10, 1))
    merge_sales(
        store, tables.sales.filter(before_first_cutoff), IdempotencyKey("first")
    )
    refresh_features(tables, output_dir)
    merge_sales(
        store,
        tables.sales.filter(~before_first_cutoff & before_second_cutoff),
        IdempotencyKey("second"),
    )
    with stop_before_commit("features"):
        refresh_features(tables, output_dir)
    merge_sales(
        store, tables.sales.filter(~before_second_cutoff), IdempotencyKey("third")
    )
    refresh_features(tables, output_dir)

    features = feature_store(spark, output_dir)
    assert_matches_sql(features.read(), FEATURE_TABLE_SQL, awkward_dir)
    assert refresh_features(tables, output_dir).rows.isEmpty()
    assert features.version() == 2


def test_late_sale_rebuilds_only_dependent_months(spark, hand_dir, tmp_path, store):
    tables = RetailTables(spark, hand_dir)
    output_dir = str(tmp_path)
    merge_sales(store, tables.sales, IdempotencyKey("history"))
    refresh_features(tables, output_dir)
    merge_sales(store, make_single_sale(spark, 22, 1.0), IdempotencyKey("late"))
    changes_df, report = refresh_features(tables, output_dir)
    assert report["rebuilt_months"] == [22, 23, 24, 25, 26, 34]
    assert collect_sorted_rows(changes_df, *CELL_KEYS, "change") == [
        (1, 10, 22, "update"),
        (1, 10, 34, "update"),
    ]


def test_new_target_month_overwrites_entire_feature_table(
    spark, hand_dir, tmp_path, store
):
    tables = RetailTables(spark, hand_dir)
    output_dir = str(tmp_path)
    earlier_timeline = Timeline(33)
    merge_sales(store, tables.sales, IdempotencyKey("history"))
    refresh_features(tables, output_dir)
    refresh_features(tables, output_dir, earlier_timeline)
    assert_same_rows(
        feature_store(spark, output_dir).read(),
        feature_table(spark, hand_dir, earlier_timeline),
    )
