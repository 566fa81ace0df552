"""Check results against hand-calculated values for a dataset of twelve sales."""

import pytest

from shelfcast.columns import CELL_KEYS, LABEL, MONTH, PRICE, TOTAL
from shelfcast.jobs.features import build_features
from shelfcast.operators.features import lag_columns
from shelfcast.operators.pools import forecast_with_item_fallback
from shelfcast.operators.sales import monthly_totals
from shelfcast.operators.scaling import Scaler
from shelfcast.plans import backtests, features, neighbours, samples, series
from shelfcast.settings import Timeline
from shelfcast.sources.retail import RetailTables
from tests.support import collect_sorted_rows


def test_totals_are_clipped_after_summing(spark, hand_dir):
    totals = monthly_totals(RetailTables(spark, hand_dir).sales).filter("shop_id = 1")
    assert collect_sorted_rows(totals, *CELL_KEYS, TOTAL, LABEL) == [
        (1, 10, 22, 4, 4),
        (1, 10, 31, 25, 20),
        (1, 10, 33, 6, 6),
        (1, 11, 32, -1, 0),
        (1, 11, 33, 7, 7),
    ]


def test_missing_month_does_not_shift_lags(spark, hand_dir):
    pair_df = features.feature_table(spark, hand_dir).filter(
        "shop_id = 1 AND item_id = 10"
    )
    assert collect_sorted_rows(pair_df, MONTH, *lag_columns())[-2:] == [
        (33, 0, 20, 0, 0, 0),
        (34, 6, 0, 20, 0, 4),
    ]


def test_item_sold_only_in_excluded_shop_is_zero_filled(spark, hand_dir):
    month_df = features.feature_table(spark, hand_dir).filter("date_block_num = 22")
    assert collect_sorted_rows(month_df, *CELL_KEYS, LABEL) == [
        (1, 10, 22, 4),
        (1, 12, 22, 0),
    ]


def test_custom_timeline_shifts_target_month_without_leakage(spark, hand_dir):
    timeline = Timeline(target_month=33, first_training_month=32, lags=(2, 11))
    features_df = features.feature_table(spark, hand_dir, timeline).filter(
        "shop_id = 1"
    )
    assert collect_sorted_rows(
        features_df, *CELL_KEYS, LABEL, *lag_columns(timeline)
    ) == [
        (1, 10, 33, 0, 20, 4),
        (1, 11, 32, 0, 0, 0),
        (1, 11, 33, 0, 0, 0),
    ]


def test_feature_job_reports_input_data_quality(spark, hand_dir):
    ranges = {"first_month": 22, "last_month": 33, "min_label": 0, "max_label": 20}
    missing_category = {
        "table_name": "scoring",
        "column_name": "item_category_id",
        "n_missing": 1,
    }
    assert build_features(RetailTables(spark, hand_dir)).report == {
        "columns_with_missing_values": [
            {**missing_category, "n_rows": 6, "has_missing": True}
        ],
        "panel_of_all_shops": [{"n_rows": 16, **ranges}],
        "panel_of_forecast_shops": [{"n_rows": 13, **ranges}],
    }


def test_scoring_rows_use_adjacent_month_prices(spark, hand_dir):
    scoring_df = samples.priced_sample_table(spark, hand_dir).filter("id >= 0")
    assert collect_sorted_rows(scoring_df, "id", PRICE, "has_price") == [
        (0, 120, 1),
        (1, 64, 1),
        (2, 50, 1),
        (3, 70, 1),
        (5, 0, 0),
    ]


def test_series_exclude_returns_and_are_not_clipped(spark, hand_dir):
    shop_df = series.shop_monthly_series(spark, hand_dir).filter("shop_id = 1")
    assert collect_sorted_rows(shop_df, MONTH, "units") == [
        (22, 4),
        (31, 25),
        (32, 2),
        (33, 13),
    ]


def test_neighbour_forecast_includes_observed_zeros(spark, hand_dir):
    forecast = neighbours.neighbour_submission(spark, hand_dir)
    assert collect_sorted_rows(forecast, "id", LABEL, "support_flag") == [
        (0, 6, 2),
        (1, 3.5, 3),
        (2, 0.5, 1),
        (3, 0, 2),
        (4, 0.5, 1),
        (5, 0.5, 1),
    ]


def test_item_pooled_mean_and_median(spark, hand_dir):
    pool_filter = "item_id = 11 AND date_block_num = 34"
    assert (
        neighbours.item_neighbour_mean(spark, hand_dir)
        .filter(pool_filter)
        .first()
        .pooled_mean
        == 4
    )
    assert (
        neighbours.item_neighbour_median(spark, hand_dir)
        .filter(pool_filter)
        .first()
        .pooled_median
        == 5
    )


@pytest.mark.parametrize("median, item_11", [(False, 4), (True, 5)])
def test_pair_without_sales_falls_back_to_item_pool(spark, hand_dir, median, item_11):
    tables = RetailTables(spark, hand_dir)
    forecast = forecast_with_item_fallback(
        monthly_totals(tables.sales), tables.pairs, 34, median
    )
    assert collect_sorted_rows(forecast, "id", LABEL, "source", "n_used")[2:] == [
        (2, item_11, "item", 3),
        (3, 0, "pair", 1),
        (4, 0.5, "default", 0),
        (5, 6, "item", 1),
    ]


def test_neighbour_backtest_rmse(spark, hand_dir):
    folds = backtests.neighbour_backtest(spark, hand_dir).orderBy(MONTH).collect()
    assert [fold.rmse for fold in folds] == pytest.approx(
        [9.905806, 5.884301, 9.041571]
    )
    assert (folds[0].rmse_mean, folds[0].rmse_std) == pytest.approx(
        (8.277226, 1.728447)
    )


def test_scaler_uses_population_stddev_and_zeroes_constant_columns(spark):
    values = [(n, 2**62 + 12345, 0.1 + n * 1e-13) for n in (1, 2, 3)]
    df = spark.createDataFrame(values, "varied int, constant bigint, noise double")
    scaled_df = Scaler.fit(df, df.columns, min_deviation=1e-9).transform(df)
    assert collect_sorted_rows(scaled_df) == [
        pytest.approx((z, 0, 0)) for z in (-1.224745, 0, 1.224745)
    ]
