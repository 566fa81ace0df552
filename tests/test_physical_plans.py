"""Check the physical plan properties that let queries scale to large inputs."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from shelfcast.plans import (
    backtests,
    features,
    funnels,
    neighbours,
    prices,
    sales_reports,
    series,
)
from tests.support import get_test_data_dir


@pytest.fixture
def plan_of(spark, capsys, nothing_is_small):
    def explain(query) -> str:
        query(spark, get_test_data_dir("sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_operator_names(plan: str) -> list[str]:
    """Return the plan's operator names, from the root down to the scans."""
    return re.findall(r"(\w+)[\w ]* \(\d+\)$", plan.split("\n\n")[0], re.MULTILINE)


@pytest.mark.parametrize(
    "query",
    [features.feature_table, features.zero_filled_panel, prices.panel_price_fill],
)
def test_zero_fill_runs_after_last_shuffle(plan_of, query):
    operators = get_operator_names(plan_of(query))
    assert set(operators[: operators.index("Generate")]) <= {
        "AdaptiveSparkPlan",
        "Project",
    }


@pytest.mark.parametrize(
    "query",
    [
        features.feature_table,
        neighbours.centred_neighbour_mean,
        neighbours.recursive_neighbour_forecast,
        series.series_growth,
    ],
)
def test_series_queries_avoid_windows_cross_joins_and_python_udfs(plan_of, query):
    assert not re.search("Window|Cartesian|NestedLoop|Python", plan_of(query))


@pytest.mark.parametrize(
    "query", [sales_reports.top_items_by_category, backtests.worst_forecast_items]
)
def test_rank_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query))


def test_backtest_pushes_down_month_filter_and_prunes_columns(plan_of):
    plan = plan_of(backtests.worst_forecast_items)
    assert (
        "GreaterThanOrEqual(date_block_num,29), LessThanOrEqual(date_block_num,35)"
        in plan
    )
    assert "item_price" not in plan
    assert "sale_date" not in plan


@pytest.mark.parametrize(
    "query",
    [
        features.scaled_feature_table,
        features.zero_filled_panel,
        features.multi_column_lags,
        funnels.feature_row_funnel,
        funnels.scoring_pair_coverage,
        prices.panel_price_fill,
    ],
)
def test_raw_sales_are_scanned_once(plan_of, monkeypatch, query):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    assert plan_of(query).count("daily_sales.parquet") == 1
