"""Backtests and error analysis for baseline forecasts that require no training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import CATEGORY, ITEM, LABEL, MONTH, PREDICTION, SHOP
from shelfcast.functions.aggregates import explode_rows, rmse, squared_error
from shelfcast.functions.history import neighbour_offsets, value_at
from shelfcast.functions.values import mean_non_null, fill_null
from shelfcast.jobs.features import compute_monthly_labels
from shelfcast.jobs.neighbours import backtest, split_by_shop
from shelfcast.models.baselines import BASELINES, baseline_rows
from shelfcast.models.walk_forward import ACTUAL, errors_by_month
from shelfcast.operators.dimensions import with_category
from shelfcast.operators.neighbours import (
    backtest_predictions,
    fold_rmse_stats,
    get_holdout_rows,
)
from shelfcast.operators.panel import Panel
from shelfcast.operators.ranking import top_per_group
from shelfcast.operators.sales import monthly_totals
from shelfcast.plans.shared_sql import PANEL_CTE, TOTALS_CTE
from shelfcast.settings import DEFAULT_FORECAST, TIMELINE, Timeline
from shelfcast.sources.retail import RetailTables
from shelfcast.sources.shop_files import read_shop_store
from shelfcast.storage.scratch import create_scratch_folder

_BACKTEST_CTE = f"""{TOTALS_CTE},
backtest AS (
    SELECT t.shop_id, t.item_id, t.date_block_num, t.item_cnt_month AS actual,
        coalesce(avg(n.item_cnt_month), 0.5) AS predicted, count(n.item_cnt_month) AS n
    FROM totals AS t LEFT JOIN totals AS n ON n.shop_id = t.shop_id AND n.item_id = t.item_id
        AND abs(n.date_block_num - t.date_block_num) IN (1, 2)
    WHERE t.date_block_num BETWEEN 31 AND 33 GROUP BY ALL)"""


def neighbour_backtest(
    spark: SparkSession, data_dir: str, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Compute the neighbour forecast's RMSE for each backtest month from per-shop files.

    The backtest scores only observed cells and uses future months, so its errors are not comparable
    with walk-forward errors. Use `baseline_leaderboard` for comparable metrics.
    """
    store = split_by_shop(RetailTables(spark, data_dir), create_scratch_folder(spark))
    return backtest(read_shop_store(store), timeline)


NEIGHBOUR_BACKTEST_SQL = f"""
WITH {_BACKTEST_CTE},
folds AS (
    SELECT date_block_num, count(*) AS n_rows, sqrt(avg((predicted - actual) ** 2)) AS rmse,
        avg((n = 0)::INT) AS share_none, avg((n = 1)::INT) AS share_one,
        avg((n > 1)::INT) AS share_many
    FROM backtest GROUP BY ALL)
SELECT *, avg(rmse) OVER () AS rmse_mean, stddev_pop(rmse) OVER () AS rmse_std FROM folds"""


def backtest_error_by_segment(
    spark: SparkSession, data_dir: str, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Return the backtest RMSE and the actual and predicted units by shop and category."""
    tables = RetailTables(spark, data_dir)
    predictions = backtest_predictions(
        monthly_totals(tables.sales), timeline.backtest_months
    )
    return (
        with_category(predictions, tables.items)
        .groupBy(SHOP, CATEGORY)
        .agg(
            F.count("*").alias("n_rows"),
            rmse(PREDICTION, LABEL).alias("rmse"),
            F.sum(LABEL).alias("actual_units"),
            F.sum(PREDICTION).alias("predicted_units"),
        )
    )


BACKTEST_ERROR_BY_SEGMENT_SQL = f"""
WITH {_BACKTEST_CTE}
SELECT shop_id, coalesce(item_category_id, 0) AS item_category_id, count(*) AS n_rows,
    sqrt(avg((predicted - actual) ** 2)) AS rmse, sum(actual) AS actual_units,
    sum(predicted) AS predicted_units
FROM backtest LEFT JOIN item_catalog USING (item_id) GROUP BY ALL"""


def worst_forecast_items(
    spark: SparkSession, data_dir: str, timeline: Timeline = TIMELINE, k: int = 20
) -> DataFrame:
    """Return the top `k` items by total squared error for each backtest month.

    Errors are rounded to six decimals for ranking so that summation order cannot break ties.
    """
    totals = monthly_totals(RetailTables(spark, data_dir).sales)
    item_errors = (
        backtest_predictions(totals, timeline.backtest_months)
        .groupBy(MONTH, ITEM)
        .agg(
            F.count("*").alias("n_shops"),
            F.sum(squared_error(PREDICTION, LABEL)).alias("squared_error"),
        )
    )
    worst_items = top_per_group(
        item_errors, [MONTH], [F.round("squared_error", 6).desc(), F.asc(ITEM)], k
    )
    return worst_items.select(MONTH, "place", ITEM, "n_shops", "squared_error")


WORST_FORECAST_ITEMS_SQL = f"""
WITH {_BACKTEST_CTE},
errors AS (
    SELECT date_block_num, item_id, count(*) AS n_shops,
        sum((predicted - actual) ** 2) AS squared_error
    FROM backtest GROUP BY ALL)
SELECT date_block_num,
    (row_number() OVER (
        PARTITION BY date_block_num ORDER BY round(squared_error, 6) DESC, item_id))::INT AS place,
    item_id, n_shops, squared_error
FROM errors QUALIFY place <= 20"""


def neighbour_reach_sweep(
    spark: SparkSession,
    data_dir: str,
    timeline: Timeline = TIMELINE,
    max_reach: int = 6,
) -> DataFrame:
    """Compute the backtest RMSE per window radius (`delta`), with and without future months."""
    totals = monthly_totals(RetailTables(spark, data_dir).sales)
    offset_columns = {
        offset: f"neighbour_{offset + max_reach}"
        for offset in neighbour_offsets(max_reach)
    }
    holdout_df = get_holdout_rows(
        totals, timeline.backtest_months, max_reach
    ).withColumns({name: value_at(offset) for offset, name in offset_columns.items()})

    def build_candidate(direction: str, radius: int) -> dict:
        offsets = neighbour_offsets(radius, past_only=direction == "past")
        mean = mean_non_null([F.col(offset_columns[offset]) for offset in offsets])
        return {"direction": direction, "delta": radius, "mean": mean}

    radii = range(1, max_reach + 1)
    candidates = explode_rows(
        build_candidate(direction, radius)
        for direction in ("both", "past")
        for radius in radii
    )
    fold_metrics = (
        holdout_df.select(MONTH, LABEL, candidates)
        .groupBy("direction", "delta", MONTH)
        .agg(
            rmse(fill_null("mean", DEFAULT_FORECAST), LABEL).alias("rmse"),
            F.count_if(F.isnull("mean")).alias("n_default"),
            F.count("*").alias("n_rows"),
        )
    )
    default_share = (F.sum("n_default") / F.sum("n_rows")).alias("default_share")
    return fold_metrics.groupBy("direction", "delta").agg(
        *fold_rmse_stats(), default_share
    )


NEIGHBOUR_REACH_SWEEP_SQL = f"""
WITH {TOTALS_CTE},
held_out AS (
    SELECT *, unnest(range(1, 7))::INT AS delta
    FROM (SELECT *, unnest(['both', 'past']) AS direction FROM totals)
    WHERE date_block_num BETWEEN 31 AND 33),
predicted AS (
    SELECT direction, delta, t.shop_id, t.item_id, t.date_block_num, t.item_cnt_month AS actual,
        avg(n.item_cnt_month) AS mean
    FROM held_out AS t LEFT JOIN totals AS n ON n.shop_id = t.shop_id AND n.item_id = t.item_id
        AND abs(n.date_block_num - t.date_block_num) BETWEEN 1 AND delta
        AND (direction = 'both' OR n.date_block_num < t.date_block_num)
    GROUP BY ALL),
folds AS (
    SELECT direction, delta, date_block_num, sqrt(avg((coalesce(mean, 0.5) - actual) ** 2)) AS rmse,
        count(*) AS n_rows, count(mean) AS n_supported
    FROM predicted GROUP BY ALL)
SELECT direction, delta, avg(rmse) AS rmse_mean, stddev_pop(rmse) AS rmse_std,
    1 - sum(n_supported) / sum(n_rows) AS default_share
FROM folds GROUP BY ALL"""


def constant_baseline(
    spark: SparkSession, data_dir: str, constant: float = DEFAULT_FORECAST
) -> DataFrame:
    """Compute a constant forecast's monthly RMSE and bias on observed cells and the full panel."""
    monthly_stats = Panel(
        compute_monthly_labels(RetailTables(spark, data_dir))
    ).by_month(squared_error=squared_error(F.lit(constant), LABEL))

    def build_metrics(population: str, n_zero_rows: Column) -> dict:
        n_rows = F.col("observed_rows") + n_zero_rows
        return {
            "population": population,
            MONTH: F.col(MONTH),
            "n_rows": n_rows,
            "rmse": F.sqrt(
                (F.col("squared_error") + n_zero_rows * constant**2) / n_rows
            ),
            "bias": constant - F.col("label_sum") / n_rows,
        }

    metrics = [
        build_metrics("observed", F.lit(0)),
        build_metrics("panel", F.col("filled_rows")),
    ]
    return monthly_stats.select(explode_rows(metrics))


CONSTANT_BASELINE_SQL = f"""
WITH {PANEL_CTE}
SELECT population, date_block_num, count(*) AS n_rows,
    sqrt(avg((0.5 - item_cnt_month) ** 2)) AS rmse, avg(0.5 - item_cnt_month) AS bias
FROM (SELECT *, unnest(['observed', 'panel']) AS population FROM panel)
WHERE observed OR population = 'panel' GROUP BY ALL"""


def baseline_leaderboard(
    spark: SparkSession, data_dir: str, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Evaluate baseline forecasts on the walk-forward validation set as a benchmark for models."""
    tables = RetailTables(spark, data_dir)
    baseline_df = baseline_rows(
        compute_monthly_labels(tables),
        tables.pairs,
        timeline.validation_months,
        timeline,
    )
    models = {"constant": F.lit(DEFAULT_FORECAST)} | {
        name: F.col(name) for name in BASELINES
    }
    return errors_by_month(baseline_df, models, ACTUAL).drop("mean_label")


BASELINE_LEADERBOARD_SQL = f"""
WITH {PANEL_CTE},
predicted AS (
    SELECT f.shop_id, f.item_id, f.date_block_num, f.item_cnt_month AS actual,
        0.5::DOUBLE AS constant, item_cnt_month_lag_1 AS last_month,
        item_cnt_month_lag_12 AS last_year, coalesce(avg(t.item_cnt_month), 0.5) AS neighbour
    FROM features AS f LEFT JOIN totals AS t ON t.shop_id = f.shop_id AND t.item_id = f.item_id
        AND f.date_block_num - t.date_block_num IN (1, 2)
    WHERE f.date_block_num BETWEEN 27 AND 33 GROUP BY ALL)
SELECT model, date_block_num, count(*) AS n_rows, sqrt(avg((prediction - actual) ** 2)) AS rmse
FROM (UNPIVOT predicted ON constant, last_month, last_year, neighbour
    INTO NAME model VALUE prediction)
GROUP BY ALL"""
