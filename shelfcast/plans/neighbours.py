"""Estimates and forecasts based on neighbouring months."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import (
    CATEGORY,
    CELL_KEYS,
    LABEL,
    MONTH,
    PAIR_KEYS,
    PREDICTION,
    SHOP,
    TOTAL,
)
from shelfcast.functions.history import neighbour_values
from shelfcast.functions.values import clip, count_non_null, mean_non_null
from shelfcast.jobs.neighbours import (
    run_neighbour_chain,
    run_neighbour_forecast,
    run_pooled_forecast,
)
from shelfcast.operators.dimensions import with_category
from shelfcast.operators.neighbours import (
    neighbour_forecast,
    neighbour_mean,
    support_shares,
)
from shelfcast.operators.pools import build_item_pools, pooled_means, pooled_medians
from shelfcast.operators.recursion import forecast_recursively
from shelfcast.operators.sales import monthly_totals
from shelfcast.operators.series import fill_gaps, build_histories, with_history
from shelfcast.plans.shared_sql import FORECASTS_CTE, TOTALS_CTE
from shelfcast.settings import NEIGHBOUR_REACH, TIMELINE, Timeline
from shelfcast.sources.retail import RetailTables
from shelfcast.storage.scratch import create_scratch_folder


def neighbour_submission(
    spark: SparkSession, data_dir: str, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Return the submission rows: each pair's mean label over the months around the target."""
    tables = RetailTables(spark, data_dir)
    return run_neighbour_forecast(tables, create_scratch_folder(spark), timeline).rows


NEIGHBOUR_SUBMISSION_SQL = f"""
WITH {FORECASTS_CTE}
SELECT id, shop_id, item_id, item_cnt_month, least(n + 1, 3)::INT AS support_flag FROM forecasts"""


def neighbour_chain_by_shop(
    spark: SparkSession, data_dir: str, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Summarise the stored totals, backtest error and submitted forecasts for each shop."""
    return run_neighbour_chain(
        RetailTables(spark, data_dir), create_scratch_folder(spark), timeline
    ).rows


NEIGHBOUR_CHAIN_BY_SHOP_SQL = f"""
WITH {FORECASTS_CTE},
errors AS (
    SELECT t.shop_id, coalesce(avg(n.item_cnt_month), 0.5) - t.item_cnt_month AS error
    FROM totals AS t LEFT JOIN totals AS n ON n.shop_id = t.shop_id AND n.item_id = t.item_id
        AND abs(n.date_block_num - t.date_block_num) IN (1, 2)
    WHERE t.date_block_num BETWEEN 31 AND 33
    GROUP BY t.shop_id, t.item_id, t.date_block_num, t.item_cnt_month)
SELECT shop_id, coalesce(s.n, 0) AS stored_rows, coalesce(s.units, 0) AS stored_units,
    coalesce(b.n, 0) AS backtest_rows, rmse,
    coalesce(f.n, 0) AS n_pairs, coalesce(f.units, 0) AS forecast_units
FROM (SELECT shop_id, count(*) AS n, sum(total) AS units FROM totals GROUP BY ALL) AS s
FULL JOIN (SELECT shop_id, count(*) AS n, sqrt(avg(error * error)) AS rmse FROM errors GROUP BY ALL)
    AS b USING (shop_id)
FULL JOIN (SELECT shop_id, count(*) AS n, sum(item_cnt_month) AS units FROM forecasts GROUP BY ALL)
    AS f USING (shop_id)"""


def pooled_fallback_submission(
    spark: SparkSession, data_dir: str, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Return the neighbour forecast, using the item's cross-shop mean for pairs without sales."""
    return run_pooled_forecast(
        RetailTables(spark, data_dir), create_scratch_folder(spark), timeline
    ).rows


POOLED_FALLBACK_SUBMISSION_SQL = f"""
WITH {FORECASTS_CTE},
pools AS (
    SELECT item_id, avg(item_cnt_month) AS mean, count(*) AS size FROM totals
    WHERE date_block_num IN (32, 33, 35, 36) GROUP BY item_id)
SELECT id, shop_id, item_id, if(n > 0, item_cnt_month, coalesce(mean, 0.5)) AS item_cnt_month,
    CASE WHEN n > 0 THEN 'pair' WHEN size > 0 THEN 'item' ELSE 'default' END AS source,
    if(n > 0, n, coalesce(size, 0)) AS n_used
FROM forecasts LEFT JOIN pools USING (item_id)"""


def forecast_support_shares(
    spark: SparkSession, data_dir: str, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Sum the neighbour forecast by shop and category, with pair shares by observation count."""
    tables = RetailTables(spark, data_dir)
    forecast = neighbour_forecast(
        monthly_totals(tables.sales), tables.pairs, timeline.target_month
    )
    return (
        with_category(forecast, tables.items)
        .groupBy(SHOP, CATEGORY)
        .agg(
            F.count("*").alias("n_pairs"),
            F.sum(LABEL).alias("forecast_units"),
            *support_shares(),
        )
    )


FORECAST_SUPPORT_SHARES_SQL = f"""
WITH {FORECASTS_CTE}
SELECT shop_id, coalesce(item_category_id, 0) AS item_category_id, count(*) AS n_pairs,
    sum(item_cnt_month) AS forecast_units, avg((n = 0)::INT) AS share_none,
    avg((n = 1)::INT) AS share_one, avg((n > 1)::INT) AS share_many
FROM forecasts LEFT JOIN item_catalog USING (item_id) GROUP BY ALL"""


def centred_neighbour_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals with two centred moving averages that exclude the current month.

    `near_mean` averages unclipped totals one month away; `wide_mean` averages labels up to two
    months away.
    """
    series = with_history(
        monthly_totals(RetailTables(spark, data_dir).sales), PAIR_KEYS, TOTAL
    )
    near_totals = neighbour_values(1)
    wide_labels = [clip(total) for total in neighbour_values(NEIGHBOUR_REACH)]
    return series.select(
        *CELL_KEYS,
        F.col(TOTAL).alias("cnt"),
        count_non_null(near_totals).alias("near_n"),
        mean_non_null(near_totals).alias("near_mean"),
        count_non_null(wide_labels).alias("wide_n"),
        neighbour_mean(wide_labels).alias("wide_mean"),
    )


CENTRED_NEIGHBOUR_MEAN_SQL = f"""
WITH {TOTALS_CTE}
SELECT t.shop_id, t.item_id, t.date_block_num, t.total AS cnt,
    (count(*) FILTER (abs(n.date_block_num - t.date_block_num) = 1))::INT AS near_n,
    avg(n.total) FILTER (abs(n.date_block_num - t.date_block_num) = 1) AS near_mean,
    count(n.total)::INT AS wide_n, coalesce(avg(n.item_cnt_month), 0.5) AS wide_mean
FROM totals AS t LEFT JOIN totals AS n ON n.shop_id = t.shop_id AND n.item_id = t.item_id
    AND abs(n.date_block_num - t.date_block_num) IN (1, 2)
GROUP BY ALL"""


_POOLS_CTE = f"""{TOTALS_CTE},
asked AS (SELECT item_id, date_block_num FROM totals UNION SELECT item_id, 34 FROM forecast_pairs),
pools AS (
    SELECT a.item_id, a.date_block_num, count(item_cnt_month) AS n_pooled,
        list(item_cnt_month ORDER BY item_cnt_month) AS pool
    FROM asked AS a LEFT JOIN totals AS t ON t.item_id = a.item_id
        AND abs(t.date_block_num - a.date_block_num) IN (1, 2)
    GROUP BY ALL)"""


def item_neighbour_mean(
    spark: SparkSession, data_dir: str, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Estimate an item's monthly units per shop as its cross-shop mean in neighbouring months."""
    tables = RetailTables(spark, data_dir)
    totals = monthly_totals(tables.sales)
    return pooled_means(build_item_pools(totals, tables.pairs, timeline.target_month))


ITEM_NEIGHBOUR_MEAN_SQL = f"""
WITH {_POOLS_CTE}
SELECT item_id, date_block_num, n_pooled, coalesce(list_avg(pool), 0.5) AS pooled_mean FROM pools"""


def item_neighbour_median(
    spark: SparkSession, data_dir: str, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Like `item_neighbour_mean`, but use the exact upper median, which is robust to outliers."""
    tables = RetailTables(spark, data_dir)
    totals = monthly_totals(tables.sales)
    return pooled_medians(build_item_pools(totals, tables.pairs, timeline.target_month))


ITEM_NEIGHBOUR_MEDIAN_SQL = f"""
WITH {_POOLS_CTE}
SELECT item_id, date_block_num, n_pooled, coalesce(pool[n_pooled // 2 + 1], 0.5) AS pooled_median
FROM pools"""


def recursive_neighbour_forecast(
    spark: SparkSession, data_dir: str, timeline: Timeline = TIMELINE, horizon: int = 6
) -> DataFrame:
    """Recursively forecast `horizon` months per pair, each as the mean of the previous two."""
    tables = RetailTables(spark, data_dir)
    is_recent = F.col(MONTH).between(
        timeline.target_month - NEIGHBOUR_REACH, timeline.last_month
    )
    histories = build_histories(
        monthly_totals(tables.sales).filter(is_recent), PAIR_KEYS, LABEL
    )
    trailing_mean = neighbour_mean(neighbour_values(NEIGHBOUR_REACH, past_only=True))
    forecasts = forecast_recursively(
        tables.pairs.join(histories, PAIR_KEYS, "left"),
        timeline.horizon(horizon),
        lambda df: df.withColumn(PREDICTION, trailing_mean),
    )
    return forecasts.withColumnRenamed(PREDICTION, LABEL)


RECURSIVE_NEIGHBOUR_FORECAST_SQL = f"""
WITH RECURSIVE {TOTALS_CTE},
steps AS (
    SELECT id, shop_id, item_id, 33 AS month,
        max(item_cnt_month) FILTER (date_block_num = 32) AS previous,
        max(item_cnt_month) FILTER (date_block_num = 33) AS latest
    FROM forecast_pairs LEFT JOIN totals USING (shop_id, item_id) GROUP BY id, shop_id, item_id
    UNION ALL
    SELECT id, shop_id, item_id, month + 1, latest, coalesce(list_avg([previous, latest]), 0.5)
    FROM steps WHERE month < 39)
SELECT id, shop_id, item_id, month AS date_block_num, latest AS item_cnt_month
FROM steps WHERE month >= 34"""


def series_gap_fill(
    spark: SparkSession, data_dir: str, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Fill missing labels between each pair's first and last month with neighbour means."""
    totals = monthly_totals(RetailTables(spark, data_dir).sales)
    return fill_gaps(
        totals.filter(F.col(MONTH).between(0, timeline.last_month)), PAIR_KEYS, LABEL
    )


_FILL_PASSES = ",".join(f"""
pass_{n} AS (
    SELECT shop_id, item_id, date_block_num, coalesce(value, avg(value) OVER around) AS value,
        coalesce(fill_round, if(count(value) OVER around > 0, {n}, NULL)) AS fill_round
    FROM pass_{n - 1}
    WINDOW around AS (PARTITION BY shop_id, item_id ORDER BY date_block_num
        ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING))""" for n in range(1, 9))
SERIES_GAP_FILL_SQL = f"""
WITH {TOTALS_CTE},
spans AS (
    SELECT shop_id, item_id,
        unnest(generate_series(min(date_block_num), max(date_block_num)))::INT AS date_block_num
    FROM totals WHERE date_block_num BETWEEN 0 AND 33 GROUP BY shop_id, item_id),
pass_0 AS (
    SELECT spans.*, item_cnt_month AS value, if(value IS NULL, NULL, 0) AS fill_round
    FROM spans LEFT JOIN totals USING (shop_id, item_id, date_block_num)),
{_FILL_PASSES}
SELECT shop_id, item_id, date_block_num, value AS item_cnt_month, fill_round FROM pass_8"""
