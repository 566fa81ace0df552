"""Queries that run each streaming job over all currently available input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.jobs.scoring import LinearForecaster
from shelfcast.plans.neighbours import NEIGHBOUR_SUBMISSION_SQL
from shelfcast.plans.shared_sql import (
    CLEAN_SALES_CTE,
    IS_LATE,
    PANEL_CTE,
    SALES_CTE,
    TOTALS_CTE,
)
from shelfcast.settings import TIMELINE, Timeline
from shelfcast.sources.retail import RetailTables
from shelfcast.storage.scratch import create_scratch_folder
from shelfcast.streaming import quality, scoring, totals
from shelfcast.streaming.runner import pairs_stream, sales_stream


def stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming job's monthly totals, each with its latest arrival timestamp."""
    sales = sales_stream(spark, data_dir)
    return totals.monthly_totals_job(sales, create_scratch_folder(spark)).catch_up()


STREAM_MONTHLY_TOTALS_SQL = f"WITH {TOTALS_CTE} FROM totals"


def stream_zero_filled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zero-filled panel, built incrementally from the sales stream."""
    return totals.panel_job(
        sales_stream(spark, data_dir), create_scratch_folder(spark)
    ).catch_up()


STREAM_ZERO_FILLED_PANEL_SQL = (
    f"WITH {PANEL_CTE} SELECT * EXCLUDE (observed) FROM panel"
)


def stream_neighbour_forecast(
    spark: SparkSession, data_dir: str, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Return each pair's neighbour forecast, updated incrementally from the sales stream."""
    sales = sales_stream(spark, data_dir)
    pairs = RetailTables(spark, data_dir).pairs
    return totals.neighbour_forecast_job(
        sales, pairs, create_scratch_folder(spark), timeline
    ).catch_up()


STREAM_NEIGHBOUR_FORECAST_SQL = NEIGHBOUR_SUBMISSION_SQL


def stream_enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed sales that passed all quality checks, enriched with their category."""
    sales = sales_stream(spark, data_dir)
    tables = RetailTables(spark, data_dir)
    enriched = quality.enrichment_job(
        sales, tables, create_scratch_folder(spark)
    ).catch_up()
    return enriched.filter(F.col(quality.VERDICT) == quality.CLEAN).drop(
        "reason", quality.VERDICT
    )


STREAM_ENRICHED_SALES_SQL = (
    f"WITH {CLEAN_SALES_CTE} SELECT * EXCLUDE (item_name) FROM clean"
)


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed rows by arrival date: in total, and with null keys, bad values or delays."""
    return quality.feed_monitor_job(
        sales_stream(spark, data_dir), create_scratch_folder(spark)
    ).catch_up()


STREAM_FEED_MONITOR_SQL = f"""
WITH {SALES_CTE}
SELECT received_at::DATE AS received_day, count(*) AS n_rows,
    count(*) FILTER (shop_id IS NULL OR item_id IS NULL OR date_block_num IS NULL) AS null_key_rows,
    count(*) FILTER (item_price IS NULL OR item_price <= 0) AS bad_price_rows,
    count(*) FILTER (item_cnt_day IS NULL) AS missing_count_rows,
    count(*) FILTER (item_cnt_day < 0) AS return_rows, count(*) FILTER ({IS_LATE}) AS late_rows
FROM sales GROUP BY ALL"""


def stream_pair_scoring(
    spark: SparkSession, data_dir: str, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Fit, save and reload a linear model, then use it to score a stream of forecast pairs."""
    tables = RetailTables(spark, data_dir)
    output_dir = create_scratch_folder(spark)
    LinearForecaster.fit(tables, timeline).save(output_dir)
    forecaster = LinearForecaster.load(spark, output_dir, timeline)
    requests = pairs_stream(spark, data_dir)
    return scoring.scoring_job(
        requests, forecaster, tables.items, output_dir
    ).catch_up()
