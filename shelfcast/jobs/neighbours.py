"""Neighbour forecast jobs: write per-shop files, backtest on them, and create a submission."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import ID, LABEL, PREDICTION, SHOP, TOTAL
from shelfcast.functions.aggregates import squared_error, sum_or_zero
from shelfcast.jobs.result import JobResult, finish_job, collect_summaries
from shelfcast.operators.joins import union_all
from shelfcast.operators.neighbours import (
    backtest_predictions,
    backtest_summary,
    neighbour_forecast,
    support_shares,
)
from shelfcast.operators.pools import forecast_with_item_fallback
from shelfcast.operators.sales import monthly_totals
from shelfcast.settings import TIMELINE, Timeline
from shelfcast.sources.retail import RetailTables
from shelfcast.sources.shop_files import read_shop_store, shop_store, write_shop_store
from shelfcast.sources.submission import SUBMISSION_SCHEMA, write_submission
from shelfcast.storage.formats import read_csv
from shelfcast.storage.scratch import materialize
from shelfcast.storage.table import Table


def split_by_shop(tables: RetailTables, output_dir: str) -> Table:
    """Write unclipped monthly totals as CSV partitioned by shop, overwriting previous output."""
    shop_table = shop_store(tables.spark, output_dir)
    write_shop_store(shop_table, monthly_totals(tables.sales))
    return shop_table


def backtest(totals: DataFrame, timeline: Timeline = TIMELINE) -> DataFrame:
    return backtest_summary(backtest_predictions(totals, timeline.backtest_months))


def run_neighbour_forecast(
    tables: RetailTables,
    output_dir: str,
    timeline: Timeline = TIMELINE,
    suffix: str = "",
    totals: DataFrame | None = None,
) -> JobResult:
    """Run the backtest, then forecast the target month and write `submission<suffix>`.

    `totals` holds the contents of existing per-shop files. If omitted, the files are written first.
    """
    if totals is None:
        totals = read_shop_store(split_by_shop(tables, output_dir))
    report = collect_summaries(backtest=backtest(totals, timeline))
    forecast = materialize(
        neighbour_forecast(totals, tables.pairs, timeline.target_month)
    )
    report |= collect_summaries(support=forecast.agg(*support_shares()))
    submission_path = write_submission(forecast, output_dir, suffix)
    return finish_job(
        "neighbour forecast", forecast, **report, submission=submission_path
    )


def run_neighbour_chain(
    tables: RetailTables, output_dir: str, timeline: Timeline = TIMELINE
) -> JobResult:
    """Split, backtest and forecast, then compute per-shop metrics from the written files."""
    stored_totals = read_shop_store(split_by_shop(tables, output_dir))
    report = run_neighbour_forecast(
        tables, output_dir, timeline, totals=stored_totals
    ).report
    predictions = backtest_predictions(stored_totals, timeline.backtest_months)
    submission = read_csv(tables.spark, report["submission"], SUBMISSION_SCHEMA)
    combined = union_all(
        stored_totals.select(SHOP, TOTAL),
        predictions.select(SHOP, squared_error(PREDICTION, LABEL).alias("error")),
        submission.join(tables.pairs, ID).select(SHOP, ID, LABEL),
    )
    shop_metrics = combined.groupBy(SHOP).agg(
        F.count(TOTAL).alias("stored_rows"),
        sum_or_zero(TOTAL).alias("stored_units"),
        F.count("error").alias("backtest_rows"),
        F.sqrt(F.avg("error")).alias("rmse"),
        F.count(ID).alias("n_pairs"),
        sum_or_zero(LABEL).alias("forecast_units"),
    )
    return JobResult(shop_metrics, report)


def run_pooled_forecast(
    tables: RetailTables,
    output_dir: str,
    timeline: Timeline = TIMELINE,
    suffix: str = "",
    use_median: bool = False,
) -> JobResult:
    """Forecast with a fallback to the item's sales in other shops; write `submission<suffix>`."""
    totals = monthly_totals(tables.sales)
    month = timeline.target_month
    forecast = materialize(
        forecast_with_item_fallback(totals, tables.pairs, month, use_median)
    )
    submission_path = write_submission(forecast, output_dir, suffix)
    return finish_job("pooled forecast", forecast, submission=submission_path)
