"""Build the feature table for model training from raw sales."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import CATEGORY, CELL_KEYS, ITEM, LABEL, MONTH, PRICE, SHOP
from shelfcast.functions.aggregates import sum_or_zero
from shelfcast.jobs.result import JobResult, finish_job, collect_summaries
from shelfcast.operators.features import (
    feature_columns,
    feature_rows,
    feature_table_columns,
    materialize_features,
)
from shelfcast.operators.panel import Panel
from shelfcast.operators.profiling import count_missing_values
from shelfcast.operators.sales import is_valid_sale, monthly_totals
from shelfcast.operators.scaling import Scaler
from shelfcast.settings import TIMELINE, Timeline
from shelfcast.sources.retail import RetailTables
from shelfcast.storage.scratch import materialize
from shelfcast.storage.table import Table

CELL_SCHEMA = "shop_id bigint, item_id bigint, date_block_num int"


def feature_store(
    spark: SparkSession, output_dir: str, timeline: Timeline = TIMELINE
) -> Table:
    integer_types = {SHOP: "bigint", ITEM: "bigint", MONTH: "int", CATEGORY: "bigint"}
    schema = ", ".join(
        f"{c} {integer_types.get(c, 'double')}" for c in feature_table_columns(timeline)
    )
    return Table(spark, f"{output_dir}/features", schema, MONTH)


def compute_monthly_labels(tables: RetailTables, priced: bool = False) -> DataFrame:
    """Compute the label for each observed shop, item and month, materialized for reuse.

    If `priced` is set, include the mean price of valid sales, or null if there are none.
    """
    mean_price = F.avg(F.when(is_valid_sale(), F.col(PRICE))).alias(PRICE)
    totals_df = monthly_totals(tables.sales, mean_price).select(
        *CELL_KEYS, LABEL, PRICE
    )
    return materialize(totals_df if priced else totals_df.drop(PRICE))


def check_inputs(
    totals_df: DataFrame, tables: RetailTables, timeline: Timeline = TIMELINE
) -> dict:
    """Report missing values, and the panel's size and ranges before and after the shop filter.

    Categories are checked before imputation. The zero-filled rows are not needed, because they
    only repeat the keys of observed rows.
    """
    history_df = totals_df.select(*CELL_KEYS, LABEL).filter(
        F.col(MONTH) <= timeline.last_month
    )
    datasets = {"training": history_df, "scoring": tables.pairs}
    categories_df = tables.items.select(ITEM, CATEGORY)
    missing_counts_df = count_missing_values(
        {name: df.join(categories_df, ITEM, "left") for name, df in datasets.items()}
    )

    def summarise_panel(restricted: bool) -> Column:
        def mask_column(name: str) -> Column:
            return F.when(F.col("restricted") == restricted, F.col(name))

        stats = F.struct(
            sum_or_zero(mask_column("panel_rows")).alias("n_rows"),
            F.min(mask_column(MONTH)).alias("first_month"),
            F.max(mask_column(MONTH)).alias("last_month"),
            F.min(mask_column("min_label")).alias("min_label"),
            F.max(mask_column("max_label")).alias("max_label"),
        )
        return F.array(stats)

    monthly_stats_df = Panel(history_df, tables.pairs).by_month_and_restriction()
    panel_stats_df = monthly_stats_df.agg(
        summarise_panel(restricted=False).alias("panel_of_all_shops"),
        summarise_panel(restricted=True).alias("panel_of_forecast_shops"),
    )
    summaries = collect_summaries(
        missing=missing_counts_df.filter("has_missing"), panels=panel_stats_df
    )
    return {
        "columns_with_missing_values": summaries["missing"],
        **summaries["panels"][0],
    }


def build_features(tables: RetailTables, timeline: Timeline = TIMELINE) -> JobResult:
    """Return the lazily evaluated feature table and a data quality report on its inputs."""
    totals_df = compute_monthly_labels(tables)
    features_df = feature_rows(totals_df, tables.pairs, tables.items, timeline).drop(
        "observed"
    )
    return finish_job(
        "features", features_df, **check_inputs(totals_df, tables, timeline)
    )


def write_features(
    tables: RetailTables, output_dir: str, timeline: Timeline = TIMELINE
) -> JobResult:
    """Build the feature table and write it partitioned by month."""
    features_df, report = build_features(tables, timeline)
    store = feature_store(tables.spark, output_dir, timeline)
    store.replace(features_df)
    return JobResult(store.read(), report)


class ModelInputs(NamedTuple):
    """Standardised feature rows, which are cheap to re-read, and their fitted scaler."""

    rows: DataFrame
    scaler: Scaler


def build_model_inputs(
    tables: RetailTables,
    timeline: Timeline = TIMELINE,
    totals_df: DataFrame | None = None,
) -> ModelInputs:
    """Standardise the features with a scaler fitted only on months before the target month."""
    totals_df = compute_monthly_labels(tables) if totals_df is None else totals_df
    features_df = materialize_features(
        feature_rows(totals_df, tables.pairs, tables.items, timeline)
    )
    scaler = Scaler.fit(
        features_df.filter(F.col(MONTH) < timeline.target_month),
        feature_columns(timeline),
    )
    return ModelInputs(scaler.transform(features_df), scaler)
