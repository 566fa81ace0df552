"""Incremental updates of stored totals and features from new and late-arriving sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import CATEGORY, CELL_KEYS, LABEL, MONTH, RECEIVED_AT, TOTAL
from shelfcast.jobs.features import CELL_SCHEMA, feature_store
from shelfcast.jobs.result import JobResult, finish_job
from shelfcast.operators.features import feature_rows, lag_columns
from shelfcast.operators.merge import Ledger
from shelfcast.operators.sales import monthly_totals, with_label
from shelfcast.settings import TIMELINE, Timeline
from shelfcast.sources.retail import RetailTables
from shelfcast.storage.table import IdempotencyKey, Table

LAST_RECEIVED_AT = "last_received_at"
TOTALS_SCHEMA = (
    f"{CELL_SCHEMA}, n_rows bigint, total double, item_cnt_month double, "
    f"{LAST_RECEIVED_AT} timestamp_ntz"
)


def totals_store(spark: SparkSession, output_dir: str) -> Ledger:
    """Return the monthly totals ledger.

    Labels are recomputed from the unclipped total, so returned items can bring one below the cap.
    """
    table = Table(
        spark, f"{output_dir}/monthly_totals", TOTALS_SCHEMA, MONTH, rebalance=True
    )
    return Ledger(table, _combine_totals)


def _combine_totals(parts: DataFrame) -> DataFrame:
    totals_df = parts.groupBy(CELL_KEYS).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(TOTAL).alias(TOTAL),
        F.max(LAST_RECEIVED_AT).alias(LAST_RECEIVED_AT),
    )
    return with_label(totals_df)


def aggregate_delivery(sales: DataFrame) -> DataFrame:
    """Aggregate a batch of daily sales into increments for the stored monthly totals."""
    received_at = (
        F.col(RECEIVED_AT)
        if RECEIVED_AT in sales.columns
        else F.lit(None).cast("timestamp_ntz")
    )
    return monthly_totals(sales, F.max(received_at).alias(LAST_RECEIVED_AT))


def merge_sales(store: Ledger, sales: DataFrame, receipt: IdempotencyKey) -> bool:
    """Add daily sales to the stored totals, unless the idempotency key is already committed."""
    return store.add(aggregate_delivery(sales), receipt)


def get_changed_rows(
    old_df: DataFrame, new_df: DataFrame, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Return the feature rows that were added (`insert`) or modified (`update`) in `new_df`."""
    value_cols = [LABEL, *lag_columns(timeline)]
    before_df = old_df.select(*CELL_KEYS, F.struct(*value_cols).alias("before"))
    change_type = F.when(F.isnull("before"), "insert").otherwise("update")
    return (
        new_df.join(before_df.hint("merge"), CELL_KEYS, "left")
        .filter(~F.col("before").eqNullSafe(F.struct(*value_cols)))
        .select(*CELL_KEYS, change_type.alias("change"), CATEGORY, *value_cols)
    )


def refresh_features(
    tables: RetailTables,
    output_dir: str,
    timeline: Timeline = TIMELINE,
    rebuild: bool = False,
) -> JobResult:
    """Incrementally refresh the feature table from the stored totals, and return the changed rows.

    Only months whose totals changed, or whose lag features depend on those totals, are recomputed.
    A new timeline or `rebuild` forces a full refresh. Use `rebuild` if pairs or categories change.
    """
    totals_ledger = totals_store(tables.spark, output_dir)
    feature_table = feature_store(tables.spark, output_dir, timeline)
    receipt = IdempotencyKey(
        f"monthly totals for {timeline}", totals_ledger.table.version()
    )
    # This also picks up changes from a run that was interrupted after merging its totals.
    changed_months = set(
        map(
            int,
            totals_ledger.table.partitions_since(
                feature_table.progress(receipt.source) or 0
            ),
        )
    )

    months, write_fn = timeline.feature_months, feature_table.replace
    if not rebuild and feature_table.progress(receipt.source) is not None:
        months = [
            m
            for m in months
            if any(m - lag in changed_months for lag in (0, *timeline.lags))
        ]
        write_fn = feature_table.replace_partitions
    old_df = feature_table.read(months, missing_ok=True)
    if months:
        write_fn(
            feature_rows(
                totals_ledger.read(), tables.pairs, tables.items, timeline, months
            ),
            receipt,
        )
    changes_df = get_changed_rows(old_df, feature_table.read(months), timeline)
    return finish_job("feature refresh", changes_df, rebuilt_months=months)
