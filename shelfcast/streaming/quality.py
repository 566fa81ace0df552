"""Streaming data quality jobs for the sales feed: row validation and daily quality metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import CATEGORY
from shelfcast.operators.merge import upsert
from shelfcast.operators.quality import feed_quality, with_rejection_reason
from shelfcast.sources.retail import SALES_SCHEMA, RetailTables
from shelfcast.storage.scratch import materialize
from shelfcast.storage.table import IdempotencyKey, Table
from shelfcast.streaming.runner import StreamJob

VERDICT = "verdict"
CLEAN, QUARANTINED = "clean", "quarantined"
CHECKED_SALES_SCHEMA = (
    f"{SALES_SCHEMA}, {CATEGORY} bigint, reason string, {VERDICT} string"
)

FEED_QUALITY_SCHEMA = (
    "received_day date, n_rows bigint, null_key_rows bigint, bad_price_rows bigint, "
    "missing_count_rows bigint, return_rows bigint, late_rows bigint"
)


def enrichment_job(sales: DataFrame, tables: RetailTables, output: str) -> StreamJob:
    """Validate each row and append it to the output table's clean or quarantined partition."""
    checked_sales = Table(
        tables.spark, f"{output}/checked_sales", CHECKED_SALES_SCHEMA, VERDICT
    )

    def process_batch(batch: DataFrame, idempotency_key: IdempotencyKey) -> None:
        if not checked_sales.has(idempotency_key):
            rows = with_rejection_reason(
                batch, tables.items, tables.shops, tables.categories
            )
            verdict = F.when(F.isnull("reason"), CLEAN).otherwise(QUARANTINED)
            checked_sales.append(rows.withColumn(VERDICT, verdict), idempotency_key)

    return StreamJob(sales, process_batch, checked_sales)


def feed_monitor_job(sales: DataFrame, output: str) -> StreamJob:
    """Upsert `feed_quality` into a table. One row per day is small enough for streaming state."""
    metrics = Table(sales.sparkSession, f"{output}/feed_quality", FEED_QUALITY_SCHEMA)

    def process_batch(updated_days: DataFrame, idempotency_key: IdempotencyKey) -> None:
        # The batch must be fully consumed even on replay, or its state is not committed.
        upsert(metrics, materialize(updated_days), ["received_day"], idempotency_key)

    return StreamJob(feed_quality(sales), process_batch, metrics, output_mode="update")
