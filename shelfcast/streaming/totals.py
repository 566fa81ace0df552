"""Streaming jobs that incrementally update the monthly totals and the tables derived from them."""

from functools import partial

from pyspark.sql import DataFrame

from shelfcast.columns import CELL_KEYS, ID, LABEL, MONTH, PAIR_KEYS
from shelfcast.jobs.deliveries import aggregate_delivery, merge_sales, totals_store
from shelfcast.jobs.features import CELL_SCHEMA
from shelfcast.operators.merge import Ledger, get_affected_partitions
from shelfcast.operators.neighbours import (
    FORECAST_SCHEMA,
    is_neighbour_of,
    neighbour_forecast,
)
from shelfcast.operators.panel import get_changed_cells
from shelfcast.settings import TIMELINE, Timeline
from shelfcast.storage.scratch import materialize
from shelfcast.storage.table import IdempotencyKey, Table
from shelfcast.streaming.runner import StreamJob


def monthly_totals_job(sales: DataFrame, output: str) -> StreamJob:
    """Merge each micro-batch of sales into the stored totals."""
    totals = totals_store(sales.sparkSession, output)
    return StreamJob(sales, partial(merge_sales, totals), totals)


def panel_job(sales: DataFrame, output: str) -> StreamJob:
    """Update the zero-filled panel. Each micro-batch writes only new or changed cells."""
    totals = totals_store(sales.sparkSession, output)
    panel_table = Table(
        sales.sparkSession, f"{output}/panel", f"{CELL_SCHEMA}, {LABEL} double", MONTH
    )
    panel = Ledger.of_latest(panel_table, CELL_KEYS)

    def process_batch(batch: DataFrame, idempotency_key: IdempotencyKey) -> None:
        deltas = materialize(aggregate_delivery(batch))
        # Commit the panel first, so that a replay still sees the pre-batch totals.
        if not panel.table.has(idempotency_key):
            previous = totals.table.read(
                get_affected_partitions(totals.table, deltas), missing_ok=True
            )
            updated = totals.combine(
                previous.join(deltas, CELL_KEYS, "left_semi").unionByName(deltas)
            )
            panel.add(
                get_changed_cells(previous, materialize(updated)), idempotency_key
            )
        totals.add(deltas, idempotency_key)

    return StreamJob(sales, process_batch, panel)


def neighbour_forecast_job(
    sales: DataFrame, pairs: DataFrame, output: str, timeline: Timeline = TIMELINE
) -> StreamJob:
    """Write the default forecast for every pair up front, then update pairs with new sales."""
    spark = sales.sparkSession
    month = timeline.target_month
    totals = totals_store(spark, output)
    forecast_table = Table(spark, f"{output}/neighbour_forecast", FORECAST_SCHEMA)
    forecasts = Ledger.of_latest(forecast_table, [ID])
    forecasts.add(
        neighbour_forecast(totals.read(missing_ok=True), pairs, month),
        IdempotencyKey("pairs"),
    )

    def process_batch(batch: DataFrame, idempotency_key: IdempotencyKey) -> None:
        merge_sales(totals, batch, idempotency_key)
        affected_pairs = batch.select(PAIR_KEYS).distinct()
        history = totals.combine(
            totals.table.read().join(affected_pairs, PAIR_KEYS, "left_semi")
        )
        forecasts.add(
            neighbour_forecast(history, pairs.join(affected_pairs, PAIR_KEYS), month),
            idempotency_key,
        )

    return StreamJob(sales.filter(is_neighbour_of(month)), process_batch, forecasts)
