"""Streaming job that scores forecast requests."""

from pyspark.sql import DataFrame

from shelfcast.columns import PREDICTION
from shelfcast.jobs.scoring import LinearForecaster
from shelfcast.sources.retail import PAIRS_SCHEMA
from shelfcast.storage.table import IdempotencyKey, Table
from shelfcast.streaming.runner import StreamJob


def scoring_job(
    requests: DataFrame, forecaster: LinearForecaster, items: DataFrame, output: str
) -> StreamJob:
    """Append the forecaster's prediction for every requested shop-item pair."""
    schema = f"{PAIRS_SCHEMA}, {PREDICTION} double"
    predictions = Table(requests.sparkSession, f"{output}/predictions", schema)

    def process_batch(batch: DataFrame, idempotency_key: IdempotencyKey) -> None:
        if not predictions.has(idempotency_key):
            predictions.append(forecaster.score(batch, items), idempotency_key)

    return StreamJob(requests, process_batch, predictions)
