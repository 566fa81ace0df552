"""Streaming sources for the inputs, and a runner that applies a handler to each micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from shelfcast.operators.merge import Ledger
from shelfcast.sources.retail import PAIRS_SCHEMA, SALES_SCHEMA
from shelfcast.sources.till_exports import with_file_metadata
from shelfcast.storage.scratch import scratch_scope
from shelfcast.storage.table import IdempotencyKey, Table


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _table_pattern(folder: str, name: str) -> str:
    """Return a glob that matches the table, whether it is a folder or a single file.

    A streaming source path must be a folder or a glob, so a single file needs a glob.
    """
    return f"{folder}/{{{name}.parquet}}"


def sales_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    reader = _create_stream_reader(spark, files_per_batch).schema(SALES_SCHEMA)
    return reader.parquet(_table_pattern(folder, "daily_sales"))


def pairs_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    reader = _create_stream_reader(spark, files_per_batch).schema(PAIRS_SCHEMA)
    return reader.parquet(_table_pattern(folder, "forecast_pairs"))


def export_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of files arriving in a folder. Move files in only once fully written.

    Spark reads each path only once, so a corrected file must be passed to `ExportLanding.load`.
    """
    return with_file_metadata(
        _create_stream_reader(spark, files_per_batch).text(folder)
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch handler, and the result table.

    Each job needs its own output folder. The checkpoint is stored under the result table's root.
    """

    stream: DataFrame
    handle: Callable[[DataFrame, IdempotencyKey], object]
    result: Table | Ledger
    output_mode: str = "append"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or trigger at an interval such as `5 minutes`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.result.root}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, and return the result."""
        self.start().awaitTermination()
        return self.result.read(missing_ok=True)

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.handle(batch, IdempotencyKey("stream", batch_id))
