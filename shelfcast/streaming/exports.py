"""Streaming job that ingests till exports as they arrive and maintains monthly units per shop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import MONTH, SHOP, UNITS
from shelfcast.functions.aggregates import net_units
from shelfcast.jobs.exports import ExportLanding
from shelfcast.operators.joins import keys_not_null
from shelfcast.sources.till_exports import number_lines
from shelfcast.storage.table import IdempotencyKey, Table
from shelfcast.streaming.runner import StreamJob

SHOP_UNITS_SCHEMA = "shop_id bigint, date_block_num int, n_rows bigint, units double"
_KEYS = [SHOP, MONTH]


def _aggregate_shop_units(sales: DataFrame) -> DataFrame:
    return (
        sales.filter(keys_not_null(_KEYS))
        .groupBy(_KEYS)
        .agg(F.count("*").alias("n_rows"), net_units(UNITS).alias("units"))
    )


def export_folder_job(lines: DataFrame, output: str) -> StreamJob:
    """Ingest an `export_stream`. `ExportLanding` tracks loaded files, so replays are idempotent."""
    landing = ExportLanding(lines.sparkSession, output)
    shop_units = Table(lines.sparkSession, f"{output}/shop_units", SHOP_UNITS_SCHEMA)

    def process_batch(batch: DataFrame, _: IdempotencyKey) -> None:
        landing.load(number_lines(batch))
        landing.feed(shop_units, _aggregate_shop_units, _KEYS, ["n_rows", "units"])

    return StreamJob(lines, process_batch, shop_units)
