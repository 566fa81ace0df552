"""Data quality rules for daily sales, shared by batch audits and streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import CELL_KEYS, RECEIVED_AT, UNITS
from shelfcast.functions.dates import is_late
from shelfcast.functions.values import is_missing
from shelfcast.operators.dimensions import flag_known_keys
from shelfcast.operators.joins import keys_not_null
from shelfcast.operators.sales import has_valid_price


def with_rejection_reason(
    sales: DataFrame, items: DataFrame, shops: DataFrame, categories: DataFrame
) -> DataFrame:
    """Add each row's category and first matching rejection `reason`, null for a clean row."""
    reason = (
        F.when(~keys_not_null(CELL_KEYS), "missing_key")
        .when(~has_valid_price(), "bad_price")
        .when(is_missing(UNITS), "missing_count")
        .when(F.col(UNITS) < 0, "return")
        .when(~F.col("known_shop"), "unknown_shop")
        .when(~F.col("known_item"), "unknown_item")
        .when(~F.col("known_category"), "unknown_category")
    )
    return flag_known_keys(sales, items, shops, categories).withColumn("reason", reason)


def feed_quality(sales: DataFrame) -> DataFrame:
    """Count rows and data quality issues by arrival date. Supports batch and streaming input."""
    return sales.groupBy(F.col(RECEIVED_AT).cast("date").alias("received_day")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(~keys_not_null(CELL_KEYS)).alias("null_key_rows"),
        F.count_if(~has_valid_price()).alias("bad_price_rows"),
        F.count_if(is_missing(UNITS)).alias("missing_count_rows"),
        F.count_if(F.col(UNITS) < 0).alias("return_rows"),
        F.count_if(is_late()).alias("late_rows"),
    )
