"""Monthly aggregation of daily sales.

There are two monthly aggregations, and they are not interchangeable. Forecasts use the net total of
all rows, returns included, clipped after summing. Samples and sales reports use valid rows only and
never clip. Neither deduplicates rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import CELL_KEYS, LABEL, PRICE, TOTAL, UNITS
from shelfcast.functions.aggregates import net_units
from shelfcast.functions.values import clip, is_missing
from shelfcast.operators.joins import keys_not_null


def has_valid_price() -> Column:
    """Check that the price is present and positive. Never evaluates to null.

    NaN needs a separate check because Spark orders it above every number.
    """
    return ~is_missing(PRICE) & (F.col(PRICE) > 0)


def is_valid_sale() -> Column:
    """Check for a valid price and non-negative units (not a return). Never evaluates to null."""
    return has_valid_price() & ~is_missing(UNITS) & (F.col(UNITS) >= 0)


def filter_keyed_sales(sales: DataFrame) -> DataFrame:
    """Return the rows with a non-null shop, item and month."""
    return sales.filter(keys_not_null(CELL_KEYS))


def filter_valid_sales(sales: DataFrame) -> DataFrame:
    return filter_keyed_sales(sales).filter(is_valid_sale())


def with_label(totals: DataFrame) -> DataFrame:
    return totals.withColumn(LABEL, clip(TOTAL))


def monthly_totals(sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `n_rows`, the net `total`, its label and `extra_aggs` per shop, item and month."""
    return with_label(
        filter_keyed_sales(sales)
        .groupBy(CELL_KEYS)
        .agg(F.count("*").alias("n_rows"), net_units(UNITS).alias(TOTAL), *extra_aggs)
    )


def with_mean_price(sums: DataFrame) -> DataFrame:
    return sums.withColumn(PRICE, F.col("price_sum") / F.col("n_rows"))


def monthly_valid_sales(sales: DataFrame) -> DataFrame:
    """Compute the mean price and total units of valid sales per shop, item and month.

    The mean price is not weighted by units. `n_rows` and `price_sum` are kept so that later sales
    can be merged in exactly.
    """
    return with_mean_price(
        filter_valid_sales(sales)
        .groupBy(CELL_KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(PRICE).alias("price_sum"),
            F.sum(UNITS).alias(UNITS),
        )
    )
