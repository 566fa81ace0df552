"""Samples: cleaned monthly sales and the pairs to score, in one table.

A negative id marks a training row. The month cannot distinguish training from scoring rows, because
scoring rows are assigned a month that also has sales.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import CELL_KEYS, ID, MONTH, PAIR_KEYS, PRICE, UNITS
from shelfcast.functions.values import fill_null
from shelfcast.settings import SAMPLE_SCORING_MONTH

TRAINING_ID = -1
UNKNOWN_UNITS = -1.0
UNKNOWN_PRICE = 0.0


def is_scoring() -> Column:
    return F.col(ID) >= 0


def split_samples(samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the samples into training rows and scoring rows."""
    return samples.filter(~is_scoring()), samples.filter(is_scoring())


def combine_samples(
    monthly: DataFrame, pairs: DataFrame, scoring_month: int = SAMPLE_SCORING_MONTH
) -> DataFrame:
    """Union monthly sales (training) with the pairs (scoring, with placeholder price and units)."""
    training = monthly.select(
        F.lit(TRAINING_ID).cast("bigint").alias(ID), *CELL_KEYS, PRICE, UNITS
    )
    scoring = pairs.filter(is_scoring()).withColumns(
        {
            MONTH: F.lit(scoring_month),
            PRICE: F.lit(UNKNOWN_PRICE),
            UNITS: F.lit(UNKNOWN_UNITS),
        }
    )
    return training.unionByName(scoring)


def with_price_or_default(df: DataFrame, price: Column) -> DataFrame:
    """Set the price, filling nulls with the placeholder, and add a `has_price` indicator."""
    return df.withColumns(
        {
            PRICE: fill_null(price, UNKNOWN_PRICE),
            "has_price": price.isNotNull().cast("int"),
        }
    )


def adjacent_prices(monthly: DataFrame, month: int = SAMPLE_SCORING_MONTH) -> DataFrame:
    """Return each pair's previous- and next-month prices, and their mean as `imputed_price`."""
    return (
        monthly.filter(F.col(MONTH).isin(month - 1, month + 1))
        .groupBy(PAIR_KEYS)
        .agg(
            F.max(F.when(F.col(MONTH) < month, F.col(PRICE))).alias("price_before"),
            F.max(F.when(F.col(MONTH) > month, F.col(PRICE))).alias("price_after"),
            F.avg(PRICE).alias("imputed_price"),
        )
    )


def impute_prices(
    training: DataFrame, scoring: DataFrame, scoring_month: int = SAMPLE_SCORING_MONTH
) -> DataFrame:
    """Impute scoring prices from the adjacent months' training rows and return all samples."""
    joined = scoring.join(adjacent_prices(training, scoring_month), PAIR_KEYS, "left")
    imputed = with_price_or_default(joined, F.col("imputed_price"))
    return training.withColumn("has_price", F.lit(1)).unionByName(
        imputed.select(*training.columns, "has_price")
    )
