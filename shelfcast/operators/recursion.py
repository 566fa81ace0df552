"""Recursive multi-step forecasting: each prediction is fed back as that month's sales."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import HISTORY, ID, MONTH, PAIR_KEYS, PREDICTION


def forecast_recursively(
    pairs: DataFrame, months: list[int], predict: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Forecast `months` in order and return one row per pair and month with its `prediction`.

    `pairs` must have a nullable history column that ends before the first month. `predict` adds the
    prediction to rows that have a month and a history. Each step only adds columns, so a longer
    horizon needs no extra shuffle.
    """
    empty_history = F.create_map().cast(pairs.schema[HISTORY].dataType.simpleString())
    df = pairs.withColumn(HISTORY, F.coalesce(HISTORY, empty_history))
    for month in months:
        predictions = predict(df.withColumn(MONTH, F.lit(month)))
        extended_history = F.map_concat(HISTORY, F.create_map(MONTH, PREDICTION))
        df = predictions.withColumn(HISTORY, extended_history).select(pairs.columns)
    entries = df.select(
        ID, *PAIR_KEYS, F.explode_outer(HISTORY).alias(MONTH, PREDICTION)
    )
    return entries.filter(F.col(MONTH).isin(months))
