"""Item-level observations from neighbouring months, pooled across all shops."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import ID, ITEM, LABEL, MONTH, PAIR_KEYS
from shelfcast.functions.history import neighbour_offsets
from shelfcast.functions.values import fill_null
from shelfcast.operators.neighbours import is_neighbour_of, compute_neighbour_means
from shelfcast.settings import DEFAULT_FORECAST, NEIGHBOUR_REACH


def build_item_pools(
    totals: DataFrame, pairs: DataFrame, month: int, radius: int = NEIGHBOUR_REACH
) -> DataFrame:
    """Per item and month, count each label (`n`) over the neighbouring months in all shops.

    Labels are pre-aggregated before being exploded to the neighbouring months, so a pool has one
    row per distinct label and month rather than per shop. Rows with `asked` set have no label; they
    mark the pools to output: every item's observed months, and `month` for the items in `pairs`.
    """
    counts = totals.groupBy(ITEM, MONTH, LABEL).agg(F.count("*").alias("n"))
    is_same_month = F.col("offset") == 0
    exploded = counts.withColumn(
        "offset", F.explode(F.lit([0, *neighbour_offsets(radius)]))
    ).select(
        ITEM,
        F.try_add(MONTH, "offset").alias(MONTH),
        F.when(~is_same_month, F.col(LABEL)).alias(LABEL),
        F.when(~is_same_month, F.col("n")).alias("n"),
        is_same_month.alias("asked"),
    )
    forecast_items = pairs.select(
        ITEM, F.lit(month).alias(MONTH), F.lit(True).alias("asked")
    )
    return exploded.unionByName(forecast_items.distinct(), allowMissingColumns=True)


def _summarise_pools(pools: DataFrame, statistic: Column, output_col: str) -> DataFrame:
    return (
        pools.groupBy(ITEM, MONTH)
        .agg(
            fill_null(F.sum("n"), 0).alias("n_pooled"),
            fill_null(statistic, DEFAULT_FORECAST).alias(output_col),
            F.bool_or("asked").alias("asked"),
        )
        .filter("asked")
        .drop("asked")
    )


def pooled_means(pools: DataFrame) -> DataFrame:
    """Compute the size and arithmetic mean of each pool from `build_item_pools`."""
    return _summarise_pools(
        pools, F.sum(F.col(LABEL) * F.col("n")) / F.sum("n"), "pooled_mean"
    )


def pooled_medians(pools: DataFrame) -> DataFrame:
    """Compute the size and upper median of each pool from `build_item_pools`."""
    window = Window.partitionBy(ITEM, MONTH)
    is_upper_half = 2 * F.sum("n").over(window.orderBy(LABEL)) > F.sum("n").over(window)
    upper_half = pools.withColumn("upper", F.when(is_upper_half, F.col(LABEL)))
    return _summarise_pools(upper_half, F.min("upper"), "pooled_median")


def forecast_with_item_fallback(
    totals: DataFrame, pairs: DataFrame, month: int, use_median: bool = False
) -> DataFrame:
    """Forecast each pair's neighbour mean, falling back to its item's pooled mean or median."""
    if use_median:
        pools = build_item_pools(totals.filter(is_neighbour_of(month)), pairs, month)
        medians = pooled_medians(pools.filter(F.col(MONTH) == month))
        fallbacks = medians.withColumnsRenamed(
            {"pooled_median": "fallback", "n_pooled": "item_n"}
        )
    else:
        means = compute_neighbour_means(totals, [ITEM], month, "item")
        fallbacks = means.withColumnRenamed("item_mean", "fallback")
    source = F.when(F.col("pair_n") > 0, "pair").when(F.col("item_n") > 0, "item")
    return (
        pairs.join(
            compute_neighbour_means(totals, PAIR_KEYS, month, "pair"), PAIR_KEYS, "left"
        )
        .join(fallbacks, ITEM, "left")
        .select(
            ID,
            *PAIR_KEYS,
            F.coalesce("pair_mean", "fallback", F.lit(DEFAULT_FORECAST)).alias(LABEL),
            source.otherwise("default").alias("source"),
            F.coalesce("pair_n", "item_n", F.lit(0)).alias("n_used"),
        )
    )
