"""Forecast monthly unit sales as the mean of the neighbouring months.

Only observed monthly labels are used. Months with no sales rows are skipped, not treated as 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import CELL_KEYS, ID, LABEL, MONTH, PAIR_KEYS, PREDICTION
from shelfcast.functions.aggregates import rmse, share
from shelfcast.functions.history import neighbour_offsets, neighbour_values
from shelfcast.functions.values import count_non_null, mean_non_null, fill_null
from shelfcast.operators.series import with_history
from shelfcast.settings import DEFAULT_FORECAST, NEIGHBOUR_REACH

# `support_flag` indicates whether a forecast is based on zero, one or multiple observations.
SUPPORT = "support_flag"
SUPPORT_FLAGS = {"none": 1, "one": 2, "many": 3}

FORECAST_SCHEMA = (
    "id bigint, shop_id bigint, item_id bigint, item_cnt_month double, support_flag int"
)


def support_flag(n_observations: Column) -> Column:
    return (
        F.when(n_observations > 1, SUPPORT_FLAGS["many"])
        .when(n_observations == 1, SUPPORT_FLAGS["one"])
        .otherwise(SUPPORT_FLAGS["none"])
    )


def support_shares() -> list[Column]:
    """Return aggregate expressions for `share_none`, `share_one` and `share_many`."""
    return [
        share(F.col(SUPPORT) == flag).alias(f"share_{name}")
        for name, flag in SUPPORT_FLAGS.items()
    ]


def neighbour_mean(values: list[Column]) -> Column:
    """Return the mean of the non-null neighbour values, or the default forecast if all are null."""
    return fill_null(mean_non_null(values), DEFAULT_FORECAST)


def is_neighbour_of(month: int, max_offset: int = NEIGHBOUR_REACH) -> Column:
    return F.col(MONTH).isin(
        [month + offset for offset in neighbour_offsets(max_offset)]
    )


def compute_neighbour_means(
    totals: DataFrame,
    keys: list[str],
    month: int,
    prefix: str,
    max_offset: int = NEIGHBOUR_REACH,
) -> DataFrame:
    """Aggregate the labels of neighbouring months per key into `<prefix>_mean` and `<prefix>_n`."""
    return (
        totals.filter(is_neighbour_of(month, max_offset))
        .groupBy(keys)
        .agg(F.avg(LABEL).alias(f"{prefix}_mean"), F.count("*").alias(f"{prefix}_n"))
    )


def neighbour_forecast(
    totals: DataFrame, pairs: DataFrame, month: int, max_offset: int = NEIGHBOUR_REACH
) -> DataFrame:
    """Return the forecast and support flag for each shop-item pair in the given month."""
    return pairs.join(
        compute_neighbour_means(totals, PAIR_KEYS, month, "pair", max_offset),
        PAIR_KEYS,
        "left",
    ).select(
        ID,
        *PAIR_KEYS,
        fill_null("pair_mean", DEFAULT_FORECAST).alias(LABEL),
        support_flag(F.col("pair_n")).alias(SUPPORT),
    )


def get_holdout_rows(
    totals: DataFrame, months: list[int], max_offset: int
) -> DataFrame:
    """Return the observations in `months`, with history covering `max_offset` months either side."""
    totals_in_range = totals.filter(
        F.col(MONTH).between(min(months) - max_offset, max(months) + max_offset)
    )
    return with_history(totals_in_range, PAIR_KEYS, LABEL).filter(
        F.col(MONTH).isin(months)
    )


def backtest_predictions(
    totals: DataFrame,
    months: list[int],
    max_offset: int = NEIGHBOUR_REACH,
    past_only: bool = False,
) -> DataFrame:
    """Predict each observation in the given months with its own month held out.

    A month is never its own neighbour, so all holdout months are scored in one pass. Unless
    `past_only` is set, later months are also used, and this look-ahead bias overstates accuracy.
    """
    values = neighbour_values(max_offset, past_only)
    return get_holdout_rows(totals, months, max_offset).select(
        *CELL_KEYS,
        LABEL,
        neighbour_mean(values).alias(PREDICTION),
        support_flag(count_non_null(values)).alias(SUPPORT),
    )


def fold_rmse_stats() -> list[Column]:
    """Return aggregates for the unweighted mean and standard deviation of `rmse` across folds."""
    return [F.avg("rmse").alias("rmse_mean"), F.stddev_pop("rmse").alias("rmse_std")]


def backtest_summary(predictions: DataFrame) -> DataFrame:
    """Return RMSE and support per holdout month, with the RMSE mean and standard deviation."""
    fold_metrics = predictions.groupBy(MONTH).agg(
        F.count("*").alias("n_rows"),
        rmse(PREDICTION, LABEL).alias("rmse"),
        *support_shares(),
    )
    summary = fold_metrics.agg(
        F.collect_list(F.struct(*fold_metrics.columns)).alias("folds"),
        *fold_rmse_stats(),
    )
    return summary.select(F.inline("folds"), "rmse_mean", "rmse_std")
