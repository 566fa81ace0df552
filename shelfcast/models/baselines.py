"""Baseline forecasts that require no training and use only past data."""

from dataclasses import replace

from pyspark.sql import DataFrame

from shelfcast.columns import CELL_KEYS
from shelfcast.functions.history import lag_value, neighbour_values
from shelfcast.models.walk_forward import actual_label
from shelfcast.operators.features import cells_with_history
from shelfcast.operators.neighbours import neighbour_mean
from shelfcast.settings import NEIGHBOUR_REACH, TIMELINE, Timeline

BASELINES = ["last_month", "last_year", "neighbour"]


def baseline_rows(
    totals: DataFrame,
    pairs: DataFrame,
    months: list[int],
    timeline: Timeline = TIMELINE,
) -> DataFrame:
    """Return the actual label and baseline forecasts for the rows the models score in `months`."""
    lags = (*range(1, NEIGHBOUR_REACH + 1), 12)
    return cells_with_history(
        totals, pairs, months, replace(timeline, lags=lags)
    ).select(
        *CELL_KEYS,
        actual_label(timeline),
        lag_value(1).alias("last_month"),
        lag_value(12).alias("last_year"),
        neighbour_mean(neighbour_values(NEIGHBOUR_REACH, past_only=True)).alias(
            "neighbour"
        ),
    )
