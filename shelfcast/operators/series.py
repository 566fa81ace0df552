"""Monthly time series: building histories, attaching them to rows and filling gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import HISTORY, MONTH
from shelfcast.functions.history import collect_history, neighbour_offsets
from shelfcast.functions.values import mean_non_null
from shelfcast.settings import NEIGHBOUR_REACH


def build_histories(monthly: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Collect each series' history into one row. Expects one input row per series and month."""
    return monthly.groupBy(keys).agg(collect_history(value_col))


def with_history(monthly: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Return each row's keys, month and value along with the full history of its series."""
    return build_histories(monthly, keys, value_col).select(
        "*", F.explode(HISTORY).alias(MONTH, value_col)
    )


def fill_gaps(
    monthly: DataFrame, keys: list[str], value_col: str, radius: int = NEIGHBOUR_REACH
) -> DataFrame:
    """Impute missing months between a series' first and last, working inward from each gap's edges.

    Each pass fills a missing month with the mean of the values within `radius` months that existed
    before the pass. `fill_round` is the pass that filled a month, or 0 if it was observed. All
    passes run on a per-series array, so extra passes add no shuffle.
    """

    def fill_once(values: Column, _: Column) -> Column:
        def fill_value(value: Column, index: Column) -> Column:
            neighbours = [
                F.get(values, index + offset) for offset in neighbour_offsets(radius)
            ]
            return F.coalesce(value, mean_non_null(neighbours))

        return F.transform(values, fill_value)

    def get_fill_round(month: Column) -> Column:
        distance = F.array_min(F.transform(observed_months, lambda m: F.abs(m - month)))
        return F.ceil(distance / radius).cast("int")

    observed_months = F.map_keys(HISTORY)
    initial_values = F.transform(
        "months", lambda month: F.try_element_at(HISTORY, month)
    )
    iterations = F.array_repeat(F.lit(0), F.array_max("passes"))
    return (
        build_histories(monthly, keys, value_col)
        .withColumn(
            "months",
            F.sequence(F.array_min(observed_months), F.array_max(observed_months)),
        )
        .withColumn("passes", F.transform("months", get_fill_round))
        .withColumn("values", F.aggregate(iterations, initial_values, fill_once))
        .select(*keys, F.inline_outer(F.arrays_zip("months", "values", "passes")))
        .toDF(*keys, MONTH, value_col, "fill_round")
    )
