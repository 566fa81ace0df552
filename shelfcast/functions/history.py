"""Monthly time series stored in a single column, as a map from month to value.

Series have gaps, so the previous row is not always the previous month. A map supports lookups by
calendar month without a self-join or a window per offset. It has one entry per month, regardless
of the number of underlying sales.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.columns import HISTORY, MONTH
from shelfcast.functions.values import ColumnOrName, fill_null


def collect_history(value_col: ColumnOrName) -> Column:
    """Aggregate rows into a month-to-value map. Months must be unique within each group."""
    return F.map_from_entries(F.collect_list(F.struct(MONTH, value_col))).alias(HISTORY)


def value_at(offset: int, history_col: str = HISTORY) -> Column:
    """Look up the value `offset` months after the row's month, returning null if it is absent."""
    return F.try_element_at(history_col, F.try_add(MONTH, F.lit(offset)))


def lag_value(lag_months: int) -> Column:
    """Return the value exactly `lag_months` months earlier, or 0 if that month has no sales."""
    return fill_null(value_at(-lag_months), 0.0)


def neighbour_offsets(radius: int, past_only: bool = False) -> list[int]:
    """Return the month offsets within `radius`, excluding the current month."""
    past_offsets = list(range(-radius, 0))
    return past_offsets if past_only else past_offsets + list(range(1, radius + 1))


def neighbour_values(radius: int, past_only: bool = False) -> list[Column]:
    """Return the values of the neighbouring months, with null for missing months."""
    return [value_at(offset) for offset in neighbour_offsets(radius, past_only)]
