"""Aggregate expressions shared across reports."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.values import ColumnOrName, as_column, nan_to_null, fill_null


def sum_or_zero(col: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return fill_null(F.sum(col), 0)


def net_units(units: ColumnOrName) -> Column:
    """Sum units sold net of returns, ignoring null and NaN."""
    return sum_or_zero(nan_to_null(units))


def share(condition: Column) -> Column:
    """Return the fraction of rows that satisfy the condition."""
    return F.avg(condition.cast("double"))


def squared_error(prediction: ColumnOrName, actual: ColumnOrName) -> Column:
    error = as_column(prediction) - as_column(actual)
    return error * error


def rmse(prediction: ColumnOrName, actual: ColumnOrName) -> Column:
    """Return the root mean squared error."""
    return F.sqrt(F.avg(squared_error(prediction, actual)))


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Unpivot a wide row into one row per mapping of output names to columns or literals."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    ]
    return F.inline(F.array(*structs))
