"""Missing-value handling, clipping and row-wise means over a small number of columns."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.settings import MAX_LABEL, MIN_LABEL

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_missing(col: ColumnOrName) -> Column:
    """Return whether the value is null or NaN."""
    return F.isnull(col) | F.isnan(col)


def nan_to_null(col: ColumnOrName) -> Column:
    return F.nanvl(col, F.lit(None).cast("double"))


def fill_null(col: ColumnOrName, default: float | None) -> Column:
    """Replace nulls with `default`."""
    return F.coalesce(col, F.lit(default))


def clip(col: ColumnOrName, low: float = MIN_LABEL, high: float = MAX_LABEL) -> Column:
    """Clamp to [low, high]. Preserves nulls, unlike `least` and `greatest`."""
    col = as_column(col)
    return F.when(col < low, low).when(col > high, high).otherwise(col)


def count_non_null(cols: Sequence[Column]) -> Column:
    """Return the row-wise count of non-null values."""
    return reduce(add, (col.isNotNull().cast("int") for col in cols))


def mean_non_null(cols: Sequence[Column]) -> Column:
    """Return the row-wise mean of non-null values, or null if all are null."""
    total = reduce(add, (fill_null(col, 0.0) for col in cols))
    return F.try_divide(total, count_non_null(cols))
