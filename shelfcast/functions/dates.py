"""Sale date and month number expressions, all independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.columns import MONTH, RECEIVED_AT
from shelfcast.functions.values import ColumnOrName, as_column
from shelfcast.settings import BASE_YEAR

_DAY_MONTH_YEAR = r"\A[0-9]{1,2}\.[0-9]{1,2}\.(?!0000)[0-9]{4}\z"


def parse_sale_date(text: ColumnOrName) -> Column:
    """Parse a day.month.year date, returning null for other formats and invalid dates."""
    day = F.substring_index(text, ".", 1)
    month = F.substring_index(F.substring_index(text, ".", 2), ".", -1)
    year = F.substring_index(text, ".", -1)
    date = F.concat_ws("-", year, month, day).try_cast("date")
    return F.when(as_column(text).rlike(_DAY_MONTH_YEAR), date)


def month_number(date: ColumnOrName, base_year: int = BASE_YEAR) -> Column:
    """Return the number of months since January of the base year."""
    return (F.year(date) - base_year) * 12 + F.month(date) - 1


def received_before(cutoff: datetime) -> Column:
    """Return whether a row arrived before `cutoff`, given in head office local time."""
    return F.col(RECEIVED_AT) < F.lit(cutoff.isoformat()).cast("timestamp_ntz")


def is_late() -> Column:
    """Return whether a row arrived after month end, with a day's grace for overnight arrivals."""
    return month_number(F.date_sub(F.col(RECEIVED_AT).cast("date"), 1)) > F.col(MONTH)
