"""Strict parsing of fields and numbers in raw CSV lines.

Spark's CSV parser repairs malformed quoting, and its casts accept text such as `1d` or `NaN`. Till
exports need strict parsing so that malformed lines can be detected and quarantined.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_INTEGER = r"\A[+-]?[0-9]++\z"
_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE), raw_fields
    )


def field_text(field: Column) -> Column:
    """Unquote and trim a field, returning null if the result is empty."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(
        F.trim(F.when(field.startswith('"'), unquoted).otherwise(field)), F.lit("")
    )


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse an integer in ASCII digits, returning null if it is invalid or overflows `sql_type`."""
    return F.when(text.rlike(_INTEGER), text.try_cast(sql_type))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number in ASCII digits, returning null for any other text."""
    number = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)
