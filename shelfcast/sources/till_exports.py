"""Parsing of raw till exports: CSV files with varying column order, quoting and malformed lines.

Parsing operates on a DataFrame of `file_name`, `line_no` and `line_text`. Only headers are grouped
by file; data lines are not, so one very large file can be parsed by many tasks in parallel.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import ITEM, MONTH, PRICE, SALE_DATE, SHOP, UNITS
from shelfcast.functions.csv_text import (
    field_text,
    parse_integer,
    parse_number,
    split_fields,
)
from shelfcast.operators.joins import lookup_join
from shelfcast.storage.formats import CSV
from shelfcast.storage.scratch import materialize

NUMERIC_COLUMNS = [MONTH, SHOP, ITEM, PRICE, UNITS]
EXPORT_COLUMNS = [SALE_DATE, *NUMERIC_COLUMNS]
LINE_COLUMNS = ["file_name", "line_no", "line_text"]

# The parse outcome column and its possible values.
OUTCOME = "outcome"
HEADER = "header"
BLANK = "blank"
LOADED = "loaded"
REJECTED = "rejected"


def with_file_metadata(lines: DataFrame) -> DataFrame:
    """Add the file name and split offset to each row of a batch or streaming text source."""
    return lines.select(
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.col("value").alias("line_text"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Assign 1-based, per-file line numbers to the output of `with_file_metadata`.

    Each split is read in order by one task, so a line's number is its position in the split plus
    the line count of the file's earlier splits. This avoids sorting the file. Row ids are
    materialized first, because a second scan might produce different splits.
    """
    split_keys = ["file_name", "file_block_start"]
    indexed_lines = materialize(
        lines.withColumn("place", F.monotonically_increasing_id())
    )
    window = Window.partitionBy("file_name").orderBy("file_block_start")
    offsets = (
        indexed_lines.groupBy(split_keys)
        .agg(F.count("*").alias("n_lines"), F.max("place").alias("last_place"))
        .select(
            *split_keys,
            (F.sum("n_lines").over(window) - F.col("last_place")).alias("shift"),
        )
    )
    return (
        lookup_join(indexed_lines, materialize(offsets), split_keys)
        .withColumn("line_no", F.col("place") + F.col("shift"))
        .select(LINE_COLUMNS)
    )


def _column_positions(lines: DataFrame) -> DataFrame:
    """Return the column positions of each file whose header has exactly the expected columns."""
    expected = [CSV.stored_name(column) for column in EXPORT_COLUMNS]
    header_names = F.transform(split_fields(F.min("line_text")), field_text)
    positions = F.array(
        *(F.array_position("names", name).cast("int") for name in expected)
    )
    return (
        lines.filter(F.col("line_no") == 1)
        .groupBy("file_name")
        .agg(header_names.alias("names"))
        .filter(F.sort_array("names") == F.lit(sorted(expected)))
        .select("file_name", positions.alias("positions"))
    )


def extract_fields(lines: DataFrame) -> DataFrame:
    """Extract each column as a string using the file's header; add `header_ok` and `well_formed`.

    The extracted values are only valid when both flags are true.
    """
    tokenized = lookup_join(lines, _column_positions(lines), ["file_name"]).withColumn(
        "fields", split_fields(F.col("line_text"))
    )
    return tokenized.select(
        *LINE_COLUMNS,
        F.col("positions").isNotNull().alias("header_ok"),
        F.array_size("fields").eqNullSafe(len(EXPORT_COLUMNS)).alias("well_formed"),
        *(
            field_text(F.try_element_at("fields", F.col("positions")[index])).alias(
                column
            )
            for index, column in enumerate(EXPORT_COLUMNS)
        ),
    )


def _parse_column(column: str) -> Column:
    if column in (PRICE, UNITS):
        return parse_number(F.col(column))
    return parse_integer(F.col(column), "int" if column == MONTH else "bigint")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed values where possible, an `outcome` and any rejection `reason`."""
    parsed = extract_fields(lines).withColumns(
        {f"typed_{c}": _parse_column(c) for c in NUMERIC_COLUMNS}
    )

    rejection_reason = (
        F.when(~F.col("header_ok"), "bad_header")
        .when(~F.col("well_formed"), "bad_fields")
        .when(F.col(MONTH) == F.lit(MONTH), "repeated_header")
    )
    for column in NUMERIC_COLUMNS:
        parse_failed = F.col(column).isNotNull() & F.col(f"typed_{column}").isNull()
        rejection_reason = rejection_reason.when(parse_failed, f"bad_{column}")
    outcome = (
        F.when(F.col("line_no") <= 1, HEADER)
        .when(F.isnull("line_text") | (F.trim("line_text") == ""), BLANK)
        .when(F.isnull("fault"), LOADED)
        .otherwise(REJECTED)
    )
    return (
        parsed.withColumn("fault", rejection_reason)
        .withColumn(OUTCOME, outcome)
        .select(
            *LINE_COLUMNS,
            "header_ok",
            OUTCOME,
            F.when(F.col(OUTCOME) == REJECTED, F.col("fault")).alias("reason"),
            SALE_DATE,
            *(F.col(f"typed_{column}").alias(column) for column in NUMERIC_COLUMNS),
        )
    )
