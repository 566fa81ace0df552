"""Validate submissions against the forecast pairs, and score them against actual sales."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import CELL_KEYS, ID, LABEL, MONTH, PREDICTION, SHOP
from shelfcast.functions.aggregates import rmse
from shelfcast.functions.csv_text import parse_integer, parse_number
from shelfcast.functions.values import fill_null
from shelfcast.operators.joins import union_all
from shelfcast.operators.sales import monthly_totals
from shelfcast.sources.retail import RetailTables
from shelfcast.storage.formats import read_csv
from shelfcast.storage.scratch import materialize

MAX_ERROR_EXAMPLES = 10


class InvalidSubmission(ValueError):
    """Reports validation errors with counts and example ids. `faults` lists every invalid id."""

    def __init__(self, errors_df: DataFrame):
        self.faults = errors_df
        group_keys = [MONTH, "fault"]
        row_num = F.row_number().over(
            Window.partitionBy(group_keys).orderBy(F.length(ID), ID)
        )
        grouped_examples = (
            errors_df.withColumn("place", row_num)
            .filter(F.col("place") <= MAX_ERROR_EXAMPLES)
            .groupBy(group_keys)
        )
        examples_df = grouped_examples.agg(
            F.sort_array(F.collect_list(F.struct("place", ID)))[ID]
        )
        summary = sorted(
            errors_df.groupBy(group_keys)
            .count()
            .join(examples_df, group_keys)
            .collect()
        )
        messages = (
            f"month {month}: {count} {error_type} ({', '.join(ids)})"
            for month, error_type, count, ids in summary
        )
        super().__init__("; ".join(messages))


def _aggregate_lines_by_id(tables: RetailTables, paths: Mapping[int, str]) -> DataFrame:
    """Return the line count and minimum prediction (null if any is invalid) per month and id."""
    submission_dfs = (
        read_csv(tables.spark, path, f"{ID} string, {LABEL} string").withColumn(
            MONTH, F.lit(month)
        )
        for month, path in paths.items()
    )
    # Keep ids as strings so that non-numeric ids can also be reported.
    normalised_id = F.coalesce(
        parse_integer(F.trim(ID), "bigint").cast("string"), ID, F.lit("")
    )
    prediction = parse_number(F.trim(LABEL))
    return (
        union_all(*submission_dfs)
        .groupBy(MONTH, normalised_id.alias(ID))
        .agg(
            F.count("*").alias("n_lines"),
            F.when(F.count(prediction) == F.count("*"), F.min(prediction)).alias(
                PREDICTION
            ),
        )
    )


def load_validated_predictions(
    tables: RetailTables, paths: Mapping[int, str]
) -> DataFrame:
    """Load each pair's prediction for each month. Raise `InvalidSubmission` if validation fails."""
    expected_df = tables.pairs.withColumn(ID, F.col(ID).cast("string"))
    expected_df = expected_df.withColumn(MONTH, F.explode(F.lit(list(paths))))
    joined_df = materialize(
        expected_df.join(_aggregate_lines_by_id(tables, paths), [MONTH, ID], "full")
    )
    error_types = F.array(
        F.when(F.isnull("n_lines"), "missing IDs"),
        F.when(F.col("n_lines") > 1, "repeated IDs"),
        F.when(F.isnull(SHOP), "unknown IDs"),
        F.when(
            F.isnotnull("n_lines") & F.isnull(PREDICTION), "IDs without a finite value"
        ),
    )
    errors_df = joined_df.select(
        MONTH, ID, F.explode(F.array_compact(error_types)).alias("fault")
    )
    if not errors_df.isEmpty():
        raise InvalidSubmission(errors_df)
    return joined_df.select(*CELL_KEYS, PREDICTION)


def score_submissions(tables: RetailTables, paths: Mapping[int, str]) -> DataFrame:
    """Score each month's submission (a file or directory) against that month's clipped totals.

    Pairs without sales count as 0. Returns one row per month and shop, plus an overall row per
    month with a null shop.
    """
    actuals_df = monthly_totals(tables.sales.filter(F.col(MONTH).isin(list(paths))))
    return (
        load_validated_predictions(tables, paths)
        .join(actuals_df, CELL_KEYS, "left")
        .withColumn(LABEL, fill_null(LABEL, 0.0))
        .groupingSets([[MONTH, SHOP], [MONTH]], MONTH, SHOP)
        .agg(
            F.count("*").alias("n_pairs"),
            F.sum(PREDICTION).alias("predicted_units"),
            F.sum(LABEL).alias("actual_units"),
            rmse(PREDICTION, LABEL).alias("rmse"),
        )
    )
