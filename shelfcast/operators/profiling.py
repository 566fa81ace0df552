"""Column profiling: missing value counts and summary statistics with exact quartiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import explode_rows, squared_error
from shelfcast.functions.values import is_missing
from shelfcast.operators.joins import union_all
from shelfcast.storage.scratch import materialize, create_small_dataframe

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# Range buckets per column. An exact quartile sorts only its bucket, about 1 / N_RANGES of the data.
N_RANGES = 512


def count_missing_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Count the null or NaN values in every column of the given tables."""

    def audit_table(name: str, table: DataFrame) -> DataFrame:
        return table.select(
            explode_rows(
                {
                    "table_name": name,
                    "column_name": column,
                    "n_rows": F.count("*"),
                    "n_missing": F.count_if(
                        is_missing(column)
                        if dtype in ("float", "double")
                        else F.isnull(column)
                    ),
                }
                for column, dtype in table.dtypes
            )
        )

    audits = union_all(*(audit_table(name, table) for name, table in tables.items()))
    return audits.withColumn("has_missing", F.col("n_missing") > 0)


def approximate_quartiles(value: Column, accuracy: int) -> dict[str, Column]:
    """Return aggregates for the three quartiles, with relative rank error at most 1 / accuracy."""
    percentiles = F.percentile_approx(value, list(QUARTILES.values()), accuracy)
    return {name: percentiles[index] for index, name in enumerate(QUARTILES)}


def approximate_bucket_boundaries(value: str, n_ranges: int) -> Column:
    """Aggregate a column to the sorted boundaries of at most `n_ranges` similarly sized buckets."""
    fractions = ", ".join(f"{step} / {n_ranges}" for step in range(1, n_ranges))
    return F.array_distinct(
        F.percentile_approx(value, F.expr(f"array({fractions})"), 100_000)
    )


def _find_bucket_index(boundaries: Column, value: Column) -> Column:
    """Count the sorted boundaries below `value` using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, index + step - 1) < value, index + step
        ).otherwise(index)

    steps = [2**power for power in reversed(range(N_RANGES.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def assign_range_buckets(
    counts: DataFrame, columns: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Summarise each column and assign its distinct values to range buckets of similar size.

    The boundaries are approximate, so they are collected first: a recomputed task must see the
    same ones.
    """
    stats = counts.groupBy("column_name").agg(
        F.sum("weight"),
        F.sum(F.col("value") * F.col("weight")) / F.sum("weight"),
        F.min("value"),
        F.max("value"),
        approximate_bucket_boundaries("value", N_RANGES),
    )
    stats_by_column = {row.column_name: row for row in stats.collect()}
    summary = create_small_dataframe(
        counts.sparkSession,
        [
            stats_by_column.get(column, (column, 0, None, None, None, None))
            for column in columns
        ],
        "column_name string, n bigint, mean double, min_value double, max_value double, "
        "borders array<double>",
    )
    bucket_index = _find_bucket_index(F.col("borders"), F.col("value"))
    bucketed = counts.join(F.broadcast(summary), "column_name").withColumn(
        "range", bucket_index
    )
    return summary.drop("borders"), bucketed.drop("borders")


def describe_weighted(df: DataFrame, columns: list[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact interpolated quartiles per column.

    `df` has `column_name`, `value` and `weight`; a value's weights sum to its row count. Spark's
    exact `percentile` collects a column's distinct values in one task. Here they are split into
    range buckets, and the cumulative weights identify the few buckets that contain a quartile.
    """
    counts = df.groupBy(
        "column_name", F.col("value").cast("double").alias("value")
    ).agg(F.sum("weight").alias("weight"))
    summary, bucketed = assign_range_buckets(
        materialize(counts.filter(F.col("weight") > 0)), columns
    )
    positions = {
        name: fraction * (F.col("n") - 1) for name, fraction in QUARTILES.items()
    }

    def cumulative_weight(partition_cols: list[str], order_col: str) -> Column:
        return F.sum("weight").over(
            Window.partitionBy(partition_cols).orderBy(order_col)
        )

    bucket_keys = ["column_name", "n", "range"]
    contains_quartile = F.exists(
        F.array(*positions.values()),
        lambda position: (position > F.col("start") - 1) & (position < F.col("end")),
    )
    sum_of_squares = F.sum(F.col("weight") * squared_error("value", "mean"))
    variance = F.try_divide(
        F.sum("deviations").over(Window.partitionBy("column_name")), F.col("n") - 1
    )
    quartile_buckets = (
        bucketed.groupBy(bucket_keys)
        .agg(F.sum("weight").alias("weight"), sum_of_squares.alias("deviations"))
        .withColumns(
            {
                "end": cumulative_weight(["column_name"], "range"),
                "std": F.sqrt(variance),
            }
        )
        .withColumn("start", F.col("end") - F.col("weight"))
        .filter(contains_quartile)
        .select(*bucket_keys, "start", "std")
    )

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("end") > position, F.col("value")))

    def interpolate(position: Column) -> Column:
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (position - F.floor(position)) * (upper - lower)

    # A quartile spans at most two buckets, so at most six buckets per column are broadcast.
    quartiles = (
        bucketed.join(F.broadcast(quartile_buckets), bucket_keys)
        .withColumn("end", F.col("start") + cumulative_weight(bucket_keys, "value"))
        .groupBy("column_name", "n", "std")
        .agg(
            *(interpolate(position).alias(name) for name, position in positions.items())
        )
    )
    return summary.join(quartiles, ["column_name", "n"], "left").select(
        "column_name", "n", "mean", "std", "min_value", *QUARTILES, "max_value"
    )
