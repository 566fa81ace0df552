"""Top-k selections that never sort a whole group in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame, keys: list[str], order_by: list[Column], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their 1-based row number in `place`.

    Spark pushes down the row number filter and keeps `k` rows per group in each task before the
    shuffle (for `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`).
    """
    row_number = F.row_number().over(Window.partitionBy(keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def filter_smallest_keys(df: DataFrame, key: str, k: int) -> DataFrame:
    """Return all rows whose `key` is among its `k` smallest distinct values."""
    smallest_keys = df.select(key).distinct().orderBy(key).limit(k)
    return df.join(smallest_keys, key, "left_semi")
