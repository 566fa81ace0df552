"""Tests that the skew-resistant joins return the same rows as a standard join."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.operators.joins import (
    keys_not_null,
    lookup_join,
    salted_join,
    with_group_total,
)
from tests.support import assert_same_rows, spark_settings

KEYS = ["a", "b"]


@pytest.fixture
def facts(spark):
    """Build a skewed table: a third of the rows share a hot key, a third have a partly null key."""
    bucket = F.col("id") % 3
    return spark.range(6000, numPartitions=8).select(
        F.when(bucket == 0, 1).when(bucket == 1, F.col("id") % 500).alias("a"),
        F.when(bucket == 1, F.col("id") % 2).otherwise(1).alias("b"),
        "id",
    )


@pytest.fixture
def lookup(spark):
    rows = [(a, a % 2, f"value {a}") for a in range(400)] + [
        (None, 1, "matches nothing")
    ]
    return spark.createDataFrame(rows, "a bigint, b bigint, value string")


def largest_task_share(df) -> float:
    """Return the fraction of rows in the largest partition.

    The query is replanned with AQE disabled, as AQE would coalesce these small partitions into one.
    """
    with spark_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = df.select("*").rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_small_lookup_join_matches_standard_join(facts, lookup, how):
    assert_same_rows(
        lookup_join(facts, lookup, KEYS, how), facts.join(lookup, KEYS, how)
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_join_matches_standard_join_without_skew(facts, lookup, how):
    assert_same_rows(
        lookup_join(facts, lookup, KEYS, how), facts.join(lookup, KEYS, how)
    )
    assert largest_task_share(facts.join(lookup, KEYS, how)) > 1 / 3
    assert largest_task_share(lookup_join(facts, lookup, KEYS, how)) < 0.1


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_standard_join_without_skew(facts, lookup, how):
    assert_same_rows(
        salted_join(facts, lookup, KEYS, "id", how), facts.join(lookup, KEYS, how)
    )
    with spark_settings(facts.sparkSession, {"spark.sql.shuffle.partitions": "32"}):
        assert largest_task_share(salted_join(facts, lookup, KEYS, "id", how)) < 0.1


@pytest.mark.usefixtures("nothing_is_small")
def test_group_totals_match_window_sum_without_skew(facts):
    window_total = F.when(
        keys_not_null(KEYS), F.sum("id").over(Window.partitionBy(KEYS))
    )
    result_df = with_group_total(facts, KEYS, F.col("id"), "total")
    assert_same_rows(result_df, facts.withColumn("total", window_total))
    assert largest_task_share(result_df) < 0.1
