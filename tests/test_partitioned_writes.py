"""Partitioned writes must not require a task to buffer all of its rows."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelfcast.storage import table
from shelfcast.storage.table import Table
from tests.support import assert_same_rows


def get_last_write_plan(spark: SparkSession, folder: str) -> str:
    """Return the physical plan of the most recent write to `folder`."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    latest_first = (executions.apply(n) for n in reversed(range(executions.size())))
    plans = (execution.physicalPlanDescription() for execution in latest_first)
    return next(plan for plan in plans if "WriteFiles" in plan and folder in plan)


def test_partitioned_write_avoids_sort(spark, tmp_path):
    df = spark.range(1000, numPartitions=2).withColumn("part", F.col("id") % 23)
    target_table = Table(spark, str(tmp_path), "id long, part long", "part")
    target_table.replace(df)
    assert "Sort" not in get_last_write_plan(spark, target_table.root)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    assert_same_rows(target_table.read(), df)


def test_write_preserves_rows_when_partitions_exceed_max_open_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table, "MAX_OPEN_FILES", 3)
    df = spark.range(100, numPartitions=2).withColumn("part", F.col("id") % 7)
    target_table = Table(spark, str(tmp_path), "id long, part long", "part")
    target_table.replace(df)
    assert_same_rows(target_table.read(), df)
