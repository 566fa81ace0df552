"""Micro-batches run in a separate Spark session, which must also avoid sorting on write."""

import re

import pytest

from shelfcast.operators import tasks
from shelfcast.sources.retail import RetailTables
from shelfcast.streaming.quality import enrichment_job
from shelfcast.streaming.runner import sales_stream
from tests.test_partitioned_writes import get_last_write_plan


def test_clean_and_quarantined_sales_are_partitioned_without_sort(
    spark, hand_dir, tmp_path
):
    tables = RetailTables(spark, hand_dir)
    job = enrichment_job(sales_stream(spark, hand_dir), tables, str(tmp_path))
    assert job.catch_up().count() == tables.sales.count()
    assert "Sort" not in get_last_write_plan(spark, job.result.root)


@pytest.mark.usefixtures("nothing_is_small")
def test_large_catalogue_join_uses_bounded_partitions_without_sort(
    spark, hand_dir, tmp_path, monkeypatch
):
    catalogue_path = str(tmp_path / "items.parquet")
    items = spark.range(130).selectExpr(
        "id item_id", "'item' item_name", "1L item_category_id"
    )
    items.write.parquet(catalogue_path)
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 2)
    tables = RetailTables(spark, hand_dir, {"item_catalog": catalogue_path})
    job = enrichment_job(sales_stream(spark, hand_dir), tables, str(tmp_path))
    assert job.catch_up().count() == tables.sales.count()
    plan = get_last_write_plan(spark, job.result.root)
    assert "Sort" not in plan
    assert re.search(
        rf"hashpartitioning\(item_id\S*, {tasks.estimate_num_tasks(items)}\)", plan
    )
