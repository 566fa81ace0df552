"""Check that streams match batch results despite out-of-order input and pre/post-commit failures."""

import random
import re
from dataclasses import replace
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.jobs.exports import ExportLanding
from shelfcast.jobs.scoring import LinearForecaster
from shelfcast.plans import streams
from shelfcast.sources.retail import RetailTables
from shelfcast.streaming import quality, totals
from shelfcast.streaming.exports import export_folder_job
from shelfcast.streaming.runner import (
    StreamJob,
    export_stream,
    pairs_stream,
    sales_stream,
)
from shelfcast.streaming.scoring import scoring_job
from tests import datasets
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    stop_before_commit,
)


@pytest.fixture(scope="module")
def batches_dir(tmp_path_factory) -> str:
    """Return a folder with the edge-case sales and pairs, each randomly split into three files."""
    folder = tmp_path_factory.mktemp("batches")
    tables = datasets.make_edge_case_tables()
    for name in ("daily_sales", "forecast_pairs"):
        rows = random.Random(1).sample(tables[name], len(tables[name]))
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir()
        for batch_id, batch_rows in enumerate([rows[:40], rows[40:-9], rows[-9:]]):
            pq.write_table(
                datasets.to_arrow_table(name, batch_rows),
                table_dir / f"{batch_id}.parquet",
            )
    return str(folder)


@pytest.fixture
def sales(spark, batches_dir):
    return sales_stream(spark, batches_dir, files_per_batch=1)


@pytest.fixture
def tables(spark, awkward_dir):
    return RetailTables(spark, awkward_dir)


def run_with_interruptions(job: StreamJob):
    """Run the job, injecting failures before the first batch's commit and after the second's."""

    def handle_then_fail(batch_df, idempotency_key):
        job.handle(batch_df, idempotency_key)
        if idempotency_key.sequence == 1:
            raise RuntimeError("stopped after the commit")

    with stop_before_commit(Path(job.result.root).name):
        job.catch_up()
    with pytest.raises(StreamingQueryException, match="stopped after the commit"):
        replace(job, handle=handle_then_fail).catch_up()
    return job.catch_up()


def test_monthly_totals(sales, awkward_dir, tmp_path):
    result = run_with_interruptions(totals.monthly_totals_job(sales, str(tmp_path)))
    assert_matches_sql(result, streams.STREAM_MONTHLY_TOTALS_SQL, awkward_dir)


def test_panel(sales, awkward_dir, tmp_path):
    result = run_with_interruptions(totals.panel_job(sales, str(tmp_path)))
    assert_matches_sql(result, streams.STREAM_ZERO_FILLED_PANEL_SQL, awkward_dir)


def test_neighbour_forecast(sales, tables, tmp_path):
    result = run_with_interruptions(
        totals.neighbour_forecast_job(sales, tables.pairs, str(tmp_path))
    )
    assert_matches_sql(result, streams.STREAM_NEIGHBOUR_FORECAST_SQL, tables.folder)


def test_empty_stream_yields_default_forecast_for_every_pair(spark, hand_dir, tmp_path):
    pairs = RetailTables(spark, hand_dir).pairs
    empty_stream = sales_stream(spark, str(tmp_path))
    result = totals.neighbour_forecast_job(
        empty_stream, pairs, str(tmp_path)
    ).catch_up()
    assert collect_sorted_rows(result.drop("shop_id", "item_id")) == [
        (n, 0.5, 1) for n in range(6)
    ]


@pytest.mark.parametrize(
    ("kind", "shop", "n_written"),
    [("totals", 1, 1), ("panel", 1, 1), ("panel", 7, 3), ("pairs", 1, 1)],
)
def test_late_sale_writes_only_changed_rows(
    spark, hand_dir, tmp_path, kind, shop, n_written
):
    sales = sales_stream(spark, str(tmp_path))
    output = str(tmp_path / "output")
    job = {
        "totals": totals.monthly_totals_job,
        "panel": totals.panel_job,
        "pairs": partial(
            totals.neighbour_forecast_job, pairs=RetailTables(spark, hand_dir).pairs
        ),
    }[kind](sales, output=output)
    late_rows = [("01.10.2015", 33, shop, 10, 130.0, 1.0, datetime(2015, 12, 1))]
    (input_dir := tmp_path / "daily_sales.parquet").mkdir()
    for batch_id, rows in enumerate(
        [datasets.make_minimal_tables()["daily_sales"], late_rows]
    ):
        version = job.result.table.version()
        pq.write_table(
            datasets.to_arrow_table("daily_sales", rows),
            input_dir / f"{batch_id}.parquet",
        )
        job.catch_up()
    assert job.result.table.read_since(version).count() == n_written


def test_feed_monitor(sales, awkward_dir, tmp_path):
    result = run_with_interruptions(quality.feed_monitor_job(sales, str(tmp_path)))
    assert_matches_sql(result, streams.STREAM_FEED_MONITOR_SQL, awkward_dir)


def test_every_sale_is_clean_or_quarantined_with_reason(sales, tables, tmp_path):
    validated_df = run_with_interruptions(
        quality.enrichment_job(sales, tables, str(tmp_path))
    )
    clean_df = validated_df.filter("verdict = 'clean'").drop("reason", "verdict")
    assert_matches_sql(clean_df, streams.STREAM_ENRICHED_SALES_SQL, tables.folder)
    assert_same_rows(validated_df.select(tables.sales.columns), tables.sales)
    assert {
        row.reason for row in validated_df.filter("verdict = 'quarantined'").collect()
    } == {
        "missing_key",
        "bad_price",
        "missing_count",
        "return",
        "unknown_shop",
        "unknown_item",
        "unknown_category",
    }


def test_scoring_with_saved_forecaster(spark, batches_dir, tables, tmp_path, capsys):
    output = str(tmp_path)
    forecaster = LinearForecaster.fit(tables)
    with stop_before_commit("linear_model"):
        forecaster.save(output)
    with pytest.raises(FileNotFoundError):
        LinearForecaster.load(spark, output)
    forecaster.save(output)

    requests = pairs_stream(spark, batches_dir, files_per_batch=1)
    job = scoring_job(
        requests, LinearForecaster.load(spark, output), tables.items, output
    )
    assert_same_rows(
        run_with_interruptions(job), forecaster.score(tables.pairs, tables.items)
    )

    single_item_pairs = tables.pairs.filter("item_id = 17")
    LinearForecaster.load(spark, output).score(single_item_pairs, tables.items).explain(
        "formatted"
    )
    assert re.search(r"PartitionFilters: .*item_bucket#\d+ = ", capsys.readouterr().out)


def test_export_folder_is_ingested_incrementally(spark, tmp_path):
    # The export files and their malformed lines are synthetic.
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "output")
    input_dir.mkdir()
    job = export_folder_job(
        export_stream(spark, str(input_dir), files_per_batch=1), output
    )
    assert job.catch_up().isEmpty()

    (input_dir / "a.csv").write_text(
        f"{datasets.HEADER}\nx,31,1,10,5,2\n\nx,31,1,,5,\ncut,31\n"
    )
    (input_dir / "b.csv").write_text("date,month,shop\nx,31,1,10,5,2\n")
    assert collect_sorted_rows(run_with_interruptions(job)) == [(1, 31, 2, 2)]

    reordered_header = "shop_id,item_cnt_day,date,item_id,item_price,date_block_num"
    (input_dir / "c.csv").write_text(
        f"{reordered_header}\r\n1,-3,x,10,5,31\r\n2,4,x,10,5,32\r\n,4,x,10,5,32"
    )
    assert collect_sorted_rows(job.catch_up()) == [(1, 31, 3, -1), (2, 32, 1, 4)]
    assert collect_sorted_rows(ExportLanding(spark, output).quarantine()) == [
        ("a.csv", 5, "cut,31", "bad_fields"),
        ("b.csv", 2, "x,31,1,10,5,2", "bad_header"),
    ]
