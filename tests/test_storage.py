from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfcast.operators import merge
from shelfcast.operators.merge import upsert
from shelfcast.storage import files
from shelfcast.storage.formats import CSV
from shelfcast.storage.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_folder,
)
from shelfcast.storage.table import IdempotencyKey, Table
from tests.support import collect_sorted_rows, stop_before_commit

SCHEMA = "month int, name string"


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def table(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path / "a table"), SCHEMA, partition_by="month")
    table.replace(frame((-1, "a"), (2, "b")))
    return table


def test_reading_table_without_commits_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path), SCHEMA).read()


def test_version_equals_commit_count(spark, tmp_path):
    (tmp_path / "_commits").mkdir()
    for version in range(1, 19):
        (tmp_path / "_commits" / f"{version:06d}.json").touch()
        assert Table(spark, str(tmp_path), SCHEMA).version() == version


def test_replace_overwrites_rows_with_snapshot_isolation(table, frame):
    snapshot_df = table.read()
    table.replace(frame((2, "c")))
    assert collect_sorted_rows(table.read()) == [(2, "c")]
    assert collect_sorted_rows(snapshot_df) == [(-1, "a"), (2, "b")]


def test_replace_partitions_does_not_rewrite_other_partitions(table, frame):
    original_files = table.read([-1]).inputFiles()
    table.replace_partitions(frame((2, "c"), (3, "d")))
    assert collect_sorted_rows(table.read()) == [(-1, "a"), (2, "c"), (3, "d")]
    assert table.read([-1]).inputFiles() == original_files
    assert table.partitions_since(1) == {"2", "3"}


def test_appended_rows_can_be_read_incrementally(table, frame):
    table.append(frame((2, "c")))
    assert collect_sorted_rows(table.read([2])) == [(2, "b"), (2, "c")]
    assert collect_sorted_rows(table.read_since(1)) == [(2, "c")]


def test_failed_write_leaves_table_unchanged(table, frame):
    failing_df = frame((2, "c")).withColumn("name", F.raise_error(F.col("name")))
    with pytest.raises(PySparkException):
        table.replace(failing_df, IdempotencyKey("delivery"))
    assert collect_sorted_rows(table.read()) == [(-1, "a"), (2, "b")]
    assert not table.has(IdempotencyKey("delivery"))


def test_idempotency_keys_persist_until_table_is_replaced(table, frame):
    table.append(frame((2, "c")), IdempotencyKey("stream", 4))
    table.append(frame((2, "d")), IdempotencyKey("delivery"))
    assert [table.has(IdempotencyKey("stream", n)) for n in (3, 4, 5)] == [
        True,
        True,
        False,
    ]
    table.replace(frame((2, "e")))
    assert table.progress("stream") is None


def test_unused_folders_lists_only_superseded_folders(table, frame):
    first_version_dir = str(Path(table.folders()[0]).parent)
    table.replace_partitions(frame((2, "c")))
    assert table.unused_folders() == []
    table.replace_partitions(frame((-1, "d")))
    assert table.unused_folders() == [first_version_dir]
    assert Path(first_version_dir).exists()


def test_upsert_inserts_and_updates_idempotently(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path), SCHEMA)
    assert upsert(
        table, frame((1, "a"), (2, "b")), ["month"], IdempotencyKey("stream", 0)
    )
    assert upsert(
        table, frame((2, "c"), (3, "d")), ["month"], IdempotencyKey("stream", 1)
    )
    assert not upsert(table, frame((2, "b")), ["month"], IdempotencyKey("stream", 0))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "c"), (3, "d")]


def test_published_file_is_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "commit.json")
    files.publish_text(spark, path, "первый")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, path, "second")
    assert files.read_text(spark, path) == "первый"


def test_materialize_writes_to_checkpoint_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        get_checkpoint_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    before = create_scratch_folder(spark)
    with scratch_scope():
        inside = create_scratch_folder(spark)
    after = create_scratch_folder(spark)
    assert [files.exists(spark, path) for path in (before, inside, after)] == [
        True,
        False,
        True,
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_direct_parquet_read_of_multiple_versions_raises(spark, table, frame):
    table.replace(frame((2, "c")))
    with pytest.raises(Exception, match="CONFLICTING_DIRECTORY_STRUCTURES"):
        spark.read.parquet(table.root)


@pytest.mark.parametrize("partition_by", [None, "month"])
def test_export_exposes_single_version_after_interrupted_write(
    spark, tmp_path, frame, partition_by
):
    export = Table(spark, f"{tmp_path}/export", SCHEMA, partition_by, CSV)
    export.replace(frame((1, "a")))
    with stop_before_commit("export"):
        export.replace(frame((1, "b")))
    assert collect_sorted_rows(export.read()) == [(1, "a")]
    assert spark.read.csv(export.root, header=True).count() == 1

    export.replace(frame((1, "c")))
    assert collect_sorted_rows(spark.read.csv(export.root, header=True), "name") == [
        ("c",)
    ]
    assert len(export.unused_folders()) == 2


def test_ledger_compacts_small_deltas_without_rewriting_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merge, "MAX_PARTS", 3)
    ledger = merge.Ledger.of_latest(
        Table(spark, str(tmp_path), "id long, value long"), ["id"]
    )
    ledger.add(
        spark.range(50_000).withColumn("value", F.xxhash64("id")),
        IdempotencyKey("stream", 0),
    )
    (base_part,) = ledger.table.parts()
    for batch_id in range(1, 6):
        delta_df = spark.range(batch_id, batch_id + 2, numPartitions=1).withColumn(
            "value", F.lit(batch_id)
        )
        ledger.add(delta_df, IdempotencyKey("stream", batch_id))
    assert ledger.table.parts()[0] == base_part
    assert len(ledger.table.parts()) <= 3

    expected = [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 5)]
    for df in (ledger.read(), ledger.compact().read()):
        assert (
            collect_sorted_rows(df.filter("id BETWEEN 1 AND 6"), "id", "value")
            == expected
        )
        assert df.count() == 50_000


def test_multi_partition_compaction_keeps_latest_row_per_key(spark, tmp_path, frame):
    ledger = merge.Ledger.of_latest(
        Table(spark, str(tmp_path), SCHEMA, "month"), ["month"]
    )
    for batch_id, rows in enumerate(
        [[(1, "z"), (2, "z"), (3, "z")], [(1, "a")], [(2, "b")]]
    ):
        ledger.add(frame(*rows), IdempotencyKey("stream", batch_id))
    assert len(ledger.compact().parts()) == 3
    assert collect_sorted_rows(ledger.read()) == [(1, "a"), (2, "b"), (3, "z")]
