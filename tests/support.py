"""Helpers for comparing Spark results with DuckDB results and expected rows."""

import os
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfcast.storage import files
from tests.datasets import SCHEMAS


def local_session(checkpoint_dir: str) -> SparkSession:
    """Return a local session in a time zone far from UTC to catch time-zone-dependent results."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Apia")
        .config("spark.driver.memory", "4g")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def stop_before_commit(table_name: str) -> Iterator[None]:
    """Inject a failure after the enclosed job writes a table's files but before it commits them."""
    original_publish = files.publish_text

    def publish_or_fail(spark: SparkSession, path: str, text: str) -> None:
        if f"/{table_name}/_commits/" in path:
            raise RuntimeError("stopped before the commit")
        original_publish(spark, path, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "publish_text", publish_or_fail)
        with pytest.raises(Exception, match="stopped before the commit"):
            yield


def read_csv_folder(folder: str) -> pd.DataFrame:
    return pd.concat(pd.read_csv(path) for path in sorted(Path(folder).glob("*.csv")))


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def get_reference_sql(query: Callable) -> str | None:
    """Return the reference DuckDB SQL defined in the query's module, or None if there is none."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(source)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(selected_df.columns).collect()]


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so that rounding errors do not misalign compared rows."""
    sort_keys = sorted(
        (column for column in table.schema if not pa.types.is_list(column.type)),
        key=lambda column: pa.types.is_floating(column.type),
    )
    return table.sort_by([(column.name, "ascending") for column in sort_keys])


def _normalise_type(data_type: pa.DataType) -> object:
    return [data_type.value_type] if pa.types.is_list(data_type) else data_type


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(c.name, _normalise_type(c.type)) for c in actual.schema] == [
        (c.name, _normalise_type(c.type)) for c in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert pc.is_null(actual_col).equals(
                pc.is_null(expected_col)
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.cast(expected_col.type).equals(
                expected_col
            ), f"values differ in {name}"


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    assert_same_rows(actual, run_sql(statement, data_dir))
