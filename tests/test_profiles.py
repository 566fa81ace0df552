"""Check that exact quartiles match NumPy and approximate statistics stay within error bounds."""

import numpy as np
import pytest

from shelfcast.columns import CELL_KEYS, ITEM, MONTH, PAIR_KEYS, PRICE, SHOP, UNITS
from shelfcast.operators import profiling
from shelfcast.plans import prices, profiles
from tests.support import assert_same_rows, run_sql, get_test_data_dir


@pytest.fixture(params=["typical", "awkward"])
def folder(request, awkward_dir):
    return get_test_data_dir("sf0.1") if request.param == "typical" else awkward_dir


@pytest.fixture
def sales(folder):
    return run_sql("FROM daily_sales", folder).to_pandas()


def assert_near_quartiles(row, values: np.ndarray, rank_error: float) -> None:
    tolerance = rank_error * len(values) + 1
    for name, fraction in profiling.QUARTILES.items():
        min_rank = (values < row[name]).sum() + 1
        max_rank = (values <= row[name]).sum()
        assert min_rank <= max_rank, "the quartile is not one of the values"
        assert min_rank - tolerance <= fraction * len(values) <= max_rank + tolerance


@pytest.mark.parametrize("n_ranges", [2, 7, 512])
def test_describe_weighted_returns_exact_statistics(spark, monkeypatch, n_ranges):
    monkeypatch.setattr(profiling, "N_RANGES", n_ranges)
    rng = np.random.default_rng(n_ranges)
    columns = {
        f"{size} values up to weight {max_weight}": (
            rng.integers(-50, 50, size) ** 3 + 2.0**40,
            rng.integers(1, max_weight + 1, size),
        )
        for size in (2, 3, 4, 5, 6, 40, 3000)
        for max_weight in (1, 9)
    }
    rows = [
        (name, float(value), int(weight))
        for name, column in columns.items()
        for value, weight in zip(*column, strict=True)
    ]
    weighted_df = spark.createDataFrame(
        [*rows, ("one", 5.0, 1)], ["column_name", "value", "weight"]
    )
    summary_df = profiling.describe_weighted(weighted_df, [*columns, "one", "none"])
    actual = {row[0]: row[1:] for row in summary_df.collect()}

    assert actual["none"] == (0, *[None] * 7)
    assert actual["one"] == (1, 5, None, 5, 5, 5, 5, 5)
    for name, column in columns.items():
        values = np.repeat(*column)
        assert actual[name][:3] == pytest.approx(
            (len(values), values.mean(), values.std(ddof=1))
        )
        assert actual[name][3:] == tuple(np.quantile(values, [0, 0.25, 0.5, 0.75, 1]))


def test_approx_describe_sales(spark, folder, sales):
    result = profiles.approx_describe_sales(spark, folder).collect()
    assert len(result) == 2 * sales[MONTH].nunique()
    for row in result:
        values = sales.loc[sales[MONTH] == row[MONTH], row.column_name].dropna()
        exact = len(values), values.mean(), values.std(), values.min(), values.max()
        assert (
            row.n,
            row.mean,
            row.std,
            row.min_value,
            row.max_value,
        ) == pytest.approx(exact)
        assert_near_quartiles(row, values.to_numpy(), 0.001)


def test_approx_item_price_quartiles(spark, folder, sales):
    valid_sales = sales.dropna(subset=CELL_KEYS).query(f"{PRICE} > 0 and {UNITS} >= 0")
    result = {
        row[ITEM]: row
        for row in prices.approx_item_price_quartiles(spark, folder).collect()
    }
    assert set(result) == set(valid_sales[ITEM])
    for item, values in valid_sales.groupby(ITEM)[PRICE]:
        row = result[item]
        assert (row.n, row.min_price, row.max_price) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert_near_quartiles(row, values.to_numpy(), 0.01)


def test_approx_panel_size(spark, folder, sales):
    result = {
        row[MONTH]: row for row in profiles.approx_panel_size(spark, folder).collect()
    }
    for month, rows in sales.dropna(subset=CELL_KEYS).groupby(MONTH):
        row = result.pop(month)
        exact = (
            rows[SHOP].nunique(),
            rows[ITEM].nunique(),
            len(rows.drop_duplicates(PAIR_KEYS)),
        )
        assert (row.n_shops, row.n_items, row.n_series) == pytest.approx(
            exact, rel=0.05, abs=2
        )
        assert (row.n_rows, row.panel_rows) == (len(rows), row.n_shops * row.n_items)
    assert not result


def test_duplicate_rows_do_not_change_panel_size_estimates(spark, tmp_path):
    original_dir = get_test_data_dir("sf0.1")
    sales = spark.read.parquet(f"{original_dir}/daily_sales.parquet")
    sales.union(sales).repartition(5).write.parquet(f"{tmp_path}/daily_sales.parquet")
    estimates = (
        profiles.approx_panel_size(spark, data_dir)
        for data_dir in (original_dir, str(tmp_path))
    )
    assert_same_rows(*(df.drop("n_rows") for df in estimates))
