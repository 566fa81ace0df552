"""Monthly sales time series by shop, item and category.

Like the training samples, these use only valid rows with a known shop, item and category.
Returns are dropped rather than subtracted, totals are not clipped, and empty months are omitted.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import CATEGORY, ITEM, MONTH, SHOP, UNITS
from shelfcast.functions.aggregates import explode_rows
from shelfcast.functions.history import lag_value
from shelfcast.operators.dimensions import (
    items_with_known_category,
    filter_known_keys,
    filter_by_dimension,
)
from shelfcast.operators.joins import is_broadcastable
from shelfcast.operators.ranking import filter_smallest_keys
from shelfcast.operators.sales import monthly_valid_sales, filter_valid_sales
from shelfcast.operators.series import with_history
from shelfcast.plans.shared_sql import CLEAN_SALES_CTE
from shelfcast.sources.retail import RetailTables

_SERIES_KEYS = ["level", "key_value"]

_LEVELS_CTE = f"""{CLEAN_SALES_CTE},
levels AS (
    SELECT level, key_value, date_block_num, sum(item_cnt_day) AS units
    FROM (UNPIVOT clean ON shop_id AS shop, item_id AS item, item_category_id AS category
        INTO NAME level VALUE key_value)
    GROUP BY ALL)"""


def item_units(tables: RetailTables, *aggregates: Column) -> DataFrame:
    """Sum `units` by item and month, then join the category. Aggregating first avoids join skew."""
    return (
        filter_by_dimension(filter_valid_sales(tables.sales), tables.shops, SHOP)
        .groupBy(ITEM, MONTH)
        .agg(F.sum(UNITS).alias("units"), *aggregates)
        .join(items_with_known_category(tables.items, tables.categories), ITEM)
    )


def _clean_units(tables: RetailTables) -> DataFrame:
    """Return valid sales with known keys, pre-aggregated if the catalogue cannot be broadcast."""
    can_broadcast = is_broadcastable(tables.items)
    sales = (
        filter_valid_sales(tables.sales)
        if can_broadcast
        else monthly_valid_sales(tables.sales)
    )
    return filter_known_keys(
        sales, tables.items, tables.shops, tables.categories, can_broadcast
    )


def _units_by_level(tables: RetailTables) -> DataFrame:
    """Aggregate monthly units at the shop, item and category levels in a single scan."""
    sales = _clean_units(tables)
    levels = {"shop": SHOP, "item": ITEM, "category": CATEGORY}
    keys = explode_rows(
        {"level": level, "key_value": F.col(key)} for level, key in levels.items()
    )
    return (
        sales.select(keys, MONTH, UNITS)
        .groupBy(*_SERIES_KEYS, MONTH)
        .agg(F.sum(UNITS).alias("units"))
    )


def shop_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold by shop and month."""
    sales = _clean_units(RetailTables(spark, data_dir))
    return sales.groupBy(SHOP, MONTH).agg(F.sum(UNITS).alias("units"))


SHOP_MONTHLY_SERIES_SQL = f"""
WITH {CLEAN_SALES_CTE} SELECT shop_id, date_block_num, sum(item_cnt_day) AS units FROM clean GROUP BY ALL"""


def category_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold by category and month."""
    item_totals = item_units(RetailTables(spark, data_dir))
    return item_totals.groupBy(CATEGORY, MONTH).agg(F.sum("units").alias("units"))


CATEGORY_MONTHLY_SERIES_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT item_category_id, date_block_num, sum(item_cnt_day) AS units FROM clean GROUP BY ALL"""


def item_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and the distinct shop count by item and month."""
    item_totals = item_units(
        RetailTables(spark, data_dir), F.count_distinct(SHOP).alias("n_shops")
    )
    return item_totals.select(ITEM, MONTH, "units", "n_shops")


ITEM_MONTHLY_SERIES_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT item_id, date_block_num, sum(item_cnt_day) AS units, count(DISTINCT shop_id) AS n_shops
FROM clean GROUP BY ALL"""


def first_items_monthly_series(
    spark: SparkSession, data_dir: str, n_items: int = 99
) -> DataFrame:
    """Return the series for the `n_items` smallest item ids, as a preview that fits one chart."""
    item_totals = item_units(RetailTables(spark, data_dir))
    return filter_smallest_keys(item_totals, ITEM, n_items).select(ITEM, MONTH, "units")


FIRST_ITEMS_MONTHLY_SERIES_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT item_id, date_block_num, sum(item_cnt_day) AS units FROM clean
WHERE item_id IN (SELECT DISTINCT item_id FROM clean ORDER BY item_id LIMIT 99)
GROUP BY ALL"""


def ordered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each shop, item and category series into one row of arrays sorted by month."""
    points = F.sort_array(F.collect_list(F.struct(MONTH, "units")))
    return (
        _units_by_level(RetailTables(spark, data_dir))
        .groupBy(_SERIES_KEYS)
        .agg(points[MONTH].alias("months"), points["units"].alias("units"))
    )


ORDERED_SERIES_SQL = f"""
WITH {_LEVELS_CTE}
SELECT level, key_value, list(date_block_num ORDER BY date_block_num) AS months,
    list(units ORDER BY date_block_num) AS units
FROM levels GROUP BY ALL"""


def series_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series with its lagged units and month-over-month and year-over-year ratios."""
    series = with_history(
        _units_by_level(RetailTables(spark, data_dir)), _SERIES_KEYS, "units"
    )
    return series.select(
        *_SERIES_KEYS,
        MONTH,
        "units",
        lag_value(1).alias("units_lag_1"),
        lag_value(12).alias("units_lag_12"),
        F.try_divide("units", lag_value(1)).alias("month_ratio"),
        F.try_divide("units", lag_value(12)).alias("year_ratio"),
    )


SERIES_GROWTH_SQL = f"""
WITH {_LEVELS_CTE},
lagged AS (
    SELECT *,
        coalesce(sum(units) OVER (series RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING), 0)
            AS units_lag_1,
        coalesce(sum(units) OVER (series RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING), 0)
            AS units_lag_12
    FROM levels WINDOW series AS (PARTITION BY level, key_value ORDER BY date_block_num))
SELECT *, units / nullif(units_lag_1, 0) AS month_ratio,
    units / nullif(units_lag_12, 0) AS year_ratio
FROM lagged"""
