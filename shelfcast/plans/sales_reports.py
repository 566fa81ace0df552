"""Sales reports by shop, category and time period."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.columns import (
    CATEGORY,
    CELL_KEYS,
    ITEM,
    MONTH,
    PRICE,
    SALE_DATE,
    SHOP,
    UNITS,
)
from shelfcast.functions.dates import parse_sale_date
from shelfcast.operators.dimensions import (
    items_with_known_category,
    filter_by_dimension,
)
from shelfcast.operators.ranking import top_per_group
from shelfcast.operators.sales import filter_valid_sales
from shelfcast.operators.tasks import estimate_num_tasks
from shelfcast.plans.series import item_units
from shelfcast.plans.shared_sql import CLEAN_SALES_CTE, SALE_DAY, SALES_CTE
from shelfcast.sources.retail import RetailTables


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube units, revenue and distinct items by shop, category and month; null marks a subtotal.

    Each item has one category, so distinct counts can be computed as sums by flagging one of an
    item's cells per month, one per shop and one overall. Cell-level stages are repartitioned to
    bound task size, and the cube's input is pre-aggregated to one row per shop, category and month.
    """
    tables = RetailTables(spark, data_dir)
    n_partitions = estimate_num_tasks(tables.sales)
    item_month_window = Window.partitionBy(ITEM, MONTH).orderBy(SHOP)
    item_window = Window.partitionBy(ITEM).orderBy(SHOP)
    cells = (
        filter_by_dimension(filter_valid_sales(tables.sales), tables.shops, SHOP)
        .repartition(n_partitions, ITEM, MONTH)
        .groupBy(CELL_KEYS)
        .agg(
            F.sum(UNITS).alias("units"),
            F.sum(F.col(PRICE) * F.col(UNITS)).alias("revenue"),
        )
        .withColumn("first_of_month", F.row_number().over(item_month_window) == 1)
        .repartition(n_partitions, ITEM)
        .withColumn("shop_before", F.lag(SHOP).over(item_window))
    )
    metrics = {
        "units": F.sum("units"),
        "revenue": F.sum("revenue"),
        "per_cell": F.count("*"),
        "per_month": F.count_if("first_of_month"),
        "per_shop": F.count_if(~F.col(SHOP).eqNullSafe(F.col("shop_before"))),
        "in_all": F.count_if(F.isnull("shop_before")),
    }
    n_items = (
        F.when(F.isnull(SHOP) & F.isnull(MONTH), F.col("in_all"))
        .when(F.isnull(SHOP), F.col("per_month"))
        .when(F.isnull(MONTH), F.col("per_shop"))
        .otherwise(F.col("per_cell"))
    )
    return (
        cells.join(items_with_known_category(tables.items, tables.categories), ITEM)
        .groupBy(SHOP, CATEGORY, MONTH)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .cube(SHOP, CATEGORY, MONTH)
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .select(SHOP, CATEGORY, MONTH, "units", "revenue", n_items.alias("n_items"))
    )


SALES_SUBTOTALS_SQL = f"""
WITH {CLEAN_SALES_CTE}
SELECT shop_id, item_category_id, date_block_num, sum(item_cnt_day) AS units,
    sum(item_price * item_cnt_day) AS revenue, count(DISTINCT item_id) AS n_items
FROM clean GROUP BY CUBE (shop_id, item_category_id, date_block_num) HAVING count(*) > 0"""


def top_items_by_category(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the `k` best sellers per category and month, with their share of category units."""
    tables = RetailTables(spark, data_dir)
    item_totals = item_units(tables)
    group_keys = [CATEGORY, MONTH]
    category_units = item_totals.groupBy(group_keys).agg(
        F.sum("units").alias("category_units")
    )
    share = F.try_divide("units", "category_units").alias("share")
    return (
        top_per_group(item_totals, group_keys, [F.desc("units"), F.asc(ITEM)], k)
        .join(category_units, group_keys)
        .join(tables.items.select(ITEM, "item_name"), ITEM)
        .select(*group_keys, "place", ITEM, "item_name", "units", share)
    )


TOP_ITEMS_BY_CATEGORY_SQL = f"""
WITH {CLEAN_SALES_CTE},
sold AS (
    SELECT item_category_id, date_block_num, item_id, item_name, sum(item_cnt_day) AS units
    FROM clean GROUP BY ALL)
SELECT item_category_id, date_block_num,
    (row_number() OVER (category ORDER BY units DESC, item_id))::INT AS place,
    item_id, item_name, units, units / nullif(sum(units) OVER category, 0) AS share
FROM sold WINDOW category AS (PARTITION BY item_category_id, date_block_num)
QUALIFY place <= 5"""


def weekday_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's units per trading day, by month of year and weekday (Monday = 0).

    Sales are pre-aggregated by date string, so each string is parsed only once per shop.
    """
    daily_totals = (
        filter_valid_sales(RetailTables(spark, data_dir).sales)
        .groupBy(SHOP, SALE_DATE)
        .agg(F.sum(UNITS).alias("units"), parse_sale_date(SALE_DATE).alias("day"))
    )
    return (
        daily_totals.groupBy(
            SHOP, F.month("day").alias("month_of_year"), F.weekday("day").alias("dow")
        )
        .agg(F.count_distinct("day").alias("n_days"), F.sum("units").alias("units"))
        .filter(F.col("n_days") > 0)
        .withColumn("units_per_day", F.col("units") / F.col("n_days"))
    )


WEEKDAY_SALES_PROFILE_SQL = f"""
WITH {SALES_CTE}, dated AS (SELECT *, {SALE_DAY} AS day FROM valid)
SELECT shop_id, month(day)::INT AS month_of_year, (isodow(day) - 1)::INT AS dow,
    count(DISTINCT day) AS n_days, sum(item_cnt_day) AS units, units / n_days AS units_per_day
FROM dated WHERE day IS NOT NULL GROUP BY shop_id, month_of_year, dow"""
