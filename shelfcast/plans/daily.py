"""Daily sales enriched with monthly totals and date features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import (
    CELL_KEYS,
    LABEL,
    MONTH,
    PAIR_KEYS,
    PRICE,
    SALE_DATE,
    UNITS,
)
from shelfcast.functions.dates import parse_sale_date
from shelfcast.functions.values import clip, nan_to_null, fill_null
from shelfcast.operators.joins import with_group_total
from shelfcast.plans.shared_sql import SALE_DAY, TOTALS_CTE
from shelfcast.settings import BASE_YEAR
from shelfcast.sources.retail import RetailTables


def daily_with_month_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the shop-item-month total to each daily row. The total is null if any key is null."""
    sales = RetailTables(spark, data_dir).sales.withColumns(
        {PRICE: nan_to_null(PRICE), UNITS: nan_to_null(UNITS)}
    )
    return with_group_total(
        sales, CELL_KEYS, fill_null(UNITS, 0.0), "month_total"
    ).select(
        SALE_DATE,
        MONTH,
        *PAIR_KEYS,
        PRICE,
        UNITS,
        "month_total",
        clip("month_total").alias(LABEL),
    )


DAILY_WITH_MONTH_TOTAL_SQL = f"""
WITH {TOTALS_CTE}
SELECT sale_date, date_block_num, shop_id, item_id, item_price, item_cnt_day,
    total AS month_total, item_cnt_month
FROM sales LEFT JOIN totals USING (shop_id, item_id, date_block_num)"""


def date_features(
    spark: SparkSession, data_dir: str, base_year: int = BASE_YEAR
) -> DataFrame:
    """Extract years since `base_year`, month and day of week (Monday = 0) from each sale date."""
    sales = RetailTables(spark, data_dir).sales
    return sales.select(
        SALE_DATE, *PAIR_KEYS, parse_sale_date(SALE_DATE).alias("sale_day")
    ).withColumns(
        {
            "year": F.year("sale_day") - base_year,
            "month": F.month("sale_day"),
            "dow": F.weekday("sale_day"),
        }
    )


DATE_FEATURES_SQL = f"""
SELECT sale_date, shop_id, item_id, {SALE_DAY} AS sale_day, (year(sale_day) - 2013)::INT AS year,
    month(sale_day)::INT AS month, (isodow(sale_day) - 1)::INT AS dow
FROM daily_sales"""
