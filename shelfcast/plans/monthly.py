"""Monthly sales aggregates used as inputs for forecasts and samples."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.columns import CELL_KEYS, PRICE, UNITS
from shelfcast.operators.sales import monthly_totals, monthly_valid_sales
from shelfcast.plans.shared_sql import SALES_CTE, TOTALS_CTE
from shelfcast.sources.retail import RetailTables


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net units per shop, item and month, unclipped and clipped, for model training."""
    return monthly_totals(RetailTables(spark, data_dir).sales)


MONTHLY_SALES_SQL = f"WITH {TOTALS_CTE} SELECT * EXCLUDE (last_received_at) FROM totals"


def monthly_price_and_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price and total units of valid sales per shop, item and month.

    Shops and items missing from the dimension tables are included.
    """
    monthly_df = monthly_valid_sales(RetailTables(spark, data_dir).sales)
    return monthly_df.select(*CELL_KEYS, "n_rows", PRICE, UNITS)


MONTHLY_PRICE_AND_COUNT_SQL = f"""
WITH {SALES_CTE}
SELECT shop_id, item_id, date_block_num, count(*) AS n_rows, avg(item_price) AS item_price,
    sum(item_cnt_day) AS item_cnt_day
FROM valid GROUP BY ALL"""
