"""Plans that write data to CSV and read it back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import ITEM, MONTH, SHOP, TOTAL
from shelfcast.functions.history import collect_history, neighbour_values, value_at
from shelfcast.functions.values import mean_non_null
from shelfcast.jobs.neighbours import split_by_shop
from shelfcast.plans.shared_sql import TOTALS_CTE
from shelfcast.settings import DEFAULT_ITEM, DEFAULT_SHOP, TIMELINE, Timeline
from shelfcast.sources.retail import ITEMS_SCHEMA, RetailTables
from shelfcast.sources.shop_files import read_shop_store
from shelfcast.storage.formats import TEXT_CSV
from shelfcast.storage.scratch import create_scratch_folder
from shelfcast.storage.table import Table


def split_sales_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the unclipped monthly totals as CSV partitioned by shop and read them back."""
    return split_by_shop(
        RetailTables(spark, data_dir), create_scratch_folder(spark)
    ).read()


SPLIT_SALES_BY_SHOP_SQL = f"""
WITH {TOTALS_CTE} SELECT shop_id, item_id AS item, date_block_num AS month, total AS cnt FROM totals"""


def look_up_pair(
    store: Table, shop: int, item: int, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Return a pair's monthly totals and adjacent-month means through the target month.

    The history is read from the shop's partition.
    """
    history = (
        read_shop_store(store, [shop])
        .filter(F.col(ITEM) == item)
        .agg(collect_history(TOTAL))
    )
    months = F.explode(F.sequence(F.lit(0), F.lit(timeline.target_month)))
    return history.withColumn(MONTH, months).select(
        F.lit(shop).cast("bigint").alias(SHOP),
        F.lit(item).cast("bigint").alias(ITEM),
        MONTH,
        value_at(0).alias("cnt"),
        mean_non_null(neighbour_values(1)).alias("neighbour_mean"),
    )


def shop_item_lookup(
    spark: SparkSession,
    data_dir: str,
    shop: int = DEFAULT_SHOP,
    item: int = DEFAULT_ITEM,
    timeline: Timeline = TIMELINE,
) -> DataFrame:
    """Write totals partitioned by shop and return one pair's monthly totals and neighbour means."""
    store = split_by_shop(RetailTables(spark, data_dir), create_scratch_folder(spark))
    return look_up_pair(store, shop, item, timeline)


SHOP_ITEM_LOOKUP_SQL = f"""
WITH {TOTALS_CTE}, series AS (FROM totals WHERE shop_id = 20 AND item_id = 17)
SELECT 20::BIGINT AS shop_id, 17::BIGINT AS item_id, m::INT AS date_block_num,
    (SELECT total FROM series WHERE series.date_block_num = m) AS cnt,
    (SELECT avg(total) FROM series WHERE abs(series.date_block_num - m) = 1) AS neighbour_mean
FROM range(35) AS months(m)"""


def catalog_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the item catalogue through CSV. Lossless except that empty names become null."""
    export_path = f"{create_scratch_folder(spark)}/item_catalog"
    export_table = Table(spark, export_path, ITEMS_SCHEMA, file_format=TEXT_CSV)
    export_table.replace(RetailTables(spark, data_dir).items)
    return export_table.read()


CATALOG_CSV_ROUND_TRIP_SQL = """
SELECT item_id, nullif(item_name, '') AS item_name, item_category_id FROM item_catalog"""
