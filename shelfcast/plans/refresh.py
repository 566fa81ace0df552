"""Incremental refresh of the stored feature table with new and late-arriving sales."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.dates import received_before
from shelfcast.jobs.deliveries import merge_sales, refresh_features, totals_store
from shelfcast.plans.shared_sql import PANEL_CTE, build_panel_ctes
from shelfcast.settings import TIMELINE, Timeline
from shelfcast.sources.retail import RetailTables
from shelfcast.storage.scratch import create_scratch_folder
from shelfcast.storage.table import IdempotencyKey


def feature_table_refresh(
    spark: SparkSession,
    data_dir: str,
    timeline: Timeline = TIMELINE,
    since: datetime = datetime(2015, 10, 15),
) -> DataFrame:
    """Return the feature rows inserted or updated by sales received at or after `since`.

    The table is first built as of that timestamp, then refreshed with the remaining sales.
    """
    tables = RetailTables(spark, data_dir)
    output_dir = create_scratch_folder(spark)
    totals = totals_store(spark, output_dir)
    merge_sales(
        totals,
        tables.sales.filter(received_before(since)),
        IdempotencyKey(f"before {since}"),
    )
    refresh_features(tables, output_dir, timeline)
    merge_sales(
        totals,
        tables.sales.filter(~received_before(since)),
        IdempotencyKey(f"since {since}"),
    )
    return refresh_features(tables, output_dir, timeline).rows


FEATURE_TABLE_REFRESH_SQL = f"""
WITH {PANEL_CTE},
old_totals AS (
    SELECT shop_id, item_id, date_block_num,
        least(greatest(coalesce(sum(item_cnt_day), 0), 0), 20) AS item_cnt_month
    FROM keyed WHERE received_at < TIMESTAMP '2015-10-15' GROUP BY ALL),
{build_panel_ctes("old_totals", prefix="old_")}
SELECT shop_id, item_id, date_block_num,
    if(o.item_cnt_month IS NULL, 'insert', 'update') AS change, n.item_category_id,
    n.item_cnt_month, n.item_cnt_month_lag_1, n.item_cnt_month_lag_2, n.item_cnt_month_lag_3,
    n.item_cnt_month_lag_4, n.item_cnt_month_lag_12
FROM (FROM features EXCEPT FROM old_features) AS n
LEFT JOIN old_features AS o USING (shop_id, item_id, date_block_num)"""
