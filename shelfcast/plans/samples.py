"""The three sample preparation stages, each read back from its CSV output."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.samples import SampleJob
from shelfcast.plans.shared_sql import CLEAN_SALES_CTE
from shelfcast.settings import DEFAULT_SHOP
from shelfcast.sources.retail import RetailTables
from shelfcast.storage.scratch import create_scratch_folder

SAMPLES_CTE = f"""{CLEAN_SALES_CTE},
training_samples AS (
    SELECT -1::BIGINT AS id, shop_id, item_id, date_block_num, avg(item_price) AS item_price,
        item_category_id, sum(item_cnt_day) AS item_cnt_day
    FROM clean GROUP BY shop_id, item_id, date_block_num, item_category_id),
scoring_samples AS (
    SELECT id, shop_id, item_id, 32 AS date_block_num, 0::DOUBLE AS item_price, item_category_id,
        -1::DOUBLE AS item_cnt_day
    FROM forecast_pairs
    JOIN shops USING (shop_id)
    JOIN item_catalog USING (item_id)
    JOIN item_categories USING (item_category_id)
    WHERE id >= 0),
adjacent AS (
    SELECT shop_id, item_id,
        coalesce((a.item_price + b.item_price) / 2, a.item_price, b.item_price) AS imputed_price
    FROM (FROM training_samples WHERE date_block_num = 31) AS b
    FULL JOIN (FROM training_samples WHERE date_block_num = 33) AS a USING (shop_id, item_id)),
priced AS (
    SELECT *, 1 AS has_price FROM training_samples
    UNION ALL
    SELECT s.* REPLACE (coalesce(imputed_price, 0) AS item_price), (imputed_price IS NOT NULL)::INT
    FROM scoring_samples AS s LEFT JOIN adjacent USING (shop_id, item_id))"""


def sample_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training rows (valid monthly sales) and scoring rows (pairs) with their category.

    Rows with an unknown shop, item or category are dropped; `unmatched_key_audit` reports them.
    """
    return (
        SampleJob(RetailTables(spark, data_dir), create_scratch_folder(spark))
        .run("samples")
        .rows
    )


SAMPLE_TABLE_SQL = (
    f"WITH {SAMPLES_CTE} FROM training_samples UNION ALL FROM scoring_samples"
)


def priced_sample_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples with scoring row prices imputed from adjacent months, where available."""
    return (
        SampleJob(RetailTables(spark, data_dir), create_scratch_folder(spark))
        .run("priced")
        .rows
    )


PRICED_SAMPLE_TABLE_SQL = f"WITH {SAMPLES_CTE} FROM priced"


def shop_sample_extract(
    spark: SparkSession, data_dir: str, shop: int = DEFAULT_SHOP
) -> DataFrame:
    """Extract one shop's priced samples as a separate dataset."""
    return (
        SampleJob(RetailTables(spark, data_dir), create_scratch_folder(spark), shop)
        .run()
        .rows
    )


SHOP_SAMPLE_EXTRACT_SQL = f"WITH {SAMPLES_CTE} FROM priced WHERE shop_id = 20"
