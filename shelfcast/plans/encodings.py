"""Mean (target) encodings for shops, items and categories."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.encodings import encode_pairs, encode_training_rows, fit_encoder
from shelfcast.operators.encoding import expanding_encodings
from shelfcast.operators.panel import Panel
from shelfcast.operators.sales import monthly_totals
from shelfcast.plans.shared_sql import PANEL_CTE
from shelfcast.sources.retail import RetailTables
from shelfcast.storage.scratch import create_scratch_folder

_VALUES_CTE = f"""{PANEL_CTE},
labelled AS (
    UNPIVOT training ON shop_id, item_id, item_category_id INTO NAME column_name VALUE key_value)"""

_SMOOTHING_WEIGHT = "1 / (1 + exp(least(2000 - n, 700)))"

_FITTED_CTE = f"""{_VALUES_CTE},
fitted AS (
    SELECT column_name, key_value, count(*) AS n, {_SMOOTHING_WEIGHT} AS w,
        w * avg(item_cnt_month) + (1 - w) * (SELECT avg(item_cnt_month) FROM training) AS encoding
    FROM labelled GROUP BY column_name, key_value)"""

_ENCODINGS = ", ".join(
    f"""coalesce(
        (SELECT encoding FROM fitted WHERE column_name = '{name}' AND key_value = r.{name}),
        (SELECT avg(item_cnt_month) FROM training)) AS {name}_me"""
    for name in ("shop_id", "item_id", "item_category_id")
)


def mean_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast shops' panel with smoothed mean encodings of shop, item and category.

    Each row's own label leaks into its encodings. Use `expanding_mean_encoding` for validation.
    """
    return encode_training_rows(
        RetailTables(spark, data_dir), create_scratch_folder(spark)
    ).rows


MEAN_ENCODING_SQL = f"WITH {_FITTED_CTE} SELECT r.*, {_ENCODINGS} FROM training AS r"


def mean_encoded_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the forecast pairs from historical sales, using the global mean for unseen values."""
    tables = RetailTables(spark, data_dir)
    panel = Panel(monthly_totals(tables.sales), tables.pairs)
    encoder = fit_encoder(panel, tables.items, create_scratch_folder(spark))
    return encode_pairs(encoder, tables.pairs, tables.items)


MEAN_ENCODED_PAIRS_SQL = f"""
WITH {_FITTED_CTE}
SELECT id, shop_id, item_id, item_category_id, {_ENCODINGS}
FROM scoring AS r JOIN forecast_pairs USING (shop_id, item_id)"""


def expanding_mean_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each value's monthly encoding from earlier months only, to avoid target leakage."""
    tables = RetailTables(spark, data_dir)
    marginal_totals = Panel(monthly_totals(tables.sales), tables.pairs).margins(
        tables.items
    )
    return expanding_encodings(marginal_totals)


EXPANDING_MEAN_ENCODING_SQL = f"""
WITH {_VALUES_CTE},
monthly AS (
    SELECT column_name, key_value, date_block_num, count(*) AS n, sum(item_cnt_month) AS units
    FROM labelled GROUP BY ALL),
own AS (
    SELECT m.column_name, m.key_value, m.date_block_num, coalesce(sum(e.n), 0)::BIGINT AS n,
        sum(e.units) / sum(e.n) AS mean
    FROM monthly AS m LEFT JOIN monthly AS e ON e.column_name = m.column_name
        AND e.key_value = m.key_value AND e.date_block_num < m.date_block_num
    GROUP BY ALL),
weighed AS (
    SELECT *, {_SMOOTHING_WEIGHT} AS w,
        (SELECT avg(item_cnt_month) FROM training WHERE date_block_num < own.date_block_num) AS g
    FROM own)
SELECT column_name, key_value, date_block_num, n AS prior_rows,
    if(n = 0, g, w * mean + (1 - w) * g) AS encoding
FROM weighed"""
