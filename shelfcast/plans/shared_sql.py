"""Shared CTEs for the DuckDB reference queries.

The reference queries define expected results as simply as possible, using self-joins and the full
panel. They use none of the Spark code's optimisations, and the tests compare the two results.
"""

# `sales`: daily rows with NaN replaced by null. `keyed` and `valid`: inputs to monthly aggregates.
SALES_CTE = """
sales AS (
    SELECT * REPLACE (
        if(isnan(item_price), NULL, item_price) AS item_price,
        if(isnan(item_cnt_day), NULL, item_cnt_day) AS item_cnt_day)
    FROM daily_sales),
keyed AS (
    SELECT * FROM sales
    WHERE shop_id IS NOT NULL AND item_id IS NOT NULL AND date_block_num IS NOT NULL),
valid AS (SELECT * FROM keyed WHERE item_price > 0 AND item_cnt_day >= 0)"""

# `clean`: valid rows whose shop, item and category exist in the dimension tables.
CLEAN_SALES_CTE = f"""{SALES_CTE},
clean AS (
    SELECT valid.*, item_category_id, item_name
    FROM valid
    JOIN shops USING (shop_id)
    JOIN item_catalog USING (item_id)
    JOIN item_categories USING (item_category_id))"""

# `totals`: net units per shop, item and month, and their clipped label.
TOTALS_CTE = f"""{SALES_CTE},
totals AS (
    SELECT shop_id, item_id, date_block_num, count(*) AS n_rows,
        coalesce(sum(item_cnt_day), 0) AS total,
        least(greatest(total, 0), 20) AS item_cnt_month,
        max(received_at) AS last_received_at
    FROM keyed GROUP BY shop_id, item_id, date_block_num)"""


def build_panel_ctes(totals_table: str, prefix: str = "") -> str:
    """Build the `panel`, `training` (forecast shops only) and `features` CTEs from `totals_table`."""
    lags = (1, 2, 3, 4, 12)
    lag_columns = ", ".join(
        f"coalesce(lag_{k}.item_cnt_month, 0) AS item_cnt_month_lag_{k}" for k in lags
    )
    lag_joins = "".join(
        f"""
    LEFT JOIN {prefix}combined AS lag_{k} ON lag_{k}.shop_id = c.shop_id
        AND lag_{k}.item_id = c.item_id AND lag_{k}.date_block_num = c.date_block_num - {k}"""
        for k in lags
    )
    return f"""
{prefix}panel AS (
    SELECT shop_id, item_id, date_block_num, coalesce(t.item_cnt_month, 0) AS item_cnt_month,
        t.item_cnt_month IS NOT NULL AS observed
    FROM (SELECT DISTINCT date_block_num, shop_id FROM {totals_table})
    JOIN (SELECT DISTINCT date_block_num, item_id FROM {totals_table}) USING (date_block_num)
    LEFT JOIN {totals_table} AS t USING (shop_id, item_id, date_block_num)),
{prefix}training AS (
    SELECT shop_id, item_id, date_block_num, coalesce(item_category_id, 0) AS item_category_id,
        item_cnt_month
    FROM {prefix}panel LEFT JOIN item_catalog USING (item_id)
    WHERE shop_id IN (SELECT shop_id FROM forecast_pairs)),
{prefix}scoring AS (
    SELECT shop_id, item_id, 34 AS date_block_num,
        coalesce(item_category_id, 0) AS item_category_id, 0::DOUBLE AS item_cnt_month
    FROM forecast_pairs LEFT JOIN item_catalog USING (item_id)),
{prefix}combined AS (
    FROM {prefix}training WHERE date_block_num <= 33 UNION ALL FROM {prefix}scoring),
{prefix}features AS (
    SELECT c.*, {lag_columns},
        c.shop_id::DOUBLE AS shop_id_ft, c.item_id::DOUBLE AS item_id_ft,
        c.item_category_id::DOUBLE AS item_category_id_ft,
        c.date_block_num::DOUBLE AS date_block_num_ft
    FROM {prefix}combined AS c {lag_joins}
    WHERE c.date_block_num >= 12)"""


PANEL_CTE = f"{TOTALS_CTE},{build_panel_ctes('totals')}"

# `forecasts`: each pair's neighbour forecast for month 34, based on `n` observations.
FORECASTS_CTE = f"""{TOTALS_CTE},
forecasts AS (
    SELECT id, p.shop_id, p.item_id, coalesce(avg(t.item_cnt_month), 0.5) AS item_cnt_month,
        count(t.item_cnt_month) AS n
    FROM forecast_pairs AS p
    LEFT JOIN totals AS t ON t.shop_id = p.shop_id AND t.item_id = p.item_id
        AND t.date_block_num IN (32, 33, 35, 36)
    GROUP BY ALL)"""

# `sale_date` parsed as a date, or null if it is invalid.
SALE_DAY = r"""CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
    AND sale_date NOT LIKE '%.0000' THEN try_strptime(sale_date, '%d.%m.%Y')::DATE END"""

# Whether a row arrived after its month had closed.
IS_LATE = (
    "date_diff('month', DATE '2013-01-01', received_at::DATE - 1) > date_block_num"
)
