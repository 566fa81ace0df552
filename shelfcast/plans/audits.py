"""Raw table audits: missing values, duplicates, unmatched keys, date mismatches and late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import (
    CATEGORY,
    CELL_KEYS,
    ITEM,
    LABEL,
    MONTH,
    PAIR_KEYS,
    PRICE,
    SALE_DATE,
    SHOP,
    TOTAL,
    UNITS,
)
from shelfcast.functions.aggregates import net_units, sum_or_zero
from shelfcast.functions.dates import is_late, month_number, parse_sale_date
from shelfcast.functions.values import clip, nan_to_null
from shelfcast.operators.dimensions import flag_in_dimension
from shelfcast.operators.joins import keys_not_null
from shelfcast.operators.profiling import count_missing_values
from shelfcast.operators.quality import with_rejection_reason
from shelfcast.operators.sales import is_valid_sale, monthly_totals
from shelfcast.operators.tasks import estimate_num_tasks
from shelfcast.plans.shared_sql import (
    CLEAN_SALES_CTE,
    IS_LATE,
    SALE_DAY,
    SALES_CTE,
    TOTALS_CTE,
)
from shelfcast.sources.retail import RetailTables


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null or NaN values in each input column."""
    tables = RetailTables(spark, data_dir)
    return count_missing_values(
        {
            "daily_sales": tables.sales,
            "item_catalog": tables.items,
            "shops": tables.shops,
            "item_categories": tables.categories,
            "forecast_pairs": tables.pairs,
        }
    )


_AUDITED_COLUMNS = {
    "daily_sales": "sale_date date_block_num shop_id item_id item_price item_cnt_day received_at",
    "item_catalog": "item_id item_name item_category_id",
    "shops": "shop_id shop_name",
    "item_categories": "item_category_id item_category_name",
    "forecast_pairs": "id shop_id item_id",
}
NULL_AUDIT_SQL = f"WITH {SALES_CTE}" + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
        n_rows - count({column}) AS n_missing, n_missing > 0 AS has_missing
    FROM {table.removeprefix("daily_")}"""
    for table, columns in _AUDITED_COLUMNS.items()
    for column in columns.split()
)


def monthly_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net, clipped and valid-only monthly units for the cells where they can differ."""
    totals = monthly_totals(
        RetailTables(spark, data_dir).sales,
        F.count_if(~is_valid_sale()).alias("invalid_rows"),
        F.sum(F.when(is_valid_sale(), F.col(UNITS))).alias("valid_units"),
    )
    return totals.filter(
        (F.col(TOTAL) != F.col(LABEL)) | (F.col("invalid_rows") > 0)
    ).select(
        *CELL_KEYS,
        "n_rows",
        "invalid_rows",
        F.col(TOTAL).alias("net_units"),
        F.col(LABEL).alias("clipped_units"),
        "valid_units",
    )


MONTHLY_COUNT_RECONCILIATION_SQL = f"""
WITH {TOTALS_CTE},
accepted AS (
    SELECT shop_id, item_id, date_block_num, count(*) AS n, sum(item_cnt_day) AS valid_units
    FROM valid GROUP BY ALL)
SELECT shop_id, item_id, date_block_num, n_rows, n_rows - coalesce(n, 0) AS invalid_rows,
    total AS net_units, item_cnt_month AS clipped_units, valid_units
FROM totals LEFT JOIN accepted USING (shop_id, item_id, date_block_num)
WHERE total NOT BETWEEN 0 AND 20 OR invalid_rows > 0"""


def unmatched_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List shops and items with no dimension match, and the rows and units dropped from samples."""
    tables = RetailTables(spark, data_dir)
    key_refs = tables.sales.select(
        *PAIR_KEYS, UNITS, F.lit(True).alias("is_sale")
    ).unionByName(
        tables.pairs.select(*PAIR_KEYS, F.lit(False).alias("is_sale")),
        allowMissingColumns=True,
    )

    def summarise_by(key: str) -> DataFrame:
        return (
            key_refs.filter(keys_not_null([key]))
            .groupBy(key)
            .agg(
                F.count_if("is_sale").alias("sales_rows"),
                F.count_if(~F.col("is_sale")).alias("pair_rows"),
                net_units(UNITS).alias("units"),
            )
        )

    catalogue = flag_in_dimension(
        tables.items, tables.categories, CATEGORY, "known_category"
    )
    is_known = F.col("known_category")
    item_problem = F.when(is_known.isNull(), "unknown_item").when(
        ~is_known, "unknown_category"
    )
    items = (
        summarise_by(ITEM)
        .join(catalogue, ITEM, "left")
        .withColumn("problem", item_problem)
    )
    shop_problem = F.when(~F.col("known_shop"), "unknown_shop")
    shops = flag_in_dimension(summarise_by(SHOP), tables.shops, SHOP, "known_shop")
    shops = shops.withColumn("problem", shop_problem)

    def select_unmatched(df: DataFrame, key: str) -> DataFrame:
        return df.filter(F.isnotnull("problem")).select(
            "problem", F.col(key).alias("key_value"), "sales_rows", "pair_rows", "units"
        )

    return select_unmatched(shops, SHOP).unionByName(select_unmatched(items, ITEM))


UNMATCHED_KEY_AUDIT_SQL = f"""
WITH {SALES_CTE},
uses AS (
    SELECT shop_id, item_id, item_cnt_day, true AS is_sale FROM sales
    UNION ALL SELECT shop_id, item_id, NULL, false FROM forecast_pairs),
lost AS (
    SELECT 'unknown_shop' AS problem, shop_id AS key_value, item_cnt_day, is_sale
    FROM uses ANTI JOIN shops USING (shop_id)
    UNION ALL
    SELECT 'unknown_item', item_id, item_cnt_day, is_sale
    FROM uses ANTI JOIN item_catalog USING (item_id)
    UNION ALL
    SELECT 'unknown_category', item_id, item_cnt_day, is_sale
    FROM uses JOIN item_catalog USING (item_id) ANTI JOIN item_categories USING (item_category_id))
SELECT problem, key_value, count(*) FILTER (is_sale) AS sales_rows,
    count(*) FILTER (NOT is_sale) AS pair_rows, coalesce(sum(item_cnt_day), 0) AS units
FROM lost WHERE key_value IS NOT NULL GROUP BY ALL"""


def dropped_sales_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and net units excluded from samples and sales reports, by month and reason.

    Each row is counted under its first rejection reason only, so adding these to the reports gives
    the raw totals.
    """
    tables = RetailTables(spark, data_dir)
    return (
        with_rejection_reason(
            tables.sales, tables.items, tables.shops, tables.categories
        )
        .filter(F.isnotnull("reason"))
        .groupBy(MONTH, "reason")
        .agg(F.count("*").alias("n_rows"), net_units(UNITS).alias("units"))
    )


DROPPED_SALES_BY_REASON_SQL = f"""
WITH {CLEAN_SALES_CTE}, dropped AS (
    FROM sales EXCEPT ALL SELECT * EXCLUDE (item_category_id, item_name) FROM clean)
SELECT date_block_num,
    CASE WHEN shop_id IS NULL OR item_id IS NULL OR date_block_num IS NULL THEN 'missing_key'
        WHEN item_price IS NULL OR item_price <= 0 THEN 'bad_price'
        WHEN item_cnt_day IS NULL THEN 'missing_count'
        WHEN item_cnt_day < 0 THEN 'return'
        WHEN shop_id NOT IN (SELECT shop_id FROM shops) THEN 'unknown_shop'
        WHEN item_id NOT IN (SELECT item_id FROM item_catalog) THEN 'unknown_item'
        ELSE 'unknown_category' END AS reason,
    count(*) AS n_rows, coalesce(sum(item_cnt_day), 0) AS units
FROM dropped GROUP BY ALL"""


def repeated_sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows (ignoring arrival time) and the units they add, by shop and month.

    No job deduplicates sales, since two identical receipts are possible; this shows the impact.
    Nearly all rows are distinct, so they are repartitioned first to skip map-side aggregation.
    """
    sales = RetailTables(spark, data_dir).sales
    row_counts = (
        sales.filter(keys_not_null([SHOP, MONTH]))
        .withColumns({PRICE: nan_to_null(PRICE), UNITS: nan_to_null(UNITS)})
        .repartition(estimate_num_tasks(sales), *CELL_KEYS, SALE_DATE)
        .groupBy(*CELL_KEYS, SALE_DATE, PRICE, UNITS)
        .agg(F.count("*").alias("copies"))
    )
    return row_counts.groupBy(SHOP, MONTH).agg(
        F.sum("copies").alias("n_rows"),
        F.count("*").alias("distinct_rows"),
        F.count_if(F.col("copies") > 1).alias("repeated_groups"),
        F.max("copies").alias("max_copies"),
        sum_or_zero((F.col("copies") - 1) * F.col(UNITS)).alias("extra_units"),
    )


REPEATED_SALES_AUDIT_SQL = f"""
WITH {SALES_CTE},
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY sale_date, date_block_num, shop_id, item_id, item_price, item_cnt_day) AS copy
    FROM sales WHERE shop_id IS NOT NULL AND date_block_num IS NOT NULL)
SELECT shop_id, date_block_num, count(*) AS n_rows, count(*) FILTER (copy = 1) AS distinct_rows,
    count(*) FILTER (copy = 2) AS repeated_groups, max(copy) AS max_copies,
    coalesce(sum(item_cnt_day) FILTER (copy > 1), 0) AS extra_units
FROM numbered GROUP BY ALL"""


def month_index_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily rows with an invalid date, no month number, or a mismatch between the two."""
    # Exploding a one-element array stops the optimiser from duplicating the parsing in the filter.
    day = F.explode(F.array(parse_sale_date(SALE_DATE)))
    sales = RetailTables(spark, data_dir).sales.withColumn("day", day)
    parsed = sales.select(
        SALE_DATE, MONTH, *PAIR_KEYS, month_number("day").alias("date_month")
    )
    problem = (
        F.when(F.isnull("date_month"), "bad_date")
        .when(F.isnull(MONTH), "no_month")
        .when(F.col(MONTH) != F.col("date_month"), "mismatch")
    )
    return parsed.withColumn("problem", problem).filter(F.isnotnull("problem"))


MONTH_INDEX_AUDIT_SQL = f"""
WITH dated AS (SELECT *, {SALE_DAY} AS day FROM daily_sales)
SELECT sale_date, date_block_num, shop_id, item_id,
    ((year(day) - 2013) * 12 + month(day) - 1)::INT AS date_month,
    CASE WHEN day IS NULL THEN 'bad_date' WHEN date_block_num IS NULL THEN 'no_month'
        WHEN date_block_num <> date_month THEN 'mismatch' END AS problem
FROM dated WHERE problem IS NOT NULL"""


def late_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report closing units, final units and labels changed by late rows, per shop and month."""
    is_late_row = is_late()
    totals = monthly_totals(
        RetailTables(spark, data_dir).sales,
        F.count_if(is_late_row).alias("late_rows"),
        net_units(F.when(~is_late_row, F.col(UNITS))).alias("closing_units"),
    )
    return totals.groupBy(SHOP, MONTH).agg(
        F.sum("late_rows").alias("late_rows"),
        F.sum("closing_units").alias("closing_units"),
        F.sum(TOTAL).alias("final_units"),
        F.count_if(clip("closing_units") != F.col(LABEL)).alias("changed_labels"),
    )


LATE_SALES_RESTATEMENT_SQL = f"""
WITH {TOTALS_CTE},
at_closing AS (
    SELECT shop_id, item_id, date_block_num, count(*) AS n, sum(item_cnt_day) AS units
    FROM keyed WHERE NOT {IS_LATE} GROUP BY ALL)
SELECT shop_id, date_block_num, sum(n_rows - coalesce(n, 0))::BIGINT AS late_rows,
    coalesce(sum(units), 0) AS closing_units, sum(total) AS final_units,
    count(*) FILTER (item_cnt_month <> least(greatest(coalesce(units, 0), 0), 20)) AS changed_labels
FROM totals LEFT JOIN at_closing USING (shop_id, item_id, date_block_num) GROUP BY ALL"""
