"""Row counts per data preparation stage and history coverage of the forecast pairs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import CELL_KEYS, ID, ITEM, LABEL, MONTH, PAIR_KEYS, SHOP
from shelfcast.functions.aggregates import explode_rows, sum_or_zero
from shelfcast.functions.values import fill_null
from shelfcast.operators.dimensions import flag_known_keys
from shelfcast.operators.joins import keys_not_null, salted_join, union_all
from shelfcast.operators.panel import Panel
from shelfcast.operators.sales import is_valid_sale, filter_keyed_sales
from shelfcast.operators.samples import is_scoring
from shelfcast.plans.shared_sql import PANEL_CTE, SALES_CTE
from shelfcast.settings import TIMELINE, Timeline
from shelfcast.sources.retail import RetailTables
from shelfcast.storage.scratch import materialize


def _build_funnel_steps(counts: dict[str, Column]) -> Column:
    return explode_rows(
        {"stage": stage, "step": step, "n_rows": count}
        for step, (stage, count) in enumerate(counts.items(), start=1)
    )


def feature_row_funnel(
    spark: SparkSession, data_dir: str, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Count rows after each stage of the feature pipeline without building the feature table."""
    tables = RetailTables(spark, data_dir)
    # Include rows with null keys in the aggregation so that the same scan counts them too.
    cell_counts = materialize(tables.sales.groupBy(CELL_KEYS).count())
    history = cell_counts.filter(
        keys_not_null(CELL_KEYS) & (F.col(MONTH) <= timeline.last_month)
    )
    totals = history.withColumn(LABEL, F.lit(0.0))
    is_after_warmup = F.col(MONTH) >= timeline.first_training_month

    def select_stage_counts(df: DataFrame, **stage_counts: Column | int) -> DataFrame:
        return df.select(
            [F.lit(count).alias(stage) for stage, count in stage_counts.items()]
        )

    panel_size = F.col("panel_rows")
    counts = union_all(
        select_stage_counts(cell_counts, daily=F.col("count")),
        select_stage_counts(
            Panel(totals).by_month(), monthly=F.col("observed_rows"), panel=panel_size
        ),
        select_stage_counts(
            Panel(totals, tables.pairs).by_month(),
            scored_shops=panel_size,
            with_pairs=panel_size,
            after_warmup=F.when(is_after_warmup, panel_size),
        ),
        select_stage_counts(tables.pairs, with_pairs=1, after_warmup=1),
    )
    return counts.select(
        _build_funnel_steps({stage: sum_or_zero(stage) for stage in counts.columns})
    )


FEATURE_ROW_FUNNEL_SQL = f"""
WITH {PANEL_CTE}
SELECT 'daily' AS stage, 1 AS step, count(*) AS n_rows FROM daily_sales
UNION ALL SELECT 'monthly', 2, count(*) FROM totals WHERE date_block_num <= 33
UNION ALL SELECT 'panel', 3, count(*) FROM panel WHERE date_block_num <= 33
UNION ALL SELECT 'scored_shops', 4, count(*) FROM training WHERE date_block_num <= 33
UNION ALL SELECT 'with_pairs', 5, count(*) FROM combined
UNION ALL SELECT 'after_warmup', 6, count(*) FROM features"""


def sample_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training and scoring rows remaining after each cleaning step and dimension join."""
    tables = RetailTables(spark, data_dir)

    def build_funnel(
        dataset_name: str, df: DataFrame, condition: Column, counts: dict[str, Column]
    ) -> DataFrame:
        for flag in ("known_item", "known_shop", "known_category"):
            condition = condition & F.col(flag)
            counts[flag] = F.count_if(condition)
        flagged_df = flag_known_keys(
            df, tables.items, tables.shops, tables.categories, daily=False
        )
        return flagged_df.select(
            F.lit(dataset_name).alias("side"), _build_funnel_steps(counts)
        )

    cell_counts = tables.sales.groupBy(CELL_KEYS).agg(
        F.count("*").alias("n_rows"), F.count_if(is_valid_sale()).alias("n_valid")
    )
    is_sample = keys_not_null(CELL_KEYS) & (F.col("n_valid") > 0)
    cleaning_counts = {
        "input": sum_or_zero("n_rows"),
        "valid": sum_or_zero("n_valid"),
        "monthly": F.count_if(is_sample),
    }
    return build_funnel(
        "training", cell_counts, is_sample, cleaning_counts
    ).unionByName(
        build_funnel(
            "scoring", tables.pairs, is_scoring(), {"input": F.count_if(is_scoring())}
        )
    )


SAMPLE_ROW_FUNNEL_SQL = f"""
WITH {SALES_CTE},
started AS (
    SELECT DISTINCT true AS trains, shop_id, item_id, date_block_num FROM valid
    UNION ALL SELECT false, shop_id, item_id, 32 FROM forecast_pairs WHERE id >= 0),
known_item AS (FROM started JOIN item_catalog USING (item_id)),
known_shop AS (FROM known_item JOIN shops USING (shop_id)),
known_category AS (FROM known_shop JOIN item_categories USING (item_category_id))
SELECT 'training' AS side, 'input' AS stage, 1 AS step, count(*) AS n_rows FROM sales
UNION ALL
SELECT 'training', 'valid', 2, count(*) FROM sales WHERE item_price > 0 AND item_cnt_day >= 0
UNION ALL SELECT 'training', 'monthly', 3, count(*) FROM started WHERE trains
UNION ALL SELECT 'training', 'known_item', 4, count(*) FROM known_item WHERE trains
UNION ALL SELECT 'training', 'known_shop', 5, count(*) FROM known_shop WHERE trains
UNION ALL SELECT 'training', 'known_category', 6, count(*) FROM known_category WHERE trains
UNION ALL SELECT 'scoring', 'input', 1, count(*) FROM started WHERE NOT trains
UNION ALL SELECT 'scoring', 'known_item', 2, count(*) FROM known_item WHERE NOT trains
UNION ALL SELECT 'scoring', 'known_shop', 3, count(*) FROM known_shop WHERE NOT trains
UNION ALL SELECT 'scoring', 'known_category', 4, count(*) FROM known_category WHERE NOT trains"""


def scoring_pair_coverage(
    spark: SparkSession, data_dir: str, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Report each forecast pair's months of sales history and classify cold-start pairs."""
    tables = RetailTables(spark, data_dir)
    sales = filter_keyed_sales(tables.sales).filter(F.col(MONTH) <= timeline.last_month)
    history = materialize(sales.select(CELL_KEYS).distinct())
    pair_stats = history.groupBy(PAIR_KEYS).agg(
        F.count("*").cast("int").alias("n_months"),
        F.min(MONTH).alias("first_month"),
        F.max(MONTH).alias("last_month"),
    )
    seen_shops = history.select(SHOP, F.lit(True).alias("shop_seen")).distinct()
    seen_items = history.select(ITEM, F.lit(True).alias("item_seen")).distinct()
    coverage = (
        F.when(F.col("n_months") > 0, "known_pair")
        .when(F.col("shop_seen") & F.col("item_seen"), "new_pair")
        .when(F.col("shop_seen"), "new_item")
        .when(F.col("item_seen"), "new_shop")
        .otherwise("new_both")
    )
    return (
        salted_join(tables.pairs, seen_shops, [SHOP], spread_by=ITEM, how="left")
        .join(seen_items, ITEM, "left")
        .join(pair_stats, PAIR_KEYS, "left")
        .withColumn("n_months", fill_null("n_months", 0))
        .select(
            ID,
            *PAIR_KEYS,
            coverage.alias("coverage"),
            "n_months",
            "first_month",
            "last_month",
        )
    )


SCORING_PAIR_COVERAGE_SQL = f"""
WITH {SALES_CTE},
history AS (FROM keyed WHERE date_block_num <= 33),
counted AS (
    SELECT id, shop_id, item_id, count(DISTINCT date_block_num)::INT AS n_months,
        min(date_block_num) AS first_month, max(date_block_num) AS last_month
    FROM forecast_pairs LEFT JOIN history USING (shop_id, item_id) GROUP BY ALL),
seen AS (
    SELECT *, shop_id IN (SELECT shop_id FROM history) AS shop_seen,
        item_id IN (SELECT item_id FROM history) AS item_seen
    FROM counted)
SELECT id, shop_id, item_id,
    CASE WHEN n_months > 0 THEN 'known_pair' WHEN shop_seen AND item_seen THEN 'new_pair'
        WHEN shop_seen THEN 'new_item' WHEN item_seen THEN 'new_shop' ELSE 'new_both' END
        AS coverage,
    n_months, first_month, last_month
FROM seen"""
