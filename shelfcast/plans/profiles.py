"""Data profiling: panel size, sparsity and column distributions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import (
    CATEGORY,
    CELL_KEYS,
    ITEM,
    LABEL,
    MONTH,
    PAIR_KEYS,
    PRICE,
    SHOP,
    TOTAL,
    UNITS,
)
from shelfcast.functions.aggregates import explode_rows
from shelfcast.functions.values import nan_to_null
from shelfcast.jobs.features import compute_monthly_labels
from shelfcast.operators.dimensions import with_category
from shelfcast.operators.joins import keys_not_null, union_all
from shelfcast.operators.panel import Panel
from shelfcast.operators.profiling import approximate_quartiles, describe_weighted
from shelfcast.operators.sales import filter_keyed_sales, monthly_totals
from shelfcast.plans.shared_sql import PANEL_CTE
from shelfcast.settings import MAX_LABEL, MIN_LABEL, TIMELINE, Timeline
from shelfcast.sources.retail import RetailTables
from shelfcast.storage.scratch import materialize

# Relative standard error of approximate distinct counts. Sketches depend only on the set of values.
SKETCH_ERROR = 0.01


def panel_profile_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the panel by month: size, share of zero labels and number of clipped totals."""
    monthly_stats = Panel(
        materialize(monthly_totals(RetailTables(spark, data_dir).sales))
    ).by_month(
        clipped_low=(F.col(TOTAL) < MIN_LABEL).cast("int"),
        clipped_high=(F.col(TOTAL) > MAX_LABEL).cast("int"),
        observed_zeros=(F.col(LABEL) == 0).cast("int"),
    )
    n_zeros = F.col("filled_rows") + F.col("observed_zeros")
    return monthly_stats.select(
        MONTH,
        "n_shops",
        "n_items",
        "panel_rows",
        "observed_rows",
        "clipped_low",
        "clipped_high",
        (n_zeros / F.col("panel_rows")).alias("zero_share"),
        "min_label",
        "max_label",
        (F.col("label_sum") / F.col("panel_rows")).alias("mean_label"),
    )


PANEL_PROFILE_BY_MONTH_SQL = f"""
WITH {PANEL_CTE}
SELECT date_block_num, count(DISTINCT shop_id) AS n_shops, count(DISTINCT item_id) AS n_items,
    count(*) AS panel_rows, count(total) AS observed_rows,
    count(*) FILTER (total < 0) AS clipped_low, count(*) FILTER (total > 20) AS clipped_high,
    avg((p.item_cnt_month = 0)::INT) AS zero_share, min(p.item_cnt_month) AS min_label,
    max(p.item_cnt_month) AS max_label, avg(p.item_cnt_month) AS mean_label
FROM panel AS p LEFT JOIN totals USING (shop_id, item_id, date_block_num) GROUP BY ALL"""


def approx_panel_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate shop, item, series and panel row counts by month. Only sketches are shuffled."""

    def approx_distinct(column: Column) -> Column:
        return F.approx_count_distinct(column, SKETCH_ERROR)

    return (
        filter_keyed_sales(RetailTables(spark, data_dir).sales)
        .groupBy(MONTH)
        .agg(
            F.count("*").alias("n_rows"),
            approx_distinct(F.col(SHOP)).alias("n_shops"),
            approx_distinct(F.col(ITEM)).alias("n_items"),
            approx_distinct(F.xxhash64(*PAIR_KEYS)).alias("n_series"),
        )
        .withColumn("panel_rows", F.col("n_shops") * F.col("n_items"))
    )


def describe_columns(
    spark: SparkSession, data_dir: str, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Compute count, mean, stddev, range and exact quartiles over the training and scoring rows.

    The statistics are derived from value frequencies, which avoids building the full panel.
    """
    tables = RetailTables(spark, data_dir)
    columns = [*CELL_KEYS, CATEGORY, LABEL]
    panel = Panel(compute_monthly_labels(tables), tables.pairs)
    scoring = with_category(tables.pairs, tables.items).withColumns(
        {MONTH: F.lit(timeline.target_month), LABEL: F.lit(0.0)}
    )

    def unpivot_weighted(df: DataFrame, *entries: tuple) -> DataFrame:
        return df.select(
            explode_rows(
                {
                    "column_name": column,
                    "value": F.lit(value).cast("double"),
                    "weight": weight,
                }
                for column, value, weight in entries
            )
        )

    marginals = panel.margins(tables.items)
    n_cells = F.col("n_rows")
    shop_marginals = marginals.filter(F.col("column_name") == SHOP)
    weighted_values = union_all(
        unpivot_weighted(
            marginals, (F.col("column_name"), F.col("key_value"), n_cells)
        ),
        # Count every cell as label 0, then move each observed cell's weight to its actual label.
        unpivot_weighted(
            shop_marginals, (MONTH, F.col(MONTH), n_cells), (LABEL, 0, n_cells)
        ),
        unpivot_weighted(panel.observed(), (LABEL, 0, -1), (LABEL, F.col(LABEL), 1)),
        unpivot_weighted(scoring, *((name, F.col(name), 1) for name in columns)),
    )
    return describe_weighted(weighted_values, columns)


DESCRIBE_COLUMNS_SQL = f"""
WITH {PANEL_CTE}, described AS (SELECT COLUMNS(*)::DOUBLE FROM (FROM training UNION ALL FROM scoring))
""" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS n, avg({name}) AS mean, stddev_samp({name}) AS std,
        min({name}) AS min_value, quantile_cont({name}, 0.25) AS q25,
        quantile_cont({name}, 0.5) AS q50, quantile_cont({name}, 0.75) AS q75,
        max({name}) AS max_value
    FROM described""" for name in (*CELL_KEYS, CATEGORY, LABEL)
)


def approx_describe_sales(
    spark: SparkSession, data_dir: str, accuracy: int = 5000
) -> DataFrame:
    """Summarise daily prices and unit counts by month, to detect drift and outliers.

    Only the quartiles are approximate. Each is an observed value, with a relative rank error of
    at most 1 / accuracy.
    """

    def build_summary_exprs(column: str) -> dict:
        value = nan_to_null(column)
        return {
            "column_name": column,
            "n": F.count(value),
            "mean": F.avg(value),
            "std": F.stddev_samp(value),
            "min_value": F.min(value),
            **approximate_quartiles(value, accuracy),
            "max_value": F.max(value),
        }

    sales = RetailTables(spark, data_dir).sales.filter(keys_not_null([MONTH]))
    return sales.groupBy(MONTH).agg(
        explode_rows([build_summary_exprs(PRICE), build_summary_exprs(UNITS)])
    )
