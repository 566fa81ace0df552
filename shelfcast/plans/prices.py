"""Monthly price imputation, its backtest, and per-item price statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import CELL_KEYS, ITEM, MONTH, PAIR_KEYS, PRICE
from shelfcast.functions.aggregates import rmse
from shelfcast.functions.history import neighbour_values, value_at
from shelfcast.functions.values import count_non_null, mean_non_null
from shelfcast.jobs.features import compute_monthly_labels
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.panel import Panel, expand_blocks
from shelfcast.operators.profiling import approximate_quartiles
from shelfcast.operators.sales import monthly_valid_sales, filter_valid_sales
from shelfcast.operators.samples import adjacent_prices, with_price_or_default
from shelfcast.operators.series import with_history
from shelfcast.plans.shared_sql import PANEL_CTE, SALES_CTE
from shelfcast.settings import SAMPLE_SCORING_MONTH
from shelfcast.sources.retail import RetailTables
from shelfcast.storage.scratch import materialize

_PRICES_CTE = """
prices AS (
    SELECT shop_id, item_id, date_block_num, avg(item_price) AS price FROM valid GROUP BY ALL)"""

_IS_ADJACENT = """a.shop_id = c.shop_id AND a.item_id = c.item_id
    AND abs(a.date_block_num - c.date_block_num) = 1"""


def panel_price_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel cell's price, falling back to the adjacent months' mean and then to 0."""
    totals = compute_monthly_labels(RetailTables(spark, data_dir), priced=True)
    cells = expand_blocks(Panel(totals).strips(), totals, PRICE)
    prices = cells.withColumns(
        {"own": value_at(0), "adjacent": mean_non_null(neighbour_values(1))}
    )
    source = F.when(F.isnotnull("own"), "own").when(F.isnotnull("adjacent"), "adjacent")
    return with_price_or_default(prices, F.coalesce("own", "adjacent")).select(
        *CELL_KEYS, PRICE, "has_price", source.otherwise("none").alias("price_source")
    )


PANEL_PRICE_FILL_SQL = f"""
WITH {PANEL_CTE}, {_PRICES_CTE},
found AS (
    SELECT c.shop_id, c.item_id, c.date_block_num, own.price AS own, avg(a.price) AS adjacent
    FROM panel AS c
    LEFT JOIN prices AS own USING (shop_id, item_id, date_block_num)
    LEFT JOIN prices AS a ON {_IS_ADJACENT}
    GROUP BY ALL)
SELECT shop_id, item_id, date_block_num, coalesce(own, adjacent, 0) AS item_price,
    (coalesce(own, adjacent) IS NOT NULL)::INT AS has_price,
    CASE WHEN own IS NOT NULL THEN 'own' WHEN adjacent IS NOT NULL THEN 'adjacent' ELSE 'none' END
        AS price_source
FROM found"""


def adjacent_month_prices(
    spark: SparkSession, data_dir: str, month: int = SAMPLE_SCORING_MONTH
) -> DataFrame:
    """Return each pair's prices before and after `month`, and the price imputed from them."""
    return adjacent_prices(
        monthly_valid_sales(RetailTables(spark, data_dir).sales), month
    )


ADJACENT_MONTH_PRICES_SQL = f"""
WITH {SALES_CTE}, {_PRICES_CTE}
SELECT shop_id, item_id, b.price AS price_before, a.price AS price_after,
    coalesce((a.price + b.price) / 2, a.price, b.price) AS imputed_price
FROM (FROM prices WHERE date_block_num = 31) AS b
FULL JOIN (FROM prices WHERE date_block_num = 33) AS a USING (shop_id, item_id)"""


def price_imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of adjacent-month price imputation, by month and neighbour count."""
    prices = with_history(
        monthly_valid_sales(RetailTables(spark, data_dir).sales), PAIR_KEYS, PRICE
    )
    neighbour_prices = neighbour_values(1)
    return prices.groupBy(
        MONTH, count_non_null(neighbour_prices).alias("n_neighbours")
    ).agg(
        F.count("*").alias("n_rows"),
        F.avg(PRICE).alias("mean_price"),
        rmse(mean_non_null(neighbour_prices), PRICE).alias("rmse"),
    )


PRICE_IMPUTATION_BACKTEST_SQL = f"""
WITH {SALES_CTE}, {_PRICES_CTE},
imputed AS (
    SELECT c.*, count(a.price)::INT AS n_neighbours, avg(a.price) AS estimate
    FROM prices AS c LEFT JOIN prices AS a ON {_IS_ADJACENT} GROUP BY ALL)
SELECT date_block_num, n_neighbours, count(*) AS n_rows, avg(price) AS mean_price,
    sqrt(avg((estimate - price) ** 2)) AS rmse
FROM imputed GROUP BY ALL"""


def mistyped_prices(
    spark: SparkSession, data_dir: str, factor: float = 20.0
) -> DataFrame:
    """Find outlier prices at least `factor` times above or below the item's modal price.

    These pass validation, so they distort the monthly means and the prices imputed from them.
    """
    sales = filter_valid_sales(RetailTables(spark, data_dir).sales)
    price_counts = materialize(
        sales.groupBy(ITEM, PRICE).agg(F.count("*").alias("n_rows"))
    )
    price_mode = F.min_by(PRICE, F.struct(-F.col("n_rows"), PRICE))
    modal_prices = price_counts.groupBy(ITEM).agg(price_mode.alias("usual_price"))
    price_ratios = lookup_join(price_counts, modal_prices, [ITEM]).withColumn(
        "ratio", F.col(PRICE) / F.col("usual_price")
    )
    return price_ratios.filter(
        (F.col("ratio") >= factor) | (F.col("ratio") <= 1 / factor)
    )


MISTYPED_PRICES_SQL = f"""
WITH {SALES_CTE}
SELECT item_id, item_price, count(*) AS n_rows,
    first(item_price) OVER (PARTITION BY item_id ORDER BY count(*) DESC, item_price) AS usual_price,
    item_price / usual_price AS ratio
FROM valid GROUP BY item_id, item_price QUALIFY ratio >= 20 OR ratio <= 1 / 20"""


def approx_item_price_quartiles(
    spark: SparkSession, data_dir: str, accuracy: int = 500
) -> DataFrame:
    """Compute each item's price range and approximate quartiles.

    The quartiles are robust to mistyped prices. Each is an observed price, with a relative rank
    error of at most 1 / accuracy.
    """
    quartiles = approximate_quartiles(F.col(PRICE), accuracy)
    return (
        filter_valid_sales(RetailTables(spark, data_dir).sales)
        .groupBy(ITEM)
        .agg(
            F.count("*").alias("n"),
            F.min(PRICE).alias("min_price"),
            *(quartile.alias(name) for name, quartile in quartiles.items()),
            F.max(PRICE).alias("max_price"),
        )
    )
