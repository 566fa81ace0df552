"""The zero-filled panel and the features derived from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import CATEGORY, CELL_KEYS, LABEL, MONTH
from shelfcast.jobs.features import (
    build_features,
    build_model_inputs,
    compute_monthly_labels,
)
from shelfcast.operators import splits
from shelfcast.operators.drift import compute_feature_drift
from shelfcast.operators.features import feature_columns, feature_rows
from shelfcast.operators.lags import LAGGABLE_COLUMNS, cells_with_lags, lag_names
from shelfcast.operators.panel import Panel
from shelfcast.plans.shared_sql import PANEL_CTE
from shelfcast.settings import TIMELINE, Timeline
from shelfcast.sources.retail import RetailTables
from shelfcast.storage.scratch import create_small_dataframe


def feature_table(
    spark: SparkSession, data_dir: str, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Build the feature table used by all models, with one row per shop, item and month.

    It contains the forecast shops' zero-filled panel, starting at the first month with all lags
    available, plus the forecast pairs in the target month. Input validation results are logged.
    """
    return build_features(RetailTables(spark, data_dir), timeline).rows


FEATURE_TABLE_SQL = f"WITH {PANEL_CTE} FROM features"


def scaled_feature_table(
    spark: SparkSession, data_dir: str, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Return the feature table standardised with statistics from the training months only."""
    scaled_df = build_model_inputs(RetailTables(spark, data_dir), timeline).rows
    return scaled_df.select(*CELL_KEYS, LABEL, *feature_columns(timeline))


_STANDARDISED_FEATURES = ", ".join(
    f"""({name} - (SELECT avg({name}) FROM fitted))
        / (SELECT if(stddev_pop({name}) = 0, 1, stddev_pop({name})) FROM fitted) AS {name}"""
    for name in feature_columns()
)
SCALED_FEATURE_TABLE_SQL = f"""
WITH {PANEL_CTE},
fitted AS (FROM features WHERE date_block_num < (SELECT max(date_block_num) FROM features))
SELECT shop_id, item_id, date_block_num, item_cnt_month, {_STANDARDISED_FEATURES} FROM features"""


def zero_filled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join each month's active shops and items, filling missing sales with 0."""
    return Panel(compute_monthly_labels(RetailTables(spark, data_dir))).cells()


ZERO_FILLED_PANEL_SQL = f"WITH {PANEL_CTE} FROM panel"


def multi_column_lags(
    spark: SparkSession,
    data_dir: str,
    timeline: Timeline = TIMELINE,
    columns: Sequence[str] = LAGGABLE_COLUMNS,
) -> DataFrame:
    """Return lags of the pair's price and of mean item and shop sales for each feature row."""
    tables = RetailTables(spark, data_dir)
    lagged_df = cells_with_lags(
        compute_monthly_labels(tables, priced=True), tables.pairs, columns, timeline
    )
    return lagged_df.select(*CELL_KEYS, *lag_names(columns, timeline))


_LAG_VALUES = ", ".join(
    f"coalesce(lag_{lag}.{column}, 0) AS {name}"
    for name, (column, lag) in lag_names(LAGGABLE_COLUMNS).items()
)
_LAG_JOINS = " ".join(
    f"""LEFT JOIN valued AS lag_{k} ON lag_{k}.shop_id = c.shop_id AND lag_{k}.item_id = c.item_id
        AND lag_{k}.date_block_num = c.date_block_num - {k}"""
    for k in TIMELINE.lags
)
MULTI_COLUMN_LAGS_SQL = f"""
WITH {PANEL_CTE},
prices AS (
    SELECT shop_id, item_id, date_block_num, avg(item_price) AS price FROM valid GROUP BY ALL),
valued AS (
    SELECT shop_id, item_id, date_block_num, price AS item_price,
        avg(item_cnt_month) OVER (PARTITION BY date_block_num, item_id) AS item_mean,
        avg(item_cnt_month) OVER (PARTITION BY date_block_num, shop_id) AS shop_mean
    FROM training LEFT JOIN prices USING (shop_id, item_id, date_block_num))
SELECT c.shop_id, c.item_id, c.date_block_num, {_LAG_VALUES}
FROM combined AS c {_LAG_JOINS} WHERE c.date_block_num >= 12"""


def scoring_feature_drift(
    spark: SparkSession, data_dir: str, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Measure per-feature drift of the scoring rows against the training and validation rows.

    Validation error is a poor estimate of forecast error when the distributions differ.
    """
    tables = RetailTables(spark, data_dir)
    features_df = feature_rows(
        compute_monthly_labels(tables), tables.pairs, tables.items, timeline
    )
    baseline_filters = {
        "training": F.col(MONTH) < timeline.last_month,
        "validation": F.col(MONTH) == timeline.last_month,
    }
    scoring_filter = F.col(MONTH) == timeline.target_month
    return compute_feature_drift(
        features_df, _drift_feature_columns(timeline), scoring_filter, baseline_filters
    )


def _drift_feature_columns(timeline: Timeline = TIMELINE) -> list[str]:
    """List drift features, excluding the month (differs by design) and the redundant category."""
    return [
        name
        for name in feature_columns(timeline)
        if name not in (CATEGORY, f"{MONTH}_ft")
    ]


SCORING_FEATURE_DRIFT_SQL = f"""
WITH {PANEL_CTE},
long AS (UNPIVOT features ON {", ".join(_drift_feature_columns())} INTO NAME feature VALUE x),
sides AS (
    FROM (VALUES ('training', 12, 32), ('validation', 33, 33)) AS b(baseline, since, until),
        unnest({_drift_feature_columns()}) AS f(feature)),
counts AS (
    SELECT baseline, feature, x, count(*) FILTER (date_block_num BETWEEN since AND until) AS b,
        count(*) FILTER (date_block_num = 34) AS s
    FROM sides LEFT JOIN long USING (feature) GROUP BY ALL),
gaps AS (
    SELECT *, abs(sum(b) OVER rising / nullif(sum(b) OVER whole, 0)
        - sum(s) OVER rising / nullif(sum(s) OVER whole, 0)) AS gap
    FROM counts WINDOW whole AS (PARTITION BY baseline, feature), rising AS (whole ORDER BY x))
SELECT baseline, feature, sum(b)::BIGINT AS baseline_rows, sum(s)::BIGINT AS scoring_rows,
    sum(b * x) / nullif(sum(b), 0) AS baseline_mean, sum(s * x) / nullif(sum(s), 0) AS scoring_mean,
    max(gap) AS distance,
    if(distance IS NULL, NULL, sum(if(b = 0, s, 0)) / sum(s)) AS unseen_share
FROM gaps GROUP BY baseline, feature"""


def time_split_folds(
    spark: SparkSession, data_dir: str, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Return the train and test row counts and mean labels for every validation split.

    `latest` and `expanding` split the feature rows; `leave_out` splits all shops' observed totals.
    """
    tables = RetailTables(spark, data_dir)
    totals = compute_monthly_labels(tables)
    is_training = F.col(MONTH).between(
        timeline.first_training_month, timeline.last_month
    )
    panel = Panel(totals, tables.pairs).where_month(is_training)
    scoring_df = tables.pairs.withColumn(MONTH, F.lit(timeline.target_month))
    scoring_stats = scoring_df.groupBy(MONTH).agg(F.count("*"), F.lit(0.0))
    feature_month_stats = create_small_dataframe(
        spark,
        panel.by_month()
        .select(MONTH, "panel_rows", "label_sum")
        .union(scoring_stats)
        .collect(),
        f"{MONTH} int, n_rows bigint, label_sum double",
    )
    observed_month_stats = totals.groupBy(MONTH).agg(
        F.count("*").alias("n_rows"), F.sum(LABEL).alias("label_sum")
    )

    walk_forward_splits = [
        splits.expanding(month) for month in timeline.walk_forward_months
    ]
    if latest_split := splits.latest(feature_month_stats):
        walk_forward_splits.append(latest_split)
    holdout_splits = [splits.leave_out(month) for month in timeline.backtest_months]
    return splits.describe_splits(feature_month_stats, walk_forward_splits).unionByName(
        splits.describe_splits(observed_month_stats, holdout_splits)
    )


TIME_SPLIT_FOLDS_SQL = f"""
WITH {PANEL_CTE},
folds AS (
    SELECT 'latest' AS scheme, max(date_block_num) AS test_month FROM features HAVING count(*) > 0
    UNION ALL SELECT 'expanding', unnest(range(27, 35))::INT
    UNION ALL SELECT 'leave_out', unnest(range(31, 34))::INT),
labels AS (
    SELECT unnest(['latest', 'expanding']) AS scheme, date_block_num, item_cnt_month FROM features
    UNION ALL SELECT 'leave_out', date_block_num, item_cnt_month FROM totals),
sides AS (
    SELECT scheme, test_month, item_cnt_month, date_block_num = test_month AS tests,
        if(scheme = 'expanding', date_block_num < test_month, NOT tests) AS trains
    FROM folds LEFT JOIN labels USING (scheme))
SELECT scheme, test_month,
    count(*) FILTER (trains) AS train_rows, count(*) FILTER (tests) AS test_rows,
    avg(item_cnt_month) FILTER (trains) AS train_mean,
    avg(item_cnt_month) FILTER (tests) AS test_mean
FROM sides GROUP BY ALL"""
