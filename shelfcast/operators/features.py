"""Build training and scoring features from panel cells, shop-item pairs and their calendar lags."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import CATEGORY, CELL_KEYS, ITEM, LABEL, MONTH, PAIR_KEYS, SHOP
from shelfcast.functions.history import lag_value, value_at
from shelfcast.operators.dimensions import with_category
from shelfcast.operators.panel import Panel, expand_blocks, build_pair_blocks
from shelfcast.operators.series import build_histories
from shelfcast.settings import TIMELINE, Timeline
from shelfcast.storage.scratch import materialize

# Keys used as numeric features are copied so they can be scaled without changing the originals.
_KEY_COPIES = {f"{key}_ft": key for key in (SHOP, ITEM, CATEGORY, MONTH)}


def lag_columns(timeline: Timeline = TIMELINE) -> dict[str, int]:
    """Map each lag column name to its lag in months."""
    return {f"{LABEL}_lag_{lag}": lag for lag in timeline.lags}


def feature_columns(timeline: Timeline = TIMELINE) -> list[str]:
    """Return the model input columns, which include both the category and its key copy."""
    return [CATEGORY, *lag_columns(timeline), *_KEY_COPIES]


def feature_table_columns(timeline: Timeline = TIMELINE) -> list[str]:
    return [*CELL_KEYS, CATEGORY, LABEL, *lag_columns(timeline), *_KEY_COPIES]


def _filter_required_totals(
    totals: DataFrame, months: list[int], timeline: Timeline
) -> DataFrame:
    """Keep the totals needed for the labels and lags of `months`, up to `timeline.last_month`."""
    required_months = {month - lag for month in months for lag in (0, *timeline.lags)}
    return totals.filter(
        F.col(MONTH).isin(
            sorted(m for m in required_months if m <= timeline.last_month)
        )
    )


def cells_with_history(
    totals: DataFrame,
    pairs: DataFrame,
    months: list[int],
    timeline: Timeline = TIMELINE,
    add_item_columns: Callable[[DataFrame], DataFrame] | None = None,
    **other_histories: str,
) -> DataFrame:
    """Return panel cells with label and history for the forecast shops in the given months.

    Target month rows come from `pairs`, with a placeholder label of 0. `add_item_columns` can add
    shop-independent columns; it is applied to the blocks before they are expanded into cells.
    """
    past_months = [month for month in months if month <= timeline.last_month]
    blocks = Panel(totals, pairs).where_month(F.col(MONTH).isin(past_months)).strips()
    if timeline.target_month in months:
        blocks = blocks.unionByName(build_pair_blocks(pairs, timeline.target_month))
    if add_item_columns is not None:
        blocks = add_item_columns(blocks)
    cells = expand_blocks(
        blocks, _filter_required_totals(totals, months, timeline), **other_histories
    )
    return cells.withColumns({LABEL: lag_value(0), "observed": value_at(0).isNotNull()})


def _with_key_copies(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.col(key).cast("double") for name, key in _KEY_COPIES.items()}
    )


def with_features(df: DataFrame, timeline: Timeline = TIMELINE) -> DataFrame:
    """Add lag features and key copies. Requires the key, category and history columns."""
    lags = {name: lag_value(lag) for name, lag in lag_columns(timeline).items()}
    return _with_key_copies(df.withColumns(lags))


def feature_rows(
    totals: DataFrame,
    pairs: DataFrame,
    items: DataFrame,
    timeline: Timeline = TIMELINE,
    months: list[int] | None = None,
) -> DataFrame:
    """Build the feature table for all or selected months. Zero-filled rows have `observed` false."""
    months = timeline.feature_months if months is None else months
    cells = cells_with_history(
        totals, pairs, months, timeline, partial(with_category, items=items)
    )
    return with_features(cells, timeline).select(
        *feature_table_columns(timeline), "observed"
    )


def materialize_features(df: DataFrame) -> DataFrame:
    """Materialize features for reuse. Key copies are cheaper to recompute than to store."""
    return _with_key_copies(materialize(df.drop(*_KEY_COPIES)))


def get_recent_histories(
    totals: DataFrame, months: list[int], timeline: Timeline
) -> DataFrame:
    """Return each pair's history, limited to what is needed to forecast the given months."""
    return build_histories(
        _filter_required_totals(totals, months, timeline), PAIR_KEYS, LABEL
    )


def scoring_rows(
    pairs: DataFrame, histories: DataFrame, items: DataFrame, month: int
) -> DataFrame:
    """Add the category, history and month that `with_features` needs, keeping each pair's id."""
    return (
        with_category(pairs, items)
        .join(histories, PAIR_KEYS, "left")
        .withColumn(MONTH, F.lit(month))
    )
