"""Join sales and shop-item pairs to the shop, item and category dimensions.

Any table can be skewed by shop or category. Only daily data can be skewed by item: monthly data and
pairs have at most one row per item, shop and month, so a regular join on item is balanced.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import CATEGORY, ITEM, SHOP
from shelfcast.functions.values import fill_null
from shelfcast.operators.joins import lookup_join
from shelfcast.settings import UNKNOWN_CATEGORY


def drop_name_columns(dimension: DataFrame, key: str) -> DataFrame:
    """Drop display columns (those whose name contains `name`), except for the key."""
    return dimension.drop(*(c for c in dimension.columns if "name" in c and c != key))


def with_category(rows: DataFrame, items: DataFrame) -> DataFrame:
    """Add the category to monthly rows or pairs, using 0 for unknown or uncategorized items."""
    return rows.join(items.select(ITEM, CATEGORY), ITEM, "left").withColumn(
        CATEGORY, fill_null(CATEGORY, UNKNOWN_CATEGORY)
    )


def _plain_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    return rows.join(lookup, keys, how)


def filter_by_dimension(
    rows: DataFrame, dimension: DataFrame, key: str, skewed: bool = True
) -> DataFrame:
    """Keep rows whose key exists in the dimension and add its columns, excluding display names."""
    join_func = lookup_join if skewed else _plain_join
    return join_func(rows, drop_name_columns(dimension, key), [key], "inner")


def flag_in_dimension(
    rows: DataFrame, dimension: DataFrame, key: str, flag_col: str, skewed: bool = True
) -> DataFrame:
    """Like `filter_by_dimension`, but keep all rows and mark the matches in `flag_col`."""
    join_func = lookup_join if skewed else _plain_join
    lookup = drop_name_columns(dimension, key).withColumn(flag_col, F.lit(True))
    return join_func(rows, lookup, [key], "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def items_with_known_category(items: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the id and category of each item whose category exists in `categories`."""
    return filter_by_dimension(drop_name_columns(items, ITEM), categories, CATEGORY)


def filter_known_keys(
    rows: DataFrame,
    items: DataFrame,
    shops: DataFrame,
    categories: DataFrame,
    daily: bool = True,
) -> DataFrame:
    """Keep rows that match the shop, item and category dimensions, and add the category."""
    rows = filter_by_dimension(rows, shops, SHOP)
    return filter_by_dimension(
        rows, items_with_known_category(items, categories), ITEM, skewed=daily
    )


def flag_known_keys(
    rows: DataFrame,
    items: DataFrame,
    shops: DataFrame,
    categories: DataFrame,
    daily: bool = True,
) -> DataFrame:
    """Add the category and the `known_shop`, `known_item` and `known_category` flags."""
    rows = flag_in_dimension(rows, shops, SHOP, "known_shop")
    rows = flag_in_dimension(rows, items, ITEM, "known_item", skewed=daily)
    return flag_in_dimension(rows, categories, CATEGORY, "known_category")
