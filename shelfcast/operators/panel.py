"""The zero-filled panel: the cross join of active shops and active items in each month.

A model trained only on recorded sales never learns that most pairs sell nothing, so the zero rows
are needed. They outnumber the monthly totals about eight to one, so they are generated last and
never shuffled. Until then the panel is represented as *blocks*: an item, a month, and an array of
at most 32 shops. Counts and means over the panel are computed without generating the zero rows.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import CATEGORY, CELL_KEYS, HISTORY, ITEM, LABEL, MONTH, SHOP
from shelfcast.functions.aggregates import sum_or_zero
from shelfcast.functions.history import collect_history, lag_value, value_at
from shelfcast.operators.dimensions import flag_in_dimension, with_category
from shelfcast.operators.joins import salted_join, union_all
from shelfcast.storage.scratch import materialize

# Shops whose ids differ only in the lowest five bits share a group, so a group has at most 32.
_SHOP_GROUP_BITS = 5
_SHOP_GROUP = "shop_group"


def _shop_group() -> Column:
    return F.shiftright(SHOP, _SHOP_GROUP_BITS).alias(_SHOP_GROUP)


def _get_active_keys(totals: DataFrame, key: str) -> DataFrame:
    return totals.select(MONTH, key).distinct()


def _build_panel_blocks(shops: DataFrame, items: DataFrame) -> DataFrame:
    shop_groups = shops.groupBy(MONTH, _shop_group()).agg(
        F.collect_list(SHOP).alias("shops")
    )
    return salted_join(items, shop_groups, [MONTH], spread_by=ITEM)


@dataclass(frozen=True)
class Panel:
    """A lazy representation of the zero-filled panel defined by the monthly totals.

    If `pairs` is given, the panel is restricted to the forecast shops. Items still come from all
    shops, so an item that sold only elsewhere gets zero rows in the forecast shops.
    """

    totals: DataFrame
    pairs: DataFrame | None = None

    def where_month(self, condition: Column) -> "Panel":
        return replace(self, totals=self.totals.filter(condition))

    def observed(self) -> DataFrame:
        """Return the cells that have a monthly total."""
        return self._flagged(self.totals).filter("kept").drop("kept")

    def strips(self) -> DataFrame:
        """Return the panel as blocks, the input to `expand_blocks`."""
        return _build_panel_blocks(
            self._of_kept_shops(_get_active_keys(self.totals, SHOP)),
            _get_active_keys(self.totals, ITEM),
        )

    def cells(self) -> DataFrame:
        """Return every cell with its label and an `observed` flag, false if zero-filled."""
        return expand_blocks(self.strips(), self.totals).select(
            *CELL_KEYS,
            lag_value(0).alias(LABEL),
            value_at(0).isNotNull().alias("observed")
        )

    def by_month(self, **sum_exprs: Column) -> DataFrame:
        """Compute monthly row counts, label sum and range, and extra sums over observed cells."""
        return self._monthly_figures(self._of_kept_shops, [MONTH], sum_exprs)

    def by_month_and_restriction(self) -> DataFrame:
        """Compute `by_month` for all shops and forecast shops (`restricted`) in one aggregation."""
        scopes = F.when(F.col("kept"), F.lit([False, True])).otherwise(F.lit([False]))

        def explode_scopes(per_shop: DataFrame) -> DataFrame:
            return self._flagged(per_shop, skewed=False).withColumn(
                "restricted", F.explode(scopes)
            )

        return self._monthly_figures(explode_scopes, [MONTH, "restricted"], {})

    def _monthly_figures(
        self,
        select_shops: Callable[[DataFrame], DataFrame],
        keys: list[str],
        sum_exprs: dict,
    ) -> DataFrame:
        sum_exprs = {"observed_rows": F.lit(1), "label_sum": F.col(LABEL), **sum_exprs}
        metrics = [(name, F.sum, expr) for name, expr in sum_exprs.items()]
        metrics += [("min_label", F.min, LABEL), ("max_label", F.max, LABEL)]
        per_shop = self.totals.groupBy(MONTH, SHOP).agg(
            *(agg_fn(value).alias(name) for name, agg_fn, value in metrics)
        )
        shop_stats = (
            select_shops(per_shop)
            .groupBy(keys)
            .agg(
                F.count("*").alias("n_shops"),
                *(agg_fn(n).alias(n) for n, agg_fn, _ in metrics)
            )
        )
        item_counts = self.totals.groupBy(MONTH).agg(
            F.count_distinct(ITEM).alias("n_items")
        )
        has_zeros = F.col("filled_rows") > 0
        return (
            shop_stats.join(item_counts, MONTH)
            .withColumn("panel_rows", F.col("n_shops") * F.col("n_items"))
            .withColumn("filled_rows", F.col("panel_rows") - F.col("observed_rows"))
            .withColumn(
                "min_label", F.when(has_zeros, 0.0).otherwise(F.col("min_label"))
            )
        )

    def margins(self, items: DataFrame | None = None) -> DataFrame:
        """Compute the monthly cell count and label sum for each shop, item and category.

        Returns `column_name`, `key_value`, the month, `n_rows` and `label_sum`. The totals are
        scanned once and their sums materialized, so the result is cheap to reuse. Categories are
        included only if the `items` catalogue is given.
        """
        sums = materialize(
            self._flagged(self.totals)
            .groupingSets(
                [[MONTH, SHOP, "kept"], [MONTH, ITEM]], MONTH, SHOP, "kept", ITEM
            )
            .agg(sum_or_zero(F.when(F.col("kept"), F.col(LABEL))).alias("label_sum"))
        )
        shop_sums = sums.filter("kept")
        item_sums = sums.filter(F.isnotnull(ITEM))

        def with_cell_count(
            key_sums: DataFrame, key: str, other_sums: DataFrame
        ) -> DataFrame:
            """Add `n_rows`: the month's item count for a shop, or its shop count for an item."""
            counts = other_sums.groupBy(MONTH).agg(F.count("*").alias("n_rows"))
            return salted_join(key_sums, counts, [MONTH], spread_by=key)

        margins_by_key = {
            SHOP: with_cell_count(shop_sums, SHOP, item_sums),
            ITEM: with_cell_count(item_sums, ITEM, shop_sums),
        }
        if items is not None:
            margins_by_key[CATEGORY] = (
                with_category(margins_by_key[ITEM], items)
                .groupBy(MONTH, CATEGORY)
                .agg(
                    F.sum("n_rows").alias("n_rows"),
                    F.sum("label_sum").alias("label_sum"),
                )
            )
        return union_all(
            *(
                df.unpivot(
                    [MONTH, "n_rows", "label_sum"], key, "column_name", "key_value"
                )
                for key, df in margins_by_key.items()
            )
        )

    def _of_kept_shops(self, per_shop: DataFrame) -> DataFrame:
        """Filter to the forecast shops. Expects one row per shop and month, to avoid join skew."""
        if self.pairs is None:
            return per_shop
        return per_shop.join(self.pairs.select(SHOP).distinct(), SHOP)

    def _flagged(self, df: DataFrame, skewed: bool = True) -> DataFrame:
        if self.pairs is None:
            return df.withColumn("kept", F.lit(True))
        return flag_in_dimension(
            df, self.pairs.select(SHOP).distinct(), SHOP, "kept", skewed
        )


def get_changed_cells(existing: DataFrame, changed: DataFrame) -> DataFrame:
    """Return the cells to upsert when new or revised totals are applied to the `existing` ones.

    These are the revised cells themselves, plus the cells that each month's new shops and new items
    add to its panel.
    """
    shops = _get_active_keys(existing, SHOP)
    items = _get_active_keys(existing, ITEM)
    new_shops = _get_active_keys(changed, SHOP).subtract(shops)
    new_items = _get_active_keys(changed, ITEM).subtract(items)
    new_blocks = _build_panel_blocks(shops.union(new_shops), new_items).unionByName(
        _build_panel_blocks(new_shops, items)
    )
    inserted = expand_blocks(new_blocks, changed).select(
        *CELL_KEYS, lag_value(0).alias(LABEL)
    )
    updated = salted_join(
        changed.join(items, [MONTH, ITEM]), shops, [MONTH, SHOP], spread_by=ITEM
    )
    return inserted.union(updated.select(*CELL_KEYS, LABEL))


def build_pair_blocks(pairs: DataFrame, month: int) -> DataFrame:
    """Group the forecast pairs into blocks for the given month."""
    blocks = pairs.groupBy(ITEM, _shop_group()).agg(F.collect_set(SHOP).alias("shops"))
    return blocks.withColumn(MONTH, F.lit(month))


def expand_blocks(
    blocks: DataFrame, monthly: DataFrame, value: str = LABEL, **extra_histories: str
) -> DataFrame:
    """Explode blocks to one row per cell and add each pair's history of `value`.

    Other block columns are preserved. `extra_histories` maps additional history names to their
    source columns. A history is null for a pair with no sales. Both aggregations and the join share
    one shuffle. A sort-merge join is forced because the optimiser underestimates the size of the
    nested maps.
    """
    keys = [ITEM, _SHOP_GROUP]
    sources = {HISTORY: value, **extra_histories}
    group_histories = (
        monthly.select(*CELL_KEYS, *sources.values(), _shop_group())
        .repartition(*keys)
        .groupBy(*keys, SHOP)
        .agg(*(collect_history(column).alias(name) for name, column in sources.items()))
        .groupBy(keys)
        .agg(
            *(
                F.map_from_entries(F.collect_list(F.struct(SHOP, n))).alias(n)
                for n in sources
            )
        )
    )
    return (
        blocks.join(group_histories.hint("merge"), keys, "left")
        .withColumn(SHOP, F.explode("shops"))
        .withColumns({name: F.try_element_at(name, F.col(SHOP)) for name in sources})
        .drop(_SHOP_GROUP, "shops")
    )
