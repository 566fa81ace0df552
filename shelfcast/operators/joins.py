"""Joins and group totals that handle skewed keys."""

from functools import partial, reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.tasks import estimate_num_tasks
from shelfcast.storage.scratch import materialize

# Lookup rows are narrow (a few ids, numbers or a file name), so this amounts to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

# Any key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000

MAX_SALTS = 1024

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

JoinType = Literal["inner", "left"]


def keys_not_null(keys: list[str]) -> Column:
    """Return a condition that is true when all key columns are non-null."""
    return reduce(and_, (F.col(key).isNotNull() for key in keys))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def is_broadcastable(lookup: DataFrame) -> bool:
    """Check whether a narrow table is small enough to broadcast. Triggers a count."""
    return lookup.count() <= MAX_BROADCAST_ROWS


def _get_hot_keys(key_counts: DataFrame) -> DataFrame:
    """Return the top rows by `n_facts`, materialized so that every consumer sees the same keys."""
    return materialize(
        key_counts.orderBy(F.desc("n_facts")).limit(MAX_HOT_KEYS).drop("n_facts")
    )


def _split_and_join_skewed(
    facts: DataFrame, hot: DataFrame, keys: list[str], how: JoinType
) -> tuple[DataFrame, DataFrame]:
    """Broadcast-join facts with hot or null keys. Return the joined rows and the remaining facts."""
    flagged_df = facts.join(
        F.broadcast(hot.withColumn("is_hot", F.lit(True))), keys, how
    )
    joined_df = flagged_df.filter(F.col("is_hot") | ~keys_not_null(keys)).drop("is_hot")
    return joined_df, facts.filter(keys_not_null(keys)).join(
        F.broadcast(hot), keys, "left_anti"
    )


def _shuffle_hash_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: JoinType
) -> DataFrame:
    """Use a shuffle hash join to avoid sorting the facts, bounding each lookup partition's size."""
    n_partitions = max(
        estimate_num_tasks(lookup),
        int(facts.sparkSession.conf.get(_PARTITIONS_SETTING)),
    )
    partitioned_lookup = lookup.repartition(n_partitions, *keys).hint("shuffle_hash")
    return facts.repartition(n_partitions, *keys).join(partitioned_lookup, keys, how)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: JoinType = "left"
) -> DataFrame:
    """Join skewed facts to a narrow lookup table with at most one row per key.

    The lookup table is counted first, so it should be cheap to read. A small table is broadcast in
    full. For a large table, only hot keys are broadcast and the rest use a shuffle hash join.
    """
    if is_broadcastable(lookup):
        return facts.join(F.broadcast(lookup), keys, how)
    key_counts = facts.groupBy(keys).agg(F.count("*").alias("n_facts"))
    hot_lookup = _get_hot_keys(_shuffle_hash_join(key_counts, lookup, keys, "inner"))
    joined_df, remaining_df = _split_and_join_skewed(facts, hot_lookup, keys, how)
    return _shuffle_hash_join(remaining_df, lookup, keys, how).unionByName(joined_df)


def with_group_total(
    facts: DataFrame, keys: list[str], value: Column, name: str
) -> DataFrame:
    """Add the per-group sum of `value` as column `name`, or null for rows with a null key.

    A window shuffles a whole group to one task, so hot keys are pre-aggregated instead.
    """
    groups = facts.filter(keys_not_null(keys)).groupBy(keys)
    hot_totals = _get_hot_keys(
        groups.agg(F.count("*").alias("n_facts"), F.sum(value).alias(name))
    )
    joined_df, remaining_df = _split_and_join_skewed(facts, hot_totals, keys, "left")
    return remaining_df.withColumn(
        name, F.sum(value).over(Window.partitionBy(keys))
    ).unionByName(joined_df)


def salted_join(
    facts: DataFrame,
    small_df: DataFrame,
    keys: list[str],
    spread_by: str,
    how: JoinType = "inner",
) -> DataFrame:
    """Join on low-cardinality keys, such as month, using salting to spread each key across tasks.

    Facts are salted with a hash of `spread_by`, and the small side is replicated for each salt.
    Unlike `lookup_join`, this triggers no Spark actions, which is useful when the small side is
    expensive to compute.
    """
    n_salts = min(int(facts.sparkSession.conf.get(_PARTITIONS_SETTING)), MAX_SALTS)
    salted_df = facts.withColumn("salt", F.pmod(F.hash(spread_by), F.lit(n_salts)))
    replicated_df = small_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    return salted_df.join(replicated_df, [*keys, "salt"], how).drop("salt")
