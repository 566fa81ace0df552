"""DataFrame helpers shared by all corpus operators, such as id deduplication and side-table joins."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from shelfcast.storage.scratch import materialize, create_small_dataframe

# A broadcast hash table with this many values takes tens of megabytes.
MAX_BROADCAST_VALUES = 1_500_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sanitised_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def _count_values(column: StructField) -> Column:
    if not isinstance(column.dataType, ArrayType):
        return F.lit(1)
    element_type = column.dataType.elementType
    n_fields = len(element_type) if isinstance(element_type, StructType) else 1
    return 1 + n_fields * F.coalesce(F.array_size(column.name), F.lit(0))


def prepare_join_side(side_df: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is small enough.

    The size estimate assumes columns of numbers, digests or flat arrays of them. Broadcasting
    avoids shuffling the texts on the other side. Larger tables use a plain shuffle of both sides,
    so adaptive query execution (AQE) can split skewed partitions.
    """
    materialized_df = materialize(side_df)
    n_values = (
        materialized_df.agg(
            F.sum(sum(map(_count_values, materialized_df.schema)))
        ).first()[0]
        or 0
    )
    return (
        F.broadcast(materialized_df)
        if n_values <= MAX_BROADCAST_VALUES
        else materialized_df
    )


def join_side_table(
    rows: DataFrame, side_df: DataFrame, key: str = "doc_id", how: str = "left"
) -> DataFrame:
    """Join `prepare_join_side(side_df)` to `rows`, replacing non-key columns of the same name."""
    return rows.drop(*set(side_df.columns) - {key}).join(
        prepare_join_side(side_df), key, how
    )


def deduplicate_by_id(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and keep one row per id: the one whose JSON sorts last.

    Duplicates are detected from the id column alone, and only those rows are aggregated in full.
    """
    rows = rows.filter(F.col(key).isNotNull()).withColumn(key, F.col(key).cast("long"))
    dup_ids_df = rows.groupBy(key).count().filter("count > 1").select(key)
    if dup_ids_df.isEmpty():
        return rows
    dup_ids_df = prepare_join_side(dup_ids_df)
    row = F.struct(*(rows[i] for i in range(len(rows.columns))))
    deduped_df = rows.join(dup_ids_df, key, "left_semi").groupBy(key)
    deduped_df = deduped_df.agg(F.max_by(row, F.to_json(row)).alias("row")).select(
        "row.*"
    )
    return rows.join(dup_ids_df, key, "left_anti").unionByName(deduped_df)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by id and select `doc_id` and a non-null `text`."""
    return deduplicate_by_id(docs).select("doc_id", sanitised_text())


def with_rank(
    rows: DataFrame, *order: Column | str, n_ranges: int | None = None
) -> DataFrame:
    """Add `rank`, a zero-based global row number, by sorting range partitions in parallel."""
    partitioned_df = rows.repartitionByRange(*([n_ranges] if n_ranges else []), *order)
    # The lower 33 bits hold the zero-based row index within a partition; the rest, the partition id.
    row_id = F.monotonically_increasing_id()
    partition_id = F.shiftright("rank", 33)
    sorted_df = materialize(
        partitioned_df.sortWithinPartitions(*order).withColumn("rank", row_id)
    )
    partition_sizes = dict(sorted(sorted_df.groupBy(partition_id).count().collect()))
    offsets = zip(
        partition_sizes, accumulate(partition_sizes.values(), initial=0), strict=False
    )
    offsets = F.broadcast(
        create_small_dataframe(rows.sparkSession, offsets, "part long, start long")
    )
    rank = offsets["start"] + F.col("rank") % 2**33
    joined_df = sorted_df.join(offsets, partition_id == offsets["part"])
    return joined_df.select(
        *(sorted_df[name] for name in rows.columns), rank.alias("rank")
    )


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53


def hash_sample(rows: DataFrame, max_rows: int, key: str = "doc_id") -> DataFrame:
    """Deterministically sample up to `max_rows` rows for model fitting, regardless of partitioning.

    Rows are prefiltered so that each partition does not send its full top-k to the final task.
    """
    candidates_df = rows.filter(hash_uniform(key) * rows.count() < 2 * max_rows + 100)
    return candidates_df.orderBy(hash_uniform(key), key).limit(max_rows)
