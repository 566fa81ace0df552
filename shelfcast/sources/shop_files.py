"""Monthly totals stored as per-shop CSV files, with the shop id encoded only in the path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import CELL_KEYS, ITEM, MONTH, SHOP, TOTAL
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.sales import with_label
from shelfcast.storage.formats import CSV
from shelfcast.storage.scratch import materialize
from shelfcast.storage.table import Table

SHOP_FILE_SCHEMA = "shop_id bigint, item bigint, month int, cnt double"

# Maps each header name in a shop file to its column name and SQL type.
_HEADER_MAPPING = {
    "item": (ITEM, "bigint"),
    "month": (MONTH, "int"),
    "cnt": (TOTAL, "double"),
}


def shop_store(spark: SparkSession, output: str) -> Table:
    """Return the CSV table of totals, partitioned by shop."""
    return _open_store(spark, f"{output}/shops")


def _open_store(spark: SparkSession, root: str) -> Table:
    return Table(spark, root, SHOP_FILE_SCHEMA, SHOP, CSV, rebalance=True)


def read_shop_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read totals from a shop store, its parent output folder, or flat `<shop_id>.csv` files."""
    for store in (shop_store(spark, folder), _open_store(spark, folder)):
        if store.exists():
            return read_shop_store(store)
    return read_shop_files(spark, folder)


def write_shop_store(store: Table, totals: DataFrame) -> None:
    column_to_header = {column: name for name, (column, _) in _HEADER_MAPPING.items()}
    store.replace(totals.withColumnsRenamed(column_to_header))


def read_shop_store(store: Table, shop_ids: list[int] | None = None) -> DataFrame:
    """Read the stored totals with labels, pruning partitions to `shop_ids` if given."""
    header_to_column = {name: column for name, (column, _) in _HEADER_MAPPING.items()}
    return with_label(store.read(shop_ids).withColumnsRenamed(header_to_column))


def read_shop_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a flat folder of `<shop_id>.csv` files as totals with labels.

    Column order may differ between files, but Spark's reader maps columns by position. Fields are
    therefore read as strings and resolved against each file's own header. The job fails if a file
    lacks the expected header or its name is not a shop id.
    """
    raw_columns = [f"field_{position}" for position in range(len(_HEADER_MAPPING))]
    records = spark.read.csv(
        folder,
        ", ".join(f"{column} string" for column in raw_columns),
        pathGlobFilter="*.csv",
    ).select("_metadata.file_name", F.array(*map(F.trim, raw_columns)).alias("fields"))

    is_header = F.array_position("fields", "cnt") > 0
    header_positions = (
        records.filter(is_header)
        .groupBy("file_name")
        .agg(
            *(
                F.min(F.array_position("fields", name)).cast("int").alias(name)
                for name in _HEADER_MAPPING
            )
        )
    )
    data_rows = lookup_join(
        records.filter(~is_header), materialize(header_positions), ["file_name"]
    )

    header_error = F.raise_error(
        F.concat("file_name", F.lit(" lacks the header item,month,cnt"))
    )
    columns = {SHOP: F.substring_index("file_name", ".csv", 1).cast("bigint")}
    for name, (column, sql_type) in _HEADER_MAPPING.items():
        position = F.when(F.col(name) > 0, F.col(name)).otherwise(header_error)
        columns[column] = F.element_at("fields", position).cast(sql_type)
    return with_label(data_rows.withColumns(columns).select(*CELL_KEYS, TOTAL))
