"""The retail chain's input tables and their declared schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfcast.storage import files
from shelfcast.storage.formats import read_csv

TILL_SCHEMA = (
    "sale_date string, date_block_num int, shop_id bigint, item_id bigint, "
    "item_price double, item_cnt_day double"
)
SALES_SCHEMA = f"{TILL_SCHEMA}, received_at timestamp_ntz"
PAIRS_SCHEMA = "id bigint, shop_id bigint, item_id bigint"
ITEMS_SCHEMA = "item_id bigint, item_name string, item_category_id bigint"
SHOPS_SCHEMA = "shop_id bigint, shop_name string"
CATEGORIES_SCHEMA = "item_category_id bigint, item_category_name string"
EXPORT_LINES_SCHEMA = (
    "line_id bigint, file_name string, line_no bigint, line_text string"
)


@dataclass(frozen=True)
class RetailTables:
    """Input tables in one folder, each stored as `<name>.parquet` or `<name>.csv` with a header.

    Either can be a file or a folder of files. `paths` overrides the location by table name. Tables
    are loaded lazily on first access, so only those that a job reads need to exist.
    """

    spark: SparkSession
    folder: str | None = None
    paths: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def sales(self) -> DataFrame:
        """Daily units sold by shop and item. CSV files have no `received_at` column."""
        return self._read("daily_sales", SALES_SCHEMA, csv_schema=TILL_SCHEMA)

    @cached_property
    def pairs(self) -> DataFrame:
        """The shop-item pairs to forecast, each with its submission id."""
        return self._read("forecast_pairs", PAIRS_SCHEMA)

    @cached_property
    def items(self) -> DataFrame:
        """The item catalogue, one row per item."""
        return self._read("item_catalog", ITEMS_SCHEMA, free_text=True)

    @cached_property
    def shops(self) -> DataFrame:
        """The shop dimension table, one row per shop."""
        return self._read("shops", SHOPS_SCHEMA, free_text=True)

    @cached_property
    def categories(self) -> DataFrame:
        """The category dimension table, one row per category."""
        return self._read("item_categories", CATEGORIES_SCHEMA, free_text=True)

    @cached_property
    def export_lines(self) -> DataFrame:
        """Raw till export lines pending ingestion."""
        return self._read("sales_csv_lines", EXPORT_LINES_SCHEMA)

    def path_of(self, name: str) -> str:
        if name in self.paths:
            return self.paths[name]
        if self.folder is None:
            raise FileNotFoundError(
                f"give a path for {name}, or a folder that holds it"
            )
        stem = f"{self.folder}/{name}"
        for path in (f"{stem}.parquet", f"{stem}.csv"):
            if files.exists(self.spark, path):
                return path
        raise FileNotFoundError(f"found neither {stem}.parquet nor {stem}.csv")

    def fingerprint(self, *names: str) -> str:
        """Return a fingerprint that changes whenever any file of the named tables changes."""
        return " ".join(
            files.fingerprint(self.spark, self.path_of(name)) for name in names
        )

    def _read(
        self,
        name: str,
        schema: str,
        csv_schema: str | None = None,
        free_text: bool = False,
    ) -> DataFrame:
        path = self.path_of(name)
        has_extension = path.endswith((".parquet", ".csv"))
        file_names = [path] if has_extension else files.list_names(self.spark, path)
        if any(
            file_name.endswith((".csv", ".csv.gz", ".csv.bz2"))
            for file_name in file_names
        ):
            return read_csv(
                self.spark, path, csv_schema or schema, multi_line=free_text
            )
        return self.spark.read.schema(schema).parquet(path)
