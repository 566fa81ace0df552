"""Ingest till exports exactly once, and merge them into the monthly price and units table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import CELL_KEYS, MONTH, UNITS
from shelfcast.functions.aggregates import sum_or_zero
from shelfcast.jobs.features import CELL_SCHEMA
from shelfcast.operators.joins import lookup_join, union_all
from shelfcast.operators.merge import merge_aggregates
from shelfcast.operators.sales import monthly_valid_sales, with_mean_price
from shelfcast.sources.retail import TILL_SCHEMA
from shelfcast.sources.till_exports import (
    EXPORT_COLUMNS,
    LINE_COLUMNS,
    LOADED,
    OUTCOME,
    REJECTED,
    parse_lines,
)
from shelfcast.storage.scratch import materialize
from shelfcast.storage.table import IdempotencyKey, Table

LANDING_SCHEMA = (
    f"file_name string, line_no bigint, line_text string, reason string, {TILL_SCHEMA}, "
    f"digest bigint, {OUTCOME} string"
)
MONTHLY_SALES_SCHEMA = (
    f"{CELL_SCHEMA}, n_rows bigint, backlog_rows bigint, item_price double, item_cnt_day double, "
    "price_sum double"
)

# The landing table's manifest partition: one row per file, with its content hash.
_MANIFEST = "file"

# The actions a load can take for a file.
NEW = "new"
REPLACED = "replaced"
UNCHANGED = "unchanged"


@dataclass(frozen=True)
class ExportLanding:
    """Landing table holding every line of every ingested export, partitioned by outcome.

    The parsed sales, the quarantine and the file manifest are partitions of one table, so they
    are committed atomically.
    """

    spark: SparkSession
    output: str

    @property
    def table(self) -> Table:
        return Table(self.spark, f"{self.output}/till_exports", LANDING_SCHEMA, OUTCOME)

    def sales(self) -> DataFrame:
        return self.table.read([LOADED]).select("file_name", *EXPORT_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self.table.read([REJECTED]).select(*LINE_COLUMNS, "reason")

    def by_file(self) -> DataFrame:
        """Return each file's current `loaded` and `rejected` row counts and total `units`."""
        is_loaded = F.col(OUTCOME) == LOADED
        return (
            self.table.read([_MANIFEST, LOADED, REJECTED])
            .groupBy("file_name")
            .agg(
                F.count_if(is_loaded).alias("loaded"),
                F.count_if(F.col(OUTCOME) == REJECTED).alias("rejected"),
                sum_or_zero(F.when(is_loaded, F.col(UNITS))).alias("units"),
            )
        )

    def load(self, lines_df: DataFrame) -> DataFrame:
        """Parse and store whole files, and return each `file_name` with the `action` taken.

        A previously loaded file is skipped if its content is unchanged. Otherwise its new lines
        replace the old ones, rewriting only the earlier batches that contain the file.
        """
        digest = F.bit_xor(F.xxhash64("line_no", "line_text")).alias("digest")
        batch_id = F.element_at(F.split(F.input_file_name(), "/"), -3).alias("delivery")
        manifest_df = self.table.read([_MANIFEST], missing_ok=True)
        manifest_df = manifest_df.select(
            "file_name", F.col("digest").alias("known_digest"), batch_id
        )
        action = (
            F.when(F.isnull("known_digest"), NEW)
            .when(F.col("known_digest") == F.col("digest"), UNCHANGED)
            .otherwise(REPLACED)
        )
        incoming_files_df = (
            lines_df.groupBy("file_name")
            .agg(digest)
            .join(manifest_df, "file_name", "left")
        )
        incoming_files_df = materialize(incoming_files_df.withColumn("action", action))
        changed_files_df = incoming_files_df.filter(F.col("action") != UNCHANGED)
        batch_ids = {
            batch_id
            for (batch_id,) in changed_files_df.select("delivery").distinct().collect()
        }
        if batch_ids or not self.table.exists():
            stale_parts = [
                part for part in self.table.parts() if part.split("/")[0] in batch_ids
            ]
            self.table.append(
                self._rows_after(lines_df, changed_files_df, stale_parts),
                instead_of=stale_parts,
            )
        return incoming_files_df.select("file_name", "action")

    def feed(
        self,
        target: Table,
        aggregate_fn: Callable[[DataFrame], DataFrame],
        group_keys: list[str],
        sum_cols: list[str],
        derive_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Incrementally update an aggregate table from the loaded sales.

        New sales are added and replaced sales are subtracted. `sum_cols` must include `n_rows`.
        """

        def combine_aggregates(partials_df: DataFrame) -> DataFrame:
            totals_df = partials_df.groupBy(group_keys).agg(
                *(F.sum(name).alias(name) for name in sum_cols)
            )
            return derive_fn(totals_df.filter("n_rows > 0"))

        idempotency_key = IdempotencyKey("till_exports", self.table.version())
        last_version = target.progress(idempotency_key.source) or 0
        is_loaded = F.col(OUTCOME) == LOADED
        added_df = aggregate_fn(self.table.read_since(last_version).filter(is_loaded))
        removed_df = aggregate_fn(
            self.table.read_removed_since(last_version).filter(is_loaded)
        )
        changes_df = added_df.unionByName(
            removed_df.withColumns({name: -F.col(name) for name in sum_cols})
        )
        merge_aggregates(target, changes_df, combine_aggregates, idempotency_key)

    def _rows_after(
        self, lines_df: DataFrame, changed_files_df: DataFrame, stale_parts: list[str]
    ) -> DataFrame:
        """Return changed files' lines and manifest rows, plus other files' rows in stale parts."""
        actions_df = changed_files_df.select("file_name", "action")
        parsed_df = parse_lines(
            lookup_join(lines_df, actions_df, ["file_name"], "inner")
        )
        raw_text = F.when(F.col(OUTCOME) != LOADED, F.col("line_text"))
        manifest_df = changed_files_df.withColumn(OUTCOME, F.lit(_MANIFEST))
        output_dfs = [parsed_df.withColumn("line_text", raw_text), manifest_df]
        if stale_parts:
            existing_df = lookup_join(
                self.table.read_parts(stale_parts), actions_df, ["file_name"]
            )
            output_dfs.append(existing_df.filter(F.isnull("action")))
        return union_all(*output_dfs)


def monthly_sales_store(spark: SparkSession, output_dir: str) -> Table:
    return Table(
        spark,
        f"{output_dir}/monthly_sales",
        MONTHLY_SALES_SCHEMA,
        MONTH,
        rebalance=True,
    )


def _summarise_backlog(sales: DataFrame) -> DataFrame:
    return monthly_valid_sales(sales).withColumn("backlog_rows", F.col("n_rows"))


def merge_backlog(sales: DataFrame, lines_df: DataFrame, output_dir: str) -> Table:
    """Merge new and corrected exports into the monthly table, seeding it from `sales` if absent."""
    store = monthly_sales_store(sales.sparkSession, output_dir)
    if not store.exists():
        store.replace(monthly_valid_sales(sales).withColumn("backlog_rows", F.lit(0)))
    landing = ExportLanding(sales.sparkSession, output_dir)
    landing.load(lines_df)
    sum_cols = ["n_rows", "backlog_rows", "price_sum", UNITS]
    landing.feed(store, _summarise_backlog, CELL_KEYS, sum_cols, with_mean_price)
    return store
