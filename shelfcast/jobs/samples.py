"""Three-stage sample preparation pipeline. Each stage reads the previous stage's CSV output."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import SHOP, UNITS
from shelfcast.functions.aggregates import sum_or_zero
from shelfcast.jobs.result import JobResult, ObservedMetrics, finish_job
from shelfcast.operators.dimensions import filter_known_keys
from shelfcast.operators.joins import union_all
from shelfcast.operators.sales import monthly_valid_sales
from shelfcast.operators.samples import (
    combine_samples,
    impute_prices,
    is_scoring,
    split_samples,
)
from shelfcast.settings import DEFAULT_SHOP, SAMPLE_SCORING_MONTH
from shelfcast.sources.retail import RetailTables
from shelfcast.storage.formats import CSV
from shelfcast.storage.table import IdempotencyKey, Table

STAGES = ["samples", "priced", "extract"]
INPUTS = ["daily_sales", "forecast_pairs", "item_catalog", "shops", "item_categories"]

SAMPLE_SCHEMA = (
    "id bigint, shop_id bigint, item_id bigint, date_block_num int, item_price double, "
    "item_category_id bigint, item_cnt_day double"
)
PRICED_SCHEMA = f"{SAMPLE_SCHEMA}, has_price int"


@dataclass(frozen=True)
class SampleJob:
    """Aggregates valid sales (`samples`), imputes prices (`priced`), filters by shop (`extract`)."""

    tables: RetailTables
    output: str
    shop: int = DEFAULT_SHOP
    scoring_month: int = SAMPLE_SCORING_MONTH

    def store(self, stage: str) -> Table:
        schema = SAMPLE_SCHEMA if stage == "samples" else PRICED_SCHEMA
        return Table(
            self.tables.spark, f"{self.output}/{stage}", schema, file_format=CSV
        )

    def run(self, until: str = "extract", resume: bool = False) -> JobResult:
        """Run the stages up to and including `until`, and return that stage's stored output.

        With `resume`, skip any stage that already completed with the same parameters and the
        current version of its input (the source files or the previous stage's output).
        """
        builders = {
            "samples": self._samples,
            "priced": self._priced,
            "extract": self._extract,
        }
        report, input_version = {}, 0
        for stage in STAGES[: STAGES.index(until) + 1]:
            table = self.store(stage)
            metrics = ObservedMetrics()
            idempotency_key = IdempotencyKey(self._parameters(stage), input_version)
            reused = resume and table.has(idempotency_key)
            if not reused:
                table.replace(builders[stage](metrics), idempotency_key)
            report[stage] = {
                "reused": reused,
                "folder": table.folders()[0],
                **metrics.readings(),
            }
            input_version = table.version()
        return finish_job("samples", self.store(until).read(), **report)

    def summary(self, result: JobResult) -> DataFrame:
        """Return each stage's row counts and total units, and whether its output was reused."""
        return union_all(
            *(
                self.store(stage)
                .read()
                .select(
                    F.lit(stage).alias("stage"),
                    F.count_if(~is_scoring()).alias("training_rows"),
                    F.count_if(is_scoring()).alias("scoring_rows"),
                    sum_or_zero(F.when(~is_scoring(), F.col(UNITS))).alias("units"),
                    F.lit(stage_report["reused"]).alias("reused"),
                )
                for stage, stage_report in result.report.items()
            )
        )

    def _parameters(self, stage: str) -> str:
        if stage == "samples":
            return (
                f"month {self.scoring_month}, inputs {self.tables.fingerprint(*INPUTS)}"
            )
        return (
            f"shop {self.shop}" if stage == "extract" else f"month {self.scoring_month}"
        )

    def _samples(self, metrics: ObservedMetrics) -> DataFrame:
        tables = self.tables
        monthly_sales = metrics.watch(
            monthly_valid_sales(tables.sales),
            valid_rows=F.sum("n_rows"),
            monthly_rows=F.count("*"),
        )
        samples = combine_samples(monthly_sales, tables.pairs, self.scoring_month)
        return metrics.watch(
            filter_known_keys(
                samples, tables.items, tables.shops, tables.categories, daily=False
            ),
            matched_training_rows=F.count_if(~is_scoring()),
            matched_scoring_rows=F.count_if(is_scoring()),
        )

    def _priced(self, metrics: ObservedMetrics) -> DataFrame:
        training, scoring = split_samples(self.store("samples").read())
        scoring = metrics.watch(scoring, scoring_rows_before=F.count("*"))
        return metrics.watch(
            impute_prices(training, scoring, self.scoring_month),
            scoring_rows_after=F.count_if(is_scoring()),
            rows_without_price=F.count_if(F.col("has_price") == 0),
        )

    def _extract(self, metrics: ObservedMetrics) -> DataFrame:
        priced = self.store("priced").read()
        return metrics.watch(
            priced.filter(F.col(SHOP) == self.shop), shop_rows=F.count("*")
        )
