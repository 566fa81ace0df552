"""A linear forecaster that is saved once and can then score pairs without the sales history."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import ID, ITEM, PAIR_KEYS, PREDICTION
from shelfcast.jobs.features import build_model_inputs, compute_monthly_labels
from shelfcast.models.linear import linear_value, sums_by_month
from shelfcast.operators.features import (
    feature_columns,
    get_recent_histories,
    scoring_rows,
    with_features,
)
from shelfcast.operators.scaling import Scaler
from shelfcast.settings import TIMELINE, Timeline
from shelfcast.sources.retail import RetailTables
from shelfcast.storage.scratch import create_small_dataframe
from shelfcast.storage.table import IdempotencyKey, Table

MODEL_SCHEMA = (
    "means map<string, double>, scales map<string, double>, coefficients array<double>"
)
RECENT_SCHEMA = (
    "shop_id bigint, item_id bigint, history map<int, double>, item_bucket int"
)

# Recent labels are partitioned by item hash so that small requests benefit from partition pruning.
N_ITEM_BUCKETS = 64


def _item_bucket() -> Column:
    return F.pmod(F.hash(ITEM), F.lit(N_ITEM_BUCKETS))


def _scoring_stores(spark: SparkSession, path: str) -> tuple[Table, Table]:
    return (
        Table(spark, f"{path}/linear_model", MODEL_SCHEMA),
        Table(
            spark, f"{path}/recent_labels", RECENT_SCHEMA, "item_bucket", rebalance=True
        ),
    )


@dataclass(frozen=True)
class LinearForecaster:
    """A scaler, a model fitted on all training months, and the recent labels for lag features."""

    scaler: Scaler
    coefficients: list[float]
    recent: DataFrame
    timeline: Timeline

    @classmethod
    def fit(
        cls, tables: RetailTables, timeline: Timeline = TIMELINE, horizon: int = 1
    ) -> "LinearForecaster":
        """Fit the model and keep enough labels to forecast `horizon` months from the target."""
        totals = compute_monthly_labels(tables)
        month = timeline.target_month
        inputs, scaler = build_model_inputs(tables, timeline, totals)
        coefficients = sums_by_month(
            inputs, feature_columns(timeline), month
        ).fit_before(month)
        recent = get_recent_histories(totals, timeline.horizon(horizon), timeline)
        return cls(
            scaler,
            coefficients,
            recent.withColumn("item_bucket", _item_bucket()),
            timeline,
        )

    def save(self, path: str) -> None:
        spark = self.recent.sparkSession
        model_table, labels_table = _scoring_stores(spark, path)
        labels_table.replace(self.recent)
        row = self.scaler.means, self.scaler.scales, self.coefficients
        idempotency_key = IdempotencyKey(str(self.timeline), labels_table.version())
        model_table.replace(
            create_small_dataframe(spark, [row], MODEL_SCHEMA), idempotency_key
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, timeline: Timeline = TIMELINE
    ) -> "LinearForecaster":
        model_table, labels_table = _scoring_stores(spark, path)
        if not model_table.has(IdempotencyKey(str(timeline), labels_table.version())):
            raise FileNotFoundError(
                f"{path} holds no fully saved forecaster for {timeline}"
            )
        means, scales, coefficients = model_table.read().first()
        return cls(Scaler(means, scales), coefficients, labels_table.read(), timeline)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the unclipped prediction to a DataFrame with key, category and history columns."""
        scaled_features = [
            self.scaler.scaled(name) for name in feature_columns(self.timeline)
        ]
        prediction = linear_value(F.lit(self.coefficients), scaled_features)
        return with_features(df, self.timeline).select(
            *df.columns, prediction.alias(PREDICTION)
        )

    def score(self, pairs: DataFrame, items: DataFrame) -> DataFrame:
        """Return the target month's prediction for each shop-item pair."""
        buckets = [
            bucket for (bucket,) in pairs.select(_item_bucket()).distinct().collect()
        ]
        recent = self.recent.filter(F.col("item_bucket").isin(buckets)).drop(
            "item_bucket"
        )
        inputs = scoring_rows(pairs, recent, items, self.timeline.target_month)
        return self.predict(inputs).select(ID, *PAIR_KEYS, PREDICTION)
