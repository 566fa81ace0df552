"""Linear model experiments: data and feature ablations, penalty tuning and per-shop models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import HISTORY, ID, LABEL, MONTH, PAIR_KEYS, PREDICTION, SHOP
from shelfcast.functions.aggregates import explode_rows, rmse
from shelfcast.functions.values import fill_null
from shelfcast.jobs.encodings import ENCODINGS, encode_items, fit_encoder
from shelfcast.jobs.features import build_model_inputs, compute_monthly_labels
from shelfcast.models.linear import (
    COEFFICIENTS,
    GroupedSums,
    fit_per_group,
    linear_value,
    sums_by_month,
)
from shelfcast.operators.features import (
    cells_with_history,
    feature_columns,
    materialize_features,
    with_features,
)
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.panel import Panel
from shelfcast.operators.scaling import Scaler
from shelfcast.operators.splits import expanding
from shelfcast.settings import DEFAULT_FORECAST, TIMELINE, Timeline
from shelfcast.sources.retail import RetailTables
from shelfcast.storage.scratch import (
    materialize,
    create_scratch_folder,
    create_small_dataframe,
)

# Below this standard deviation, an encoding is constant (the global mean) up to rounding error.
MIN_ENCODING_DEVIATION = 1e-9


def zero_fill_ablation(
    spark: SparkSession, data_dir: str, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Compare models trained with and without zero-filled rows on the same test set."""
    features_df = build_model_inputs(RetailTables(spark, data_dir), timeline).rows
    features = feature_columns(timeline)
    split = expanding(timeline.last_month)
    sums = GroupedSums(features_df.filter(split.train), features, by="observed")

    def evaluate_variant(name: str, observed_flags: list[bool]) -> dict:
        prediction = linear_value(F.lit(sums.fit(observed_flags)), features)
        return {
            "variant": name,
            "train_rows": F.lit(sums.n_rows(observed_flags)).cast("bigint"),
            "test_rows": F.count("*"),
            "rmse": rmse(prediction, LABEL),
            "mean_prediction": F.avg(prediction),
        }

    variants = [
        evaluate_variant("zero_filled", [True, False]),
        evaluate_variant("observed_only", [True]),
    ]
    return features_df.filter(split.test).select(explode_rows(variants))


def mean_encoding_ablation(
    spark: SparkSession, data_dir: str, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Compare training and test RMSE with and without mean encodings.

    The encoder is fitted on months before the test month, so target leakage can only bias the
    training error downwards.
    """
    tables = RetailTables(spark, data_dir)
    split = expanding(timeline.last_month)
    totals = compute_monthly_labels(tables)
    base_features = feature_columns(timeline)
    panel = Panel(totals, tables.pairs).where_month(split.train)
    encoder = fit_encoder(panel, tables.items, create_scratch_folder(spark))
    months = timeline.feature_months[:-1]
    add_item_encodings = partial(encode_items, encoder, tables.items)
    cells = cells_with_history(
        totals, tables.pairs, months, timeline, add_item_encodings
    )
    encoded_df = with_features(encoder.transform(cells, [SHOP]), timeline)
    features_df = materialize_features(encoded_df.drop(HISTORY))
    features_df = Scaler.fit(features_df, base_features).transform(features_df)
    features_df = Scaler.fit(
        features_df.filter(split.train), ENCODINGS, MIN_ENCODING_DEVIATION
    ).transform(features_df)
    sums = sums_by_month(
        features_df, base_features + ENCODINGS, before=split.test_month
    )

    def evaluate_variant(name: str, features: list[str]) -> dict:
        prediction = linear_value(F.lit(sums.fit(months[:-1], only=features)), features)
        return {
            "variant": name,
            "train_rows": F.count_if(split.train),
            "test_rows": F.count_if(split.test),
            "train_rmse": rmse(F.when(split.train, prediction), LABEL),
            "test_rmse": rmse(F.when(split.test, prediction), LABEL),
        }

    return features_df.select(
        explode_rows(
            [
                evaluate_variant("plain", base_features),
                evaluate_variant("encoded", base_features + ENCODINGS),
            ]
        )
    )


def linear_penalty_search(
    spark: SparkSession,
    data_dir: str,
    timeline: Timeline = TIMELINE,
    exponents: range = range(-4, 2),
) -> DataFrame:
    """Return the mean and worst walk-forward RMSE per regularisation strength (`10**exponent`)."""
    features_df = build_model_inputs(RetailTables(spark, data_dir), timeline).rows
    features = feature_columns(timeline)
    months = timeline.validation_months
    sums = sums_by_month(features_df, features, before=timeline.last_month)
    models = create_small_dataframe(
        spark,
        [
            (power, m, sums.fit_before(m, 10.0**power))
            for power in exponents
            for m in months
        ],
        f"log10_alpha int, {MONTH} int, {COEFFICIENTS} array<double>",
    )
    return (
        features_df.filter(F.col(MONTH).isin(months))
        .join(F.broadcast(models), MONTH)
        .groupBy("log10_alpha", MONTH)
        .agg(rmse(linear_value(F.col(COEFFICIENTS), features), LABEL).alias("rmse"))
        .groupBy("log10_alpha")
        .agg(F.avg("rmse").alias("rmse_mean"), F.max("rmse").alias("rmse_worst"))
    )


def per_shop_linear_forecast(
    spark: SparkSession, data_dir: str, timeline: Timeline = TIMELINE
) -> DataFrame:
    """Forecast each pair with a per-shop linear model, using the default forecast for new shops."""
    tables = RetailTables(spark, data_dir)
    split = expanding(timeline.target_month)
    features_df = build_model_inputs(tables, timeline).rows
    features = feature_columns(timeline)
    models = materialize(fit_per_group(features_df.filter(split.train), features, SHOP))
    prediction = fill_null(
        linear_value(F.col(COEFFICIENTS), features), DEFAULT_FORECAST
    )
    forecast = lookup_join(features_df.filter(split.test), models, [SHOP]).select(
        *PAIR_KEYS,
        fill_null("train_rows", 0).alias("train_rows"),
        prediction.alias(PREDICTION),
    )
    return tables.pairs.join(forecast, PAIR_KEYS).select(
        ID, *PAIR_KEYS, "train_rows", PREDICTION
    )
