"""Measure feature distribution drift between training and scoring data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.aggregates import explode_rows, sum_or_zero
from shelfcast.operators.profiling import assign_range_buckets
from shelfcast.storage.scratch import materialize


def compute_feature_drift(
    df: DataFrame,
    feature_cols: list[str],
    scoring_filter: Column,
    baseline_filters: Mapping[str, Column],
) -> DataFrame:
    """Compute row counts, means and drift against the scoring data for each baseline and feature.

    `distance` is the exact Kolmogorov-Smirnov statistic. `unseen_share` is the fraction of scoring
    rows whose value is absent from the baseline. Both are null if either sample is empty. Values
    are counted and then bucketed by range, so no single task sorts all values of a feature.
    """
    samples = {"scoring": scoring_filter, **baseline_filters}
    value_counts = (
        df.withColumns(samples)
        .unpivot(list(samples), feature_cols, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(
            F.count("*").alias("weight"),
            *(F.count_if(sample).alias(sample) for sample in samples),
        )
    )
    summary, bucketed_df = assign_range_buckets(materialize(value_counts), feature_cols)

    feature_window = Window.partitionBy("column_name")
    bucket_keys = ["column_name", "range"]
    preceding_window = feature_window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_counts = bucketed_df.groupBy(bucket_keys).agg(
        *(F.sum(sample).alias(sample) for sample in samples)
    )
    bucket_counts = bucket_counts.select(
        *bucket_keys,
        *(
            F.zeroifnull(F.sum(sample).over(preceding_window)).alias(f"{sample}_before")
            for sample in samples
        ),
        *(
            F.sum(sample).over(feature_window).alias(f"{sample}_total")
            for sample in samples
        ),
    )

    def empirical_cdf(sample: str) -> Column:
        running_count = F.sum(sample).over(
            Window.partitionBy(bucket_keys).orderBy("value")
        )
        return F.try_divide(
            F.col(f"{sample}_before") + running_count, f"{sample}_total"
        )

    def weighted_mean(sample: str) -> Column:
        return F.try_divide(F.sum(F.col("value") * F.col(sample)), F.sum(sample))

    def build_drift_metrics(baseline: str) -> dict:
        n_unseen = sum_or_zero(F.when(F.col(baseline) == 0, F.col("scoring")))
        return {
            "baseline": baseline,
            "feature": F.col("column_name"),
            "baseline_rows": sum_or_zero(baseline),
            "scoring_rows": sum_or_zero("scoring"),
            "baseline_mean": weighted_mean(baseline),
            "scoring_mean": weighted_mean("scoring"),
            "distance": F.max(
                F.abs(F.col(f"{baseline}_share") - F.col("scoring_share"))
            ),
            "unseen_share": F.when(
                F.sum(baseline) > 0, F.try_divide(n_unseen, F.sum("scoring"))
            ),
        }

    # Each feature has at most `N_RANGES` buckets, so the bucket counts are safe to broadcast.
    cdf_df = bucketed_df.join(F.broadcast(bucket_counts), bucket_keys).withColumns(
        {f"{sample}_share": empirical_cdf(sample) for sample in samples}
    )
    all_features_df = cdf_df.unionByName(
        summary.select("column_name"), allowMissingColumns=True
    )
    drift_df = all_features_df.groupBy("column_name").agg(
        explode_rows(map(build_drift_metrics, baseline_filters))
    )
    return drift_df.drop("column_name")
