"""Check the least-squares queries against a direct reference solution."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from shelfcast.columns import (
    CATEGORY,
    CELL_KEYS,
    ID,
    ITEM,
    LABEL,
    MONTH,
    PAIR_KEYS,
    PREDICTION,
    SHOP,
)
from shelfcast.operators.features import lag_columns
from shelfcast.plans import linear_studies, streams
from shelfcast.plans.shared_sql import PANEL_CTE
from tests.brute_force import (
    FEATURES,
    split_train_test,
    feature_rows,
    fit_predict_ridge,
    rmse,
)
from tests.support import run_sql, get_test_data_dir


@pytest.fixture(params=["typical", "awkward"])
def folder(request, awkward_dir):
    return get_test_data_dir("sf0.001") if request.param == "typical" else awkward_dir


def read_cte(name: str, folder: str) -> pd.DataFrame:
    return run_sql(f"WITH {PANEL_CTE} FROM {name}", folder).to_pandas()


def test_stream_scoring_matches_linear_forecast(spark, folder):
    result = (
        streams.stream_pair_scoring(spark, folder).toPandas().sort_values(PAIR_KEYS)
    )
    assert_allclose(
        result[PREDICTION],
        fit_predict_ridge(*split_train_test(feature_rows(folder), 34)),
        atol=1e-7,
    )
    assert list(result[ID]) == list(
        read_cte("forecast_pairs", folder).sort_values(PAIR_KEYS)[ID]
    )


def test_per_shop_linear_forecast(spark, folder):
    result = (
        linear_studies.per_shop_linear_forecast(spark, folder)
        .toPandas()
        .sort_values(PAIR_KEYS)
    )
    assert (result["train_rows"] == 0).any()
    for shop, rows in feature_rows(folder).groupby(SHOP):
        train, test = split_train_test(rows, 34)
        shop_result = result[result[SHOP] == shop]
        assert list(shop_result["train_rows"]) == [len(train)] * len(test)
        assert_allclose(
            shop_result[PREDICTION],
            fit_predict_ridge(train, test) if len(train) else 0.5,
            atol=1e-6,
        )


def test_linear_penalty_search(spark, folder):
    result = (
        linear_studies.linear_penalty_search(spark, folder)
        .orderBy("log10_alpha")
        .collect()
    )
    folds = [split_train_test(feature_rows(folder), month) for month in range(27, 34)]
    assert [row.log10_alpha for row in result] == [-4, -3, -2, -1, 0, 1]
    for log10_alpha, mean_rmse, max_rmse in result:
        errors = [
            rmse(fit_predict_ridge(train, test, 10.0**log10_alpha), test[LABEL])
            for train, test in folds
            if len(test)
        ]
        assert (mean_rmse, max_rmse) == pytest.approx((np.mean(errors), max(errors)))


def test_zero_fill_ablation(spark, folder):
    result = {
        row[0]: row[1:]
        for row in linear_studies.zero_fill_ablation(spark, folder).collect()
    }
    zero_filled, test = split_train_test(feature_rows(folder), 33)
    observed = zero_filled.merge(read_cte("totals", folder)[CELL_KEYS])
    for name, train in {"zero_filled": zero_filled, "observed_only": observed}.items():
        predictions = fit_predict_ridge(train, test)
        expected = (
            len(train),
            len(test),
            rmse(predictions, test[LABEL]),
            predictions.mean(),
        )
        assert result[name] == pytest.approx(expected)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_mean_encoding_ablation(spark, scale):
    folder = get_test_data_dir(scale)
    rows = feature_rows(folder).copy()
    encoder_train = read_cte("training", folder).query(f"{MONTH} < 33")
    global_mean = encoder_train[LABEL].mean()
    for column in (SHOP, ITEM, CATEGORY):
        groups = encoder_train.groupby(column)[LABEL]
        weight = 1 / (1 + np.exp(np.minimum(2000 - groups.size(), 700)))
        keys = feature_rows(folder, scaled=False)[column]
        encoded = keys.map(weight * groups.mean() + (1 - weight) * global_mean).fillna(
            global_mean
        )
        train_values = encoded[rows[MONTH] < 33].to_numpy()
        rows[f"{column}_me"] = (
            (encoded - train_values.mean()) / train_values.std()
            if train_values.std() >= 1e-9
            else 0.0
        )

    result = {
        r[0]: r[1:]
        for r in linear_studies.mean_encoding_ablation(spark, folder).collect()
    }
    train, test = split_train_test(rows, 33)
    for name, features in {
        "plain": FEATURES,
        "encoded": [*FEATURES, *rows.columns[-3:]],
    }.items():
        errors = [
            rmse(fit_predict_ridge(train, split, features=features), split[LABEL])
            for split in (train, test)
        ]
        assert result[name] == pytest.approx((len(train), len(test), *errors))
