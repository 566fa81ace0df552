"""NumPy reference implementations of the models, run on feature rows built with DuckDB."""

from functools import cache

import numpy as np
import pandas as pd

from shelfcast.columns import CELL_KEYS, LABEL, MONTH
from shelfcast.operators.features import feature_columns
from shelfcast.plans.features import FEATURE_TABLE_SQL, SCALED_FEATURE_TABLE_SQL
from tests.support import run_sql

FEATURES = feature_columns()


def sort_by_cell(df: pd.DataFrame) -> pd.DataFrame:
    return df.sort_values(CELL_KEYS, ignore_index=True)


@cache
def feature_rows(data_dir: str, scaled: bool = True) -> pd.DataFrame:
    query = SCALED_FEATURE_TABLE_SQL if scaled else FEATURE_TABLE_SQL
    return sort_by_cell(run_sql(query, data_dir).to_pandas())


def split_train_test(df: pd.DataFrame, month: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    return df[df[MONTH] < month], df[df[MONTH] == month]


def rmse(predictions, labels) -> float:
    return float(np.sqrt(np.mean((np.asarray(predictions) - np.asarray(labels)) ** 2)))


def fit_predict_ridge(
    train, test, penalty=1e-4, features=FEATURES, label=LABEL
) -> np.ndarray:
    """Fit ridge regression by least squares on an augmented design matrix; predict on `test`."""
    x = train[features].to_numpy()
    y = train[label].to_numpy()
    design = np.vstack(
        [x - x.mean(axis=0), np.sqrt(penalty * len(x)) * np.eye(len(features))]
    )
    weights = np.linalg.lstsq(
        design, np.r_[y - y.mean(), np.zeros(len(features))], rcond=1e-9
    )[0]
    return (test[features].to_numpy() - x.mean(axis=0)) @ weights + y.mean()


def fit_predict_one_vs_rest(train: pd.DataFrame, test: pd.DataFrame) -> np.ndarray:
    """Fit one-vs-rest logistic regression to convergence and predict the top-scoring class."""
    x = np.c_[np.ones(len(train)), train[FEATURES]]
    labels = np.floor(train[LABEL].to_numpy())
    penalty = np.diag([0.0] + [1.0] * len(FEATURES))
    classes, scores = np.unique(labels), []
    for class_label in classes:
        weights = np.zeros(x.shape[1])
        for _ in range(500):
            probability = 1 / (1 + np.exp(-x @ weights))
            gradient = x.T @ (probability - (labels == class_label)) + penalty @ weights
            if np.abs(gradient).max() < 1e-7:
                break
            step = np.linalg.solve(
                x.T * (probability * (1 - probability)) @ x + penalty, gradient
            )
            weights -= step / max(1.0, 2 * np.abs(step).max())
        else:
            raise AssertionError(f"class {class_label} did not converge")
        scores.append(weights[0] + test[FEATURES].to_numpy() @ weights[1:])
    return classes[np.argmax(scores, axis=0)]


def fit_predict_greedy_tree(
    x: np.ndarray, y: np.ndarray, max_leaves: int, min_leaf_rows: int
) -> np.ndarray:
    """Return the fitted values of a regression tree grown leaf-wise by exhaustive split search."""

    def find_best_split(indices: np.ndarray) -> tuple:
        best = 0.0, indices, None
        for column in x[indices].T:
            for threshold in np.unique(column):
                children = indices[column <= threshold], indices[column > threshold]
                if min(map(len, children)) >= min_leaf_rows:
                    gain = y[indices].var() * len(indices) - sum(
                        y[c].var() * len(c) for c in children
                    )
                    best = (gain, indices, children) if gain > best[0] else best
        return best

    leaves = [find_best_split(np.arange(len(y)))]
    while len(leaves) < max_leaves and leaves[-1][0] > 0:
        leaves += map(find_best_split, leaves.pop()[2])
        leaves.sort(key=lambda leaf: leaf[0])
    fitted = np.empty(len(y))
    for _, indices, _ in leaves:
        fitted[indices] = y[indices].mean()
    return fitted
