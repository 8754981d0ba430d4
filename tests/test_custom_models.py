"""Tests for registering a custom regressor and handling its search and fit failures."""

import numpy as np
import pandas as pd

from barweave.defaults import LABEL_COLUMN
from barweave.models.custom import CustomRegressor
from barweave.models.folds import FoldPlan
from barweave.models.search import FoldBatch, search
from barweave.queries import training
from tests import brute_force
from tests.support import column

PLAN = FoldPlan(window=8, step=2)


class ShiftedMean:
    """Forecasts the mean label plus a shift, and refuses negative labels."""

    def __init__(self, shift=100.0):
        self.shift = shift

    def fit(self, features, labels):
        if labels.min() < 0:
            raise ValueError("negative label")
        self.level = labels.mean() + self.shift

    def predict(self, features):
        return np.full(len(features), self.level)


def test_failed_fold_does_not_affect_other_folds_in_batch():
    labels = np.repeat([[1.0], [-1.0], [np.inf], [3.0]], 8, axis=1)
    test_features = np.zeros((4, 2, 1))
    test_features[3, 1] = np.inf
    learner = CustomRegressor("shifted", ShiftedMean, {"shift": (2.0, -1.0, 1.0)})

    result = search(
        learner, FoldBatch(None, np.zeros((4, 8, 1)), labels, test_features), PLAN
    )

    assert result.status == ["tuned", "failed", "failed", "tuned"]
    assert result.settings == [{"shift": -1.0}, None, None, {"shift": -1.0}]
    np.testing.assert_array_equal(
        result.predictions, [[0, 0], [np.nan] * 2, [np.nan] * 2, [2, np.nan]]
    )


def test_example_regressor_runs_alongside_ridge(spark, odd_market):
    ridge = pd.DataFrame(
        brute_force.ridge_forecasts(brute_force.read_latest_features(odd_market))
    )
    panel = (
        training.custom_model_walk_forward(spark, odd_market)
        .toPandas()
        .sort_values(["ticker", "date"])
    )
    np.testing.assert_allclose(
        panel["prediction_ridge"], ridge["prediction"], atol=1e-9
    )
    predictions = panel[["prediction_ridge", "prediction_similar_days"]]
    np.testing.assert_allclose(
        panel["prediction_ensemble"], predictions.mean(axis=1, skipna=False)
    )
    assert (
        panel["prediction_similar_days"].corr(
            panel[LABEL_COLUMN].replace(-np.inf, np.nan)
        )
        > 0.7
    )
