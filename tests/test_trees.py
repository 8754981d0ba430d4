"""Test tree learners against a recursive reference implementation and check out-of-sample walk-forward forecasts."""

import numpy as np
import pandas as pd
import pytest

from barweave.defaults import SEED
from barweave.models.search import expand_grid
from barweave.models.trees import BoostedTrees, RandomForest
from barweave.queries import training
from tests import brute_force

TRAIN_ROWS = 160


def make_windows(num_windows, continuous=False):
    """Return training inputs, nonlinear labels and test inputs. Features are continuous or integers from 0 to 4."""
    rng = np.random.default_rng(0)
    rows = rng.integers(0, 5, (num_windows, TRAIN_ROWS + 40, 3)).astype(float)
    rows += rng.random(rows.shape) if continuous else 0
    labels = rows[..., 0] * (rows[..., 1] > 2) + rng.normal(0, 0.5, rows.shape[:2])
    return rows[:, :TRAIN_ROWS], labels[:, :TRAIN_ROWS], rows[:, TRAIN_ROWS:]


parametrize_input_kinds = pytest.mark.parametrize(
    "continuous", [False, True], ids=["tied", "continuous"]
)


@parametrize_input_kinds
def test_forest_matches_reference_trees_on_same_bootstrap_samples(continuous):
    candidates = expand_grid(
        {"trees": (2, 5), "max_depth": (1, 4), "min_leaf": (10, 20)}
    )
    bootstrap_counts = np.random.default_rng(SEED).multinomial(
        TRAIN_ROWS, np.full(TRAIN_ROWS, 1 / TRAIN_ROWS), 5
    )
    data = make_windows(2, continuous)
    for inputs, labels, test_inputs, forecasts in zip(
        *data, RandomForest().forecast(*data, candidates)
    ):
        for params, forecast in zip(candidates, forecasts):
            tree_args = params["max_depth"], params["min_leaf"], True
            tree_preds = [
                brute_force.tree_predictions(
                    inputs[counts > 0],
                    labels[counts > 0],
                    counts[counts > 0],
                    test_inputs,
                    *tree_args,
                )
                for counts in bootstrap_counts[: params["trees"]]
            ]
            np.testing.assert_allclose(forecast, np.mean(tree_preds, axis=0), atol=1e-6)


def test_boosting_matches_reference_trees_fitted_on_residuals():
    candidates = expand_grid({"rounds": (3, 12), "max_depth": (1, 5)})
    data = make_windows(2)
    for inputs, labels, test_inputs, forecasts in zip(
        *data, BoostedTrees().forecast(*data, candidates)
    ):
        for params, forecast in zip(candidates, forecasts):
            all_inputs = np.vstack([inputs, test_inputs])
            expected = np.full(len(all_inputs), labels.mean())
            for _ in range(params["rounds"]):
                residuals = labels - expected[:TRAIN_ROWS]
                tree_preds = brute_force.tree_predictions(
                    inputs,
                    residuals,
                    np.ones(TRAIN_ROWS),
                    all_inputs,
                    params["max_depth"],
                    20,
                )
                expected += 0.1 * tree_preds
            np.testing.assert_allclose(forecast, expected[TRAIN_ROWS:], atol=1e-6)


@pytest.mark.parametrize("max_leaves", [4, 31])
def test_boosting_uses_exact_splits_and_best_first_growth_on_continuous_features(
    max_leaves,
):
    (inputs,), (labels,), _ = make_windows(1, continuous=True)
    expected = np.full(TRAIN_ROWS, labels.mean())
    for _ in range(3):
        tree_args = inputs, labels - expected, np.ones(TRAIN_ROWS), inputs, 5, 10
        expected += 0.1 * brute_force.tree_predictions(
            *tree_args, max_leaves=max_leaves
        )
    learner = BoostedTrees(min_leaf=10, max_leaves=max_leaves)
    params = {"rounds": 3, "max_depth": 5}
    np.testing.assert_allclose(
        learner.forecast(inputs[None], labels[None], inputs[None], [params])[0, 0],
        expected,
    )


def test_boosting_respects_min_leaf_and_max_leaves_on_long_window():
    rng = np.random.default_rng(0)
    inputs = np.arange(2520.0)[None, :, None]
    labels = 100 * (inputs[..., 0] >= 2500) + rng.normal(size=(1, 2520))
    forecasts = BoostedTrees().forecast(
        inputs, labels, inputs, [{"rounds": 1, "max_depth": 30}]
    )
    _, leaf_sizes = np.unique(forecasts, return_counts=True)
    assert (len(leaf_sizes), leaf_sizes.min(), leaf_sizes[-1]) == (31, 20, 20)


def test_outlier_label_does_not_distort_other_forecasts():
    inputs = np.arange(200.0)[None, :, None]
    labels = np.append(np.arange(199) >= 100, 1e10)[None]
    forecasts = RandomForest().forecast(
        inputs, labels, inputs[:, [20, 130]], [RandomForest().defaults]
    )
    np.testing.assert_allclose(forecasts[0, 0], [0, 1], atol=1e-4)


@pytest.mark.parametrize(
    "learner", [RandomForest(), BoostedTrees()], ids=lambda learner: learner.name
)
class TestEitherLearner:
    def test_detects_step_change_near_end_of_window(self, learner):
        inputs = np.arange(504.0)[None, :, None]
        forecasts = learner.forecast(
            inputs,
            1.0 * (inputs[..., 0] >= 480),
            inputs[:, [474, 486]],
            [learner.defaults],
        )
        np.testing.assert_allclose(forecasts[0, 0], [0, 1], atol=0.01)

    def test_supports_very_long_training_window(self, learner):
        inputs = np.arange(70_000.0)[None, :, None]
        params = learner.defaults | {"trees": 2, "rounds": 60, "max_depth": 2}
        forecasts = learner.forecast(
            inputs, 1.0 * (inputs[..., 0] >= 42_000), inputs[:, [0, -1]], [params]
        )
        np.testing.assert_allclose(forecasts[0, 0], [0, 1], atol=0.01)

    def test_forecast_is_independent_of_other_windows_and_test_rows(self, learner):
        inputs, labels, test_inputs = make_windows(3)
        batch_forecasts = learner.forecast(
            inputs, labels, test_inputs, [learner.defaults]
        )
        subset_forecasts = learner.forecast(
            inputs[1:2], labels[1:2], test_inputs[1:2, :5], [learner.defaults]
        )
        np.testing.assert_array_equal(subset_forecasts[0], batch_forecasts[1, :, :5])

    def test_constant_labels_produce_constant_forecasts(self, learner):
        inputs, labels, test_inputs = make_windows(1)
        forecasts = learner.forecast(
            inputs, np.full_like(labels, 0.1), test_inputs, [learner.defaults]
        )
        np.testing.assert_allclose(forecasts, 0.1)

    def test_extreme_values_produce_finite_forecasts(self, learner):
        inputs, labels, test_inputs = make_windows(1)
        assert np.isfinite(
            learner.forecast(
                inputs * 4e307, labels * 1e200, test_inputs, [learner.defaults]
            )
        ).all()


@pytest.mark.parametrize(
    ("query", "learner"),
    [
        (training.forest_walk_forward, RandomForest()),
        (training.boosting_walk_forward, BoostedTrees()),
    ],
    ids=["rf", "hgb"],
)
@pytest.mark.parametrize(
    ("tables", "rows", "share"), [("awkward", 150, 0.3), ("sample", 3000, 0.85)]
)
def test_walk_forward_forecasts_outperform_training_mean_baseline(
    spark, odd_market, sample_data, query, learner, tables, rows, share
):
    data_dir = odd_market if tables == "awkward" else str(sample_data / "sf0.01")
    features = brute_force.read_latest_features(data_dir)
    ridge_forecasts = pd.DataFrame(brute_force.ridge_forecasts(features))
    forecasts = (
        query(spark, data_dir)
        .toPandas()
        .sort_values(["ticker", "date"], ignore_index=True)
    )

    np.testing.assert_array_equal(forecasts["fold"], ridge_forecasts["fold"])
    assert forecasts["prediction"].isna().equals(ridge_forecasts["prediction"].isna())
    for name, values in learner.grid.items():
        assert forecasts[name].isin(values).equals(ridge_forecasts["alpha"].notna())

    fold_means = pd.DataFrame(
        {**fold.key, "mean": fold.labels.mean()}
        for fold in brute_force.build_folds(features)
    )
    scored = (
        forecasts.assign(label=features["forward_return_21d"].to_numpy())
        .dropna()
        .merge(fold_means)
    )
    scored = scored[np.isfinite(scored["label"])]
    sse = scored[["prediction", "mean"]].sub(scored["label"], axis=0).pow(2).sum()
    assert len(scored) > rows and sse["prediction"] < share * sse["mean"]
