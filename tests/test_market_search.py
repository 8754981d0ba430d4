"""Tests for tuning pooled (market-wide) regressors: known optima, exact ridge errors, fallbacks and stored models."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression

from barweave.defaults import BAR_KEY, FEATURE_COLUMNS, LABEL_COLUMN
from barweave.models import pooled
from barweave.models.pooled_ridge import PooledRidge
from barweave.models.pooled_search import MarketRegressor, TimeSplits, tune_regressors
from barweave.plans.inputs import read_features
from barweave.plans.market_search import (
    score_market_models,
    search_market_models,
    standard_regressor,
    read_tuned_fits,
)
from barweave.queries import training
from barweave.sources.tables import FEATURE_ROWS
from tests import brute_force
from tests.support import assert_same_rows, day, write_rows


def write_nonlinear_market(path, first=-202):
    """Write a feature table whose label needs a depth-2 tree, with noise that deeper trees would overfit."""
    rng = np.random.default_rng(0)
    rows = [
        {
            "run_id": 1,
            "ticker": ticker,
            "date": day(offset),
            **dict(zip(FEATURE_COLUMNS, features)),
        }
        | {
            LABEL_COLUMN: 2.0 * (features[0] > 0)
            + 1.0 * (features[1] > 0)
            + rng.normal(0, 0.5)
        }
        for ticker in "ABCDEF"
        for offset in range(first, 20)
        for features in [np.append(rng.choice([-1.0, 1.0], 2), rng.normal(size=15))]
    ]
    return write_rows(FEATURE_ROWS, rows, path / "features")


def test_search_finds_known_optimum_handles_failures_and_stores_reusable_models(
    spark, tmp_path
):
    features_path = write_nonlinear_market(tmp_path)
    out = str(tmp_path / "out")
    tree = DecisionTreeRegressor(maxDepth=1, seed=0)
    regressors = [
        MarketRegressor("tuned", tree, {"depth": (8, 1, 2)}, {"depth": "maxDepth"}),
        MarketRegressor(
            "tied",
            tree,
            {"minInstancesPerNode": (3, 1, 2)},
            simplest_first=["minInstancesPerNode"],
        ),
        MarketRegressor("no_grid", PooledRidge()),
        MarketRegressor("bad_grid", tree, {"maxDepth": (2, -1)}),
        MarketRegressor(
            "hopeless", LinearRegression(featuresCol="absent"), {"regParam": (0.1,)}
        ),
    ]
    report = search_market_models(spark, features_path, out, regressors).toPandas()

    assert {
        fit.model: (fit.status, fit.params)
        for fit in read_tuned_fits(spark, out).collect()
    } == {
        "tuned": ("tuned", {"depth": "2"}),
        "tied": ("tuned", {"minInstancesPerNode": "1"}),
        "no_grid": ("default", {}),
        "bad_grid": ("default", {}),
        "hopeless": ("failed", None),
    }
    assert sorted(report[report.chosen].settings) == [
        "depth=2",
        "minInstancesPerNode=1",
    ]
    assert report.test_mse.notna().equals(
        report.chosen
    ) and report.test_mse.min() == pytest.approx(0.25, abs=0.08)
    assert report.cv_mse.isna().equals(report.model.isin(["bad_grid", "hopeless"]))

    stored = pd.read_parquet(f"{out}/tuned_forecasts").sort_values(
        list(BAR_KEY), ignore_index=True
    )
    predictions = stored[[f"prediction_{regressor.name}" for regressor in regressors]]
    assert len(stored) == 6 * 21 and predictions.isna().sum().tolist() == [
        0,
        0,
        0,
        0,
        len(stored),
    ]
    np.testing.assert_allclose(stored["prediction_ensemble"], predictions.mean(axis=1))
    scored = score_market_models(
        spark, features_path, out, str(tmp_path / "later")
    ).toPandas()
    pd.testing.assert_frame_equal(
        scored.sort_values(list(BAR_KEY), ignore_index=True),
        stored.drop(columns=LABEL_COLUMN),
    )


def test_splits_are_chronological_and_truncated_boosting_matches_standalone_fit(
    spark, tmp_path
):
    splits = TimeSplits.of(
        pooled.build_training_set(
            read_features(spark, write_nonlinear_market(tmp_path)), FEATURE_COLUMNS
        )
    )
    date_ranges = [
        [tuple(df.selectExpr("min(date)", "max(date)").first()) for df in pair]
        for pair in splits.pairs
    ]
    assert date_ranges == [
        [(day(-202), day(end)), (day(end + 1), day(end + 50))]
        for end in (-152, -102, -52)
    ]

    boosting = GBTRegressor(maxDepth=1, seed=0)
    grid_regressor = MarketRegressor(
        "together", boosting, {"maxIter": (5, 2), "stepSize": (0.1, 0.5)}
    )
    single_regressor = MarketRegressor(
        "alone", boosting, {"maxIter": (2,), "stepSize": (0.5,)}
    )
    grid_fit, single_fit = tune_regressors(splits, [grid_regressor, single_regressor])
    assert (
        grid_fit.errors[-1] == pytest.approx(single_fit.errors[0])
        and grid_fit.settings == single_fit.settings
    )


def test_too_few_dates_give_empty_report_and_default_models(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no tuned models"):
        read_tuned_fits(spark, str(tmp_path))
    assert search_market_models(
        spark, write_nonlinear_market(tmp_path, first=-4), str(tmp_path), ["ridge"]
    ).isEmpty()
    assert read_tuned_fits(spark, str(tmp_path)).first().status == "default"


def expected_ridge_report(data_dir):
    history, test = brute_force.split_at_test_start(
        brute_force.read_latest_features(data_dir)
    )
    test, dates = test[np.isfinite(test[LABEL_COLUMN])], sorted(set(history["date"]))
    day_index = history["date"].map(dates.index)
    split_size = len(dates) // 4
    cutoffs = [len(dates) - (4 - split) * split_size for split in (1, 2, 3)]
    splits = [
        (
            history[day_index < cutoff],
            history[day_index.between(cutoff, cutoff + split_size - 1)],
        )
        for cutoff in cutoffs
    ]

    def compute_mse(train, held_out, alpha):
        fit = brute_force.RidgeFit(
            brute_force.finite_inputs(train, FEATURE_COLUMNS),
            train[LABEL_COLUMN].to_numpy(),
            alpha,
        )
        return np.square(
            fit.predict(brute_force.finite_inputs(held_out, FEATURE_COLUMNS))
            - held_out[LABEL_COLUMN]
        ).mean()

    baseline_mse = np.mean(
        [
            np.square(held_out[LABEL_COLUMN] - train[LABEL_COLUMN].mean()).mean()
            for train, held_out in splits
        ]
    )
    cv_mse = {
        alpha: np.mean([compute_mse(*pair, alpha) for pair in splits])
        for alpha in brute_force.ALPHAS
    }
    best_alpha = min(cv_mse, key=cv_mse.get)
    return [
        {
            "model": "ridge",
            "settings": f"alpha={alpha:g}",
            "cv_mse": cv_mse[alpha],
            "baseline_mse": baseline_mse,
        }
        | {
            "chosen": alpha == best_alpha,
            "test_mse": (
                compute_mse(history, test, alpha) if alpha == best_alpha else None
            ),
        }
        for alpha in cv_mse
    ]


def test_ridge_errors_match_least_squares_on_each_split(spark, odd_market, tmp_path):
    report = search_market_models(
        spark, FEATURE_ROWS.path_in(odd_market), str(tmp_path), ["ridge"]
    )
    assert_same_rows(report, expected_ridge_report(odd_market), ["settings"])


def test_standard_forest_orders_candidates_by_depth_then_leaf_size_then_tree_count():
    candidates = [
        tuple(params.values()) for params in standard_regressor("rf").candidates
    ]
    assert candidates[:5] == [
        (50, 3, 10),
        (100, 3, 10),
        (50, 3, 20),
        (100, 3, 20),
        (50, 5, 10),
    ]


def test_full_grid_search_beats_baseline_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    report = training.pooled_grid_search_job(spark, data_dir)
    assert_same_rows(
        report.where("model = 'ridge'"), expected_ridge_report(data_dir), ["settings"]
    )

    history, test = brute_force.split_at_test_start(
        brute_force.read_latest_features(data_dir)
    )
    baseline_test_mse = np.square(
        test[LABEL_COLUMN][np.isfinite(test[LABEL_COLUMN])]
        - history[LABEL_COLUMN].mean()
    ).mean()
    trees = report.where("model != 'ridge'").toPandas()
    assert (
        trees.model.value_counts().to_dict() == {"rf": 12, "hgb": 4}
        and (trees.cv_mse < trees.baseline_mse).all()
    )
    assert trees.chosen.equals(
        trees.cv_mse == trees.groupby("model").cv_mse.transform("min")
    )
    assert (trees[trees.chosen].test_mse <= 0.8 * baseline_test_mse).all()


def test_example_regressors_forecast_test_period(spark, odd_market):
    _, test = brute_force.split_at_test_start(
        brute_force.read_latest_features(odd_market)
    )
    scored = training.custom_pooled_forecast(spark, odd_market).toPandas().merge(test)
    assert len(scored) == len(test) and scored[
        ["prediction_net", "prediction_tree"]
    ].notna().all(axis=None)
    assert (
        scored["prediction_ensemble"].corr(
            scored[LABEL_COLUMN].where(np.isfinite(scored[LABEL_COLUMN]))
        )
        > 0.7
    )
