"""Validate pooled (market-wide) models and blends against their optimality conditions and held-out data."""

import itertools
from datetime import date

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, lit, when

from barweave.defaults import (
    BAR_KEY,
    CAUSAL_FEATURES,
    FEATURE_COLUMNS,
    LABEL_COLUMN,
    PREDICTION_COLUMNS,
    TEST_START,
)
from barweave.models import logistic, pooled
from barweave.models.blending import blend_weights
from barweave.models.moments import Moments
from barweave.plans.inputs import read_features
from barweave.plans.market_models import forecast_with_estimator, score_pooled_trees
from barweave.queries import forecasts, streams, training
from barweave.sources.tables import FEATURE_ROWS
from tests import brute_force
from tests.support import assert_same_rows, collect_dicts


@pytest.fixture(scope="module")
def features(odd_market):
    return brute_force.read_latest_features(odd_market)


@pytest.fixture
def feature_table(spark, odd_market):
    return read_features(spark, FEATURE_ROWS.path_in(odd_market))


@example_settings(database=None, deadline=None)
@given(arrays(float, (12, 3), elements=st.floats(-100, 100)), st.integers(1, 11))
def test_merged_moments_match_full_dataset_moments(rows, split_index):
    rows[:, 0] = 0.1
    merged = Moments.of(rows[:split_index]) + Moments.of(rows[split_index:])
    np.testing.assert_allclose(merged.mean, rows.mean(axis=0), atol=1e-9)
    np.testing.assert_allclose(
        merged.scatter, np.cov(rows.T, bias=True) * 12, atol=1e-7
    )
    assert merged.scale[0] == 1


def test_pooled_ridge_walk_forward(spark, odd_market, features):
    day_index = features["date"].rank(method="dense") - 1
    expected = []
    for fold, test_start in enumerate(range(504, int(day_index.max()) + 1, 63)):
        train = features[
            day_index.between(test_start - 504, test_start - 1)
            & np.isfinite(features[LABEL_COLUMN])
        ]
        test = features[day_index.between(test_start, test_start + 62)]
        fit = brute_force.RidgeFit(
            brute_force.finite_inputs(train, FEATURE_COLUMNS),
            train[LABEL_COLUMN].to_numpy(),
            1.0,
        )
        predictions = fit.predict(brute_force.finite_inputs(test, FEATURE_COLUMNS))
        rows = test[list(BAR_KEY)].assign(
            fold=fold, train_rows=len(train), prediction=predictions
        )
        expected += rows.to_dict("records")
    assert_same_rows(
        training.pooled_ridge_walk_forward(spark, odd_market), expected, BAR_KEY
    )


def test_scoring_stream_uses_stored_ridge_model(spark, odd_market, features):
    train, test = brute_force.split_at_test_start(features)
    fit = brute_force.RidgeFit(
        brute_force.finite_inputs(train, CAUSAL_FEATURES),
        train[LABEL_COLUMN].to_numpy(),
        1.0,
    )
    expected = test[[*BAR_KEY, "run_id"]].assign(
        prediction=fit.predict(brute_force.finite_inputs(test, CAUSAL_FEATURES))
    )
    assert_same_rows(
        streams.stream_ridge_scoring(spark, odd_market),
        expected.to_dict("records"),
        BAR_KEY,
    )


@pytest.mark.parametrize("tables", ["odd", "sample"])
def test_lasso_satisfies_optimality_conditions(spark, odd_market, sample_data, tables):
    data_dir = odd_market if tables == "odd" else str(sample_data / "sf0.01")
    train, _ = brute_force.split_at_test_start(
        brute_force.read_latest_features(data_dir)
    )
    inputs = brute_force.finite_inputs(train, CAUSAL_FEATURES)
    inputs = brute_force.fit_standardizer(inputs)(inputs)
    labels = train[LABEL_COLUMN].to_numpy()
    lasso_path = training.pooled_lasso_selection(spark, data_dir).toPandas()
    assert len(lasso_path) == 3 * len(CAUSAL_FEATURES)
    for penalty, model in lasso_path.groupby("penalty"):
        weights = model.set_index("feature")["coefficient"][
            list(CAUSAL_FEATURES)
        ].to_numpy()
        residuals = labels - labels.mean() - inputs @ weights
        neg_gradient = inputs.T @ residuals / len(labels)
        np.testing.assert_allclose(
            neg_gradient[weights != 0],
            penalty * np.sign(weights[weights != 0]),
            atol=1e-8,
        )
        assert np.abs(neg_gradient).max() <= penalty + 1e-8
        objective = np.square(residuals).mean() / 2 + penalty * np.abs(weights).sum()
        np.testing.assert_allclose(model["objective"], objective)


def test_direction_probabilities_match_mllib(spark, odd_market, features):
    train, test = brute_force.split_at_test_start(features)
    inputs = brute_force.finite_inputs(train, CAUSAL_FEATURES)
    standardize = brute_force.fit_standardizer(inputs)
    rows = [
        (Vectors.dense(row), float(label > 0))
        for row, label in zip(standardize(inputs), train[LABEL_COLUMN])
    ]
    classifier = LogisticRegression(
        regParam=1 / len(rows), standardization=False, tol=1e-10
    )
    model = classifier.fit(
        spark.createDataFrame(rows, ["features", "label"]).coalesce(1)
    )
    logits = (
        standardize(brute_force.finite_inputs(test, CAUSAL_FEATURES))
        @ model.coefficients.toArray()
        + model.intercept
    )
    expected = (
        test[list(BAR_KEY)]
        .assign(probability=1 / (1 + np.exp(-logits)))
        .to_dict("records")
    )
    assert_same_rows(
        training.direction_classifier(spark, odd_market),
        expected,
        BAR_KEY,
        tolerance=1e-5,
    )


def test_direction_probabilities_are_null_for_single_class_labels(feature_table):
    single_class_df = feature_table.withColumn(LABEL_COLUMN, lit(0.1))
    assert {
        row.probability
        for row in logistic.predict_up_probabilities(single_class_df).collect()
    } == {None}


def test_empty_training_set_produces_no_models(feature_table, tmp_path):
    early_cutoff = date(1990, 1, 1)
    forest_forecasts = forecast_with_estimator(
        feature_table, pooled.random_forest(), str(tmp_path), early_cutoff
    )
    assert {row.prediction for row in forest_forecasts.collect()} == {None}
    assert pooled.compute_lasso_path(feature_table, before=early_cutoff).isEmpty()
    ridge_forecasts = pooled.forecast_ridge_walk_forward(
        feature_table.withColumn(LABEL_COLUMN, lit(None).cast("double"))
    )
    assert {(row.train_rows, row.prediction) for row in ridge_forecasts.collect()} == {
        (0, None)
    }


@pytest.mark.parametrize(
    "query", [training.pooled_forest_forecast, training.pooled_boosting_forecast]
)
@pytest.mark.parametrize(("tables", "share"), [("awkward", 0.5), ("sample", 0.8)])
def test_pooled_trees_beat_mean_baseline_on_test_set(
    spark, odd_market, sample_data, query, tables, share
):
    data_dir = odd_market if tables == "awkward" else str(sample_data / "sf0.01")
    train, test = brute_force.split_at_test_start(
        brute_force.read_latest_features(data_dir)
    )
    scored = test.merge(
        query(spark, data_dir).toPandas(), how="outer", on=list(BAR_KEY)
    )
    assert len(scored) == len(test) and np.isfinite(scored["prediction"]).all()
    scored = scored[np.isfinite(scored[LABEL_COLUMN])]
    baseline_sse = ((train[LABEL_COLUMN].mean() - scored[LABEL_COLUMN]) ** 2).sum()
    assert (
        (scored["prediction"] - scored[LABEL_COLUMN]) ** 2
    ).sum() < share * baseline_sse


def test_stored_forest_reproduces_predictions_and_ignores_test_labels(
    spark, odd_market, feature_table, tmp_path
):
    forest = pooled.random_forest().setNumTrees(5)
    expected = collect_dicts(
        forecast_with_estimator(feature_table, forest, str(tmp_path))
    )
    relabelled = feature_table.withColumn(
        LABEL_COLUMN, when(col("date") < TEST_START, col(LABEL_COLUMN)).otherwise(9.0)
    )
    forecast_with_estimator(relabelled.repartition(3), forest, str(tmp_path))
    rescored = score_pooled_trees(
        spark, FEATURE_ROWS.path_in(odd_market), str(tmp_path), str(tmp_path)
    )
    assert_same_rows(rescored, expected, BAR_KEY)


def test_blend_weights_are_no_worse_than_fine_grid_search(spark):
    rng = np.random.default_rng(5)
    label = rng.normal(size=40)
    noise = rng.normal(size=(3, 40))
    cases = {
        "inside": label + noise,
        "edge": [
            label + noise[0],
            label - noise[0] / 2 + noise[1] / 9,
            label + noise[1] + 5,
        ],
        "corner": [label + 3, label + 1, label + 2],
        "twins": [label + noise[0], label + noise[0], label + noise[1]],
        "triplets": [noise[0]] * 3,
        "perfect": [label] * 3,
        "wild": [label + noise[0], label + noise[1], noise[2] * 1e7],
        "one row": noise[:, :1],
    }
    rows = [
        (name, *map(float, row))
        for name, predictions in cases.items()
        for row in zip(*predictions, label)
    ]
    grid = (
        np.array(
            [
                (a, b, 60 - a - b)
                for a, b in itertools.product(range(61), repeat=2)
                if a + b <= 60
            ]
        )
        / 60
    )

    blends = blend_weights(
        spark.createDataFrame(rows, ["ticker", *PREDICTION_COLUMNS, LABEL_COLUMN])
    ).collect()

    assert len(blends) == len(cases)
    for blend in blends:
        errors = np.array(cases[blend.ticker]) - label[: blend.sample_size]
        weights = np.array([blend.w_ridge, blend.w_rf, blend.w_hgb])
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
        assert blend.blend_mse == pytest.approx(
            np.square(weights @ errors).mean(), abs=1e-9
        )
        assert blend.equal_mse == pytest.approx(np.square(errors.mean(axis=0)).mean())
        assert blend.blend_mse <= np.square(grid @ errors).mean(axis=1).min() + 1e-12


def test_blend_is_no_worse_than_best_single_model(spark, odd_market):
    blends = forecasts.ensemble_weights(spark, odd_market).toPandas()
    joined = pd.merge(
        blends,
        forecasts.best_model_per_ticker(spark, odd_market).toPandas(),
        how="outer",
    )
    assert (joined["sample_size"] == joined["valid_rows"]).all()
    assert (joined["blend_mse"] <= joined["valid_mse"] + 1e-9).all()
