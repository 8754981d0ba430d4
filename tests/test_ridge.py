"""Test per-ticker ridge models against a reference least-squares fit for each fold."""

import numpy as np
import pyarrow as pa
import pytest

from barweave.defaults import BAR_KEY, CAUSAL_FEATURES, FEATURE_COLUMNS, TEST_START
from barweave.models.custom import CustomRegressor, SimilarDays
from barweave.models.folds import (
    FOLD_KEY,
    FoldPlan,
    fold_calendar,
    standardize,
    training_rows,
)
from barweave.models.ridge import Ridge
from barweave.models.walk_forward import WalkForward, get_scored_rows
from barweave.operators.reshape import union_panels
from barweave.queries import training
from tests import brute_force
from tests.support import assert_same_rows, column, day, collect_dicts, make_series


@pytest.fixture(scope="module")
def features(odd_market):
    return brute_force.read_latest_features(odd_market)


@pytest.fixture(scope="module")
def folds(features):
    folds = brute_force.build_folds(features)
    assert {fold.is_usable for fold in folds} == {True, False}
    return folds


@pytest.mark.parametrize(
    "query", [training.ridge_walk_forward, training.stored_ridge_scoring]
)
def test_forecasts(spark, odd_market, features, query):
    assert_same_rows(
        query(spark, odd_market), brute_force.ridge_forecasts(features), BAR_KEY
    )


def test_forecasts_on_sample_tables(spark, sample_data):
    expected = brute_force.ridge_forecasts(
        brute_force.read_latest_features(sample_data / "sf0.01")
    )
    assert_same_rows(
        training.ridge_walk_forward(spark, str(sample_data / "sf0.01")),
        expected,
        BAR_KEY,
    )


def test_causal_forecasts_apply_gap_and_exclude_leaky_feature(
    spark, odd_market, features
):
    expected = brute_force.ridge_forecasts(features, CAUSAL_FEATURES, gap=20)
    assert_same_rows(
        training.causal_ridge_walk_forward(spark, odd_market), expected, BAR_KEY
    )


def test_coefficients(spark, odd_market, folds):
    fits = [
        (fold, brute_force.RidgeFit(fold.inputs, fold.labels, 1.0))
        for fold in folds
        if fold.is_usable
    ]
    expected = [
        {**fold.key, "term": term, "coefficient": value}
        for fold, fit in fits
        for term, value in zip(
            [*FEATURE_COLUMNS, "intercept"], [*fit.coefficients, fit.intercept]
        )
    ]
    assert_same_rows(
        training.ridge_coefficients(spark, odd_market), expected, [*FOLD_KEY, "term"]
    )


def test_grid_search(spark, odd_market, folds):
    expected = [
        {**fold.key, "alpha": alpha, "cv_mse": error, "chosen": alpha == fold.alpha}
        for fold in folds
        for alpha, error in zip(brute_force.ALPHAS, fold.errors)
    ]
    assert_same_rows(
        training.ridge_grid_search(spark, odd_market),
        expected,
        [*FOLD_KEY, "alpha"],
        tolerance=0,
    )


def test_tuning_history(spark, odd_market, folds):
    expected = []
    for ticker in {fold.key["ticker"] for fold in folds}:
        fold_alphas = [fold.alpha for fold in folds if fold.key["ticker"] == ticker]
        tuned_alphas = [alpha for alpha in fold_alphas if alpha]
        expected.append(
            {
                "ticker": ticker,
                "folds": len(fold_alphas),
                "tuned": len(tuned_alphas),
                "failed": fold_alphas.count(None),
                "alphas": tuned_alphas,
                "changes": sum(
                    previous != current
                    for previous, current in zip(tuned_alphas, tuned_alphas[1:])
                ),
                "usual_alpha": max(
                    sorted(tuned_alphas), key=tuned_alphas.count, default=None
                ),
            }
        )
    assert_same_rows(training.tuning_history(spark, odd_market), expected, ["ticker"])


def test_incremental_retraining_matches_full_run(spark, odd_market, folds):
    expected = [
        {
            **fold.key,
            "score_start": fold.dates[0],
            "added": fold.dates[0] >= TEST_START,
            "status": "tuned" if fold.fit else "failed",
            "alpha": fold.alpha,
            "intercept": fold.fit and fold.fit.intercept,
            "coefficients": fold.fit and list(fold.fit.coefficients),
        }
        for fold in folds
    ]
    assert {row["added"] for row in expected} == {True, False}
    assert_same_rows(training.retrain_due_folds(spark, odd_market), expected, FOLD_KEY)


def test_calendar_training_rows_and_samples_are_consistent_for_irregular_plan(spark):
    plan = FoldPlan(window=7, step=3, gap=1, splits=2)
    lengths = {"NONE": 8, "ONE": 9, "FULL": 11, "MANY": 18}
    df = union_panels(
        *[
            make_series(spark, ticker, x=range(length))
            for ticker, length in lengths.items()
        ]
    )
    windows = {
        (ticker, fold): (
            list(range(start - 8, start - 1)),
            list(range(start, min(start + 3, length))),
        )
        for ticker, length in lengths.items()
        for fold, start in enumerate(range(8, length, 3))
    }

    calendar = {row[:2]: row[2:] for row in fold_calendar(df, plan).collect()}
    assert calendar == {
        key: (day(train[0]), day(train[-1]), day(score[0]), day(score[-1]), len(score))
        for key, (train, score) in windows.items()
    }
    assert sorted(
        (row.ticker, row.fold, row.offset, row.x)
        for row in training_rows(df, plan).collect()
    ) == sorted(
        (*key, offset, row)
        for key, (train, _) in windows.items()
        for offset, row in enumerate(train)
    )
    samples = WalkForward(df, plan, inputs=["x"], label="x").samples().collect()
    assert {
        (row.ticker, row.fold): (row.cells[:14:2], row.dates) for row in samples
    } == {
        key: (train, [day(row) for row in score])
        for key, (train, score) in windows.items()
    }


@pytest.mark.parametrize(
    "plan",
    [FoldPlan(24, 6), FoldPlan(window=23, step=5, gap=2, splits=2)],
    ids=["even", "odd"],
)
def test_blockwise_fit_matches_full_window_fit_with_large_feature_offset(spark, plan):
    x, noise = np.random.default_rng(0).normal(size=(2, 90))
    df = make_series(
        spark,
        x=1e6 + x,
        step=np.arange(90) // 40 * 0.1,
        y=np.where(np.arange(90) == 80, np.inf, x + noise),
    )
    walk_forward = WalkForward(df, plan, ["x", "step"], "y")
    learner_sets = [Ridge()], [
        Ridge(),
        CustomRegressor("other", SimilarDays, defaults={"days": 1}),
    ]
    blockwise_df, full_window_df = (
        get_scored_rows(walk_forward.fit(learners), "ridge")
        for learners in learner_sets
    )
    assert_same_rows(blockwise_df, collect_dicts(full_window_df), BAR_KEY)
    assert 0 < blockwise_df.where("prediction IS NULL").count() < 10


def test_map_histories_sends_rows_to_python_once_and_computes_only_requested_folds(
    spark,
):
    def count_received_rows(history):
        return [
            pa.array(
                [np.isfinite(history.table[:, 0]).sum()] * len(history.starts),
                pa.int64(),
            )
        ]

    df = union_panels(
        make_series(spark, "LONG", x=range(30)),
        make_series(spark, "OTHER", x=range(30)),
    )
    requested_df = spark.createDataFrame(
        [("LONG", 1), ("LONG", 4)], "ticker string, fold int"
    )
    folds_df = WalkForward(df, FoldPlan(8, 2), ["x"], "x").map_histories(
        count_received_rows, {"rows": pa.int64()}, requested_df
    )
    assert sorted(folds_df.drop("dates").collect()) == [
        ("LONG", 1, day(10), 30),
        ("LONG", 4, day(16), 30),
    ]


def test_each_window_is_standardized_independently(spark):
    windows_df = training_rows(
        make_series(spark, x=[1, 3, 2, 9], flat=[0.5] * 4),
        FoldPlan(window=2, step=1, splits=1),
    )
    scaled_df = standardize(windows_df, ["x", "flat"])
    assert column(scaled_df, "x", ["fold", "date"]) == [-1, 1, 1, -1]
    assert column(scaled_df, "flat") == [0] * 4


@pytest.mark.parametrize(
    "sizes", [{"window": 3}, {"step": 0}, {"gap": -1}, {"splits": 0}]
)
def test_rejects_invalid_fold_plan(sizes):
    with pytest.raises(ValueError, match="fold plan"):
        FoldPlan(**sizes)
