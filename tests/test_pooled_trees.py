"""Test that jointly fitted pooled trees match MLlib's trees while running far fewer Spark jobs."""

import numpy as np
import pytest
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)

from barweave.models import compiled, pooled, pooled_trees
from barweave.models.pooled_search import MarketRegressor, TimeSplits, tune_regressors
from barweave.plans.market_search import standard_regressor
from tests.support import day


def forest():
    grid = {"numTrees": (3, 5), "maxDepth": (1, 4), "minInstancesPerNode": (30,)}
    return MarketRegressor("rf", pooled.random_forest().setMaxBins(16), grid)


def boosting():
    return MarketRegressor(
        "hgb", pooled.boosted_trees(), {"maxIter": (2, 4), "maxDepth": (1, 3)}
    )


def fit_together(regressor, train_dfs, *candidates):
    return pooled_trees.fit_jointly(
        regressor.estimator, train_dfs, list(map(regressor.params, candidates))
    )


@pytest.fixture(scope="module")
def splits(spark):
    """Return time splits over rows with a constant, a continuous, a discrete and a sparse feature."""
    rng, num_rows = np.random.default_rng(0), 3000
    continuous = rng.normal(size=num_rows)
    discrete = rng.integers(-2, 3, num_rows)
    skewed = rng.exponential(size=num_rows)
    inputs = np.column_stack(
        [np.ones(num_rows), continuous, discrete, skewed * (rng.random(num_rows) < 0.2)]
    )
    labels = (
        5 + continuous * (discrete > 0) + inputs[:, 3] + rng.normal(0, 0.5, num_rows)
    )
    rows = [
        (f"T{i % 10}", day(i // 10), inputs[i].tolist(), float(labels[i]))
        for i in range(num_rows)
    ]
    return TimeSplits.of(
        spark.createDataFrame(rows, ["ticker", "date", "features", "label"])
    )


@pytest.mark.parametrize("regressor", [forest, boosting])
def test_errors_and_forecasts_match_mllib(splits, monkeypatch, regressor):
    (joint_fit,) = tune_regressors(splits, [regressor()])
    monkeypatch.setattr(compiled, "_jar", lambda *_: None)
    (mllib_fit,) = tune_regressors(splits, [regressor()])

    assert [
        isinstance(fit.model, pooled_trees.PooledTreesModel)
        for fit in (joint_fit, mllib_fit)
    ] == [True, False]
    assert (joint_fit.status, joint_fit.settings) == ("tuned", mllib_fit.settings)
    np.testing.assert_allclose(joint_fit.errors, mllib_fit.errors, rtol=1e-9)
    forecasts = [
        fit.model.transform(splits.rows).select("prediction").collect()
        for fit in (joint_fit, mllib_fit)
    ]
    np.testing.assert_allclose(*forecasts, rtol=1e-9)


def test_boosting_round_adds_one_job_per_level_across_all_depths_and_splits(
    spark, splits
):
    def count_jobs(rounds):
        candidates = [{"maxIter": rounds, "maxDepth": depth} for depth in (2, 3)]
        job_group = f"boost {rounds}"
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            fit_together(
                boosting(), [train_df for train_df, _ in splits.pairs], *candidates
            )
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(7) - count_jobs(2) == 5 * 3


def test_trees_are_independent_of_task_count(splits, monkeypatch):
    def fit_and_get_leaves():
        ((model,),) = fit_together(boosting(), [splits.rows], {"maxIter": 4})
        return model.getOrDefault("leaves")

    single_task_leaves = fit_and_get_leaves()
    monkeypatch.setattr(pooled_trees, "_MIN_ROWS_PER_TASK", 1)
    assert (
        splits.rows.rdd.getNumPartitions() > 1
        and fit_and_get_leaves() == single_task_leaves
    )


def test_save_and_load_preserves_predictions(splits, tmp_path):
    ((model,),) = fit_together(forest(), [splits.rows], {"numTrees": 3})
    model.save(str(tmp_path / "model"))
    loaded_model = pooled_trees.PooledTreesModel.load(str(tmp_path / "model"))
    assert (
        loaded_model.transform(splits.rows).collect()
        == model.transform(splits.rows).collect()
    )


def test_can_fit_jointly_accepts_standard_grids_and_rejects_unsupported_options(spark):
    for regressor in map(standard_regressor, ["rf", "hgb"]):
        assert pooled_trees.can_fit_jointly(
            spark,
            regressor.estimator,
            list(map(regressor.params, regressor.candidates)),
        )
    for estimator in (
        DecisionTreeRegressor(),
        RandomForestRegressor(),
        pooled.random_forest().setSubsamplingRate(0.5),
        pooled.random_forest().setMaxDepth(20),
        GBTRegressor(lossType="absolute"),
        GBTRegressor(weightCol="weight"),
        GBTRegressor(maxIter=0),
        GBTRegressor(stepSize=0.0),
    ):
        assert not pooled_trees.can_fit_jointly(spark, estimator, [{}])
