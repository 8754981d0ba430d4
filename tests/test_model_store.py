"""Test that persisted models reproduce their fit-time predictions and score new dates without refitting."""

from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, transform

from barweave.defaults import BAR_KEY
from barweave.models.folds import CAUSAL_PLAN
from barweave.models.ridge import Ridge
from barweave.models.search import expand_grid
from barweave.models.trees import BoostedTrees, RandomForest
from barweave.queries import training
from barweave.sources.tables import FEATURE_ROWS
from tests import brute_force

STORE_DAY = date(2022, 12, 1)


def to_sorted_pandas(df):
    return df.toPandas().sort_values(list(BAR_KEY), ignore_index=True)


@pytest.mark.parametrize(
    "learner",
    [
        Ridge(),
        RandomForest(),
        BoostedTrees(),
        BoostedTrees(min_leaf=5, max_leaves=6, name="pruned"),
    ],
    ids=lambda learner: learner.name,
)
def test_spark_scoring_of_stored_model_matches_learner_forecasts(spark, learner):
    rng = np.random.default_rng(0)
    rows = np.dstack(
        [rng.normal(size=(2, 440)), rng.integers(0, 4, (2, 440)), np.ones((2, 440))]
    )
    rows[:, -10:, 1] += 0.5
    inputs = rows[:, :400]
    labels = (rows[..., 0] * (rows[..., 1] > 1) + rng.normal(size=(2, 440)))[:, :400]
    labels[1] = 0.25
    candidates = [*expand_grid(learner.grid)[::3], learner.defaults]
    cases = [
        {"model": model, "rows": list(scoring_rows), "expected": forecast}
        for params, forecasts in zip(
            candidates,
            learner.forecast(inputs, labels, rows, candidates).swapaxes(0, 1),
        )
        for model, scoring_rows, forecast in zip(
            learner.fit(inputs, labels, params), rows, forecasts
        )
    ]
    vector_type = pa.list_(pa.float64())
    schema = pa.schema(
        {
            "model": learner.model_type,
            "rows": pa.list_(vector_type),
            "expected": vector_type,
        }
    )
    predictions_col = transform(
        "rows", lambda features: learner.prediction(col("model"), features)
    )
    models_df = spark.createDataFrame(pa.Table.from_pylist(cases, schema))
    for actual, expected in models_df.select(predictions_col, "expected").collect():
        np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-12)


def test_score_new_days_job_scores_sample_tables(spark, sample_data):
    features = brute_force.read_latest_features(sample_data / "sf0.01")
    scores = to_sorted_pandas(
        training.score_new_days_job(spark, str(sample_data / "sf0.01"))
    )
    expected = pd.DataFrame(brute_force.ridge_forecasts(features))
    same_fold = scores["fold"] == expected["fold"]
    np.testing.assert_allclose(
        scores[same_fold]["prediction_ridge"],
        expected[same_fold]["prediction"],
        atol=1e-9,
    )
    assert (
        same_fold.sum() > 3000
        and min(scores[scores["overdue"]]["date"]) >= training.MODEL_CUTOFF_DATE
    )
