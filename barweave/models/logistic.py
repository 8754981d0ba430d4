"""Market-wide logistic regression that predicts whether a ticker's price rises.

The model is fitted with Newton's method, one Spark job per iteration. With so few features the exact Hessian is
cheap to compute, and it converges in about five passes over the data, versus over fifty for MLlib's L-BFGS.
"""

from collections.abc import Iterator, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp

from barweave.defaults import BAR_KEY, CAUSAL_FEATURES, TEST_START
from barweave.models.linear import linear_prediction
from barweave.models.moments import Moments, compute_moments, to_matrix
from barweave.models.pooled import (
    POOLED_LINEAR_MODEL,
    build_training_set,
    with_features_and_label,
)
from barweave.operators.joins import with_constants
from barweave.operators.reshape import select_period
from barweave.storage import materialize

_MAX_ITERATIONS = 100

# Newton's method converges quadratically, so the remaining error after a step this small is negligible.
_STEP_TOLERANCE = 1e-5


def predict_up_probabilities(
    features: DataFrame,
    inputs: Sequence[str] = CAUSAL_FEATURES,
    test_start: date = TEST_START,
) -> DataFrame:
    """Predict each test row's ``probability`` of a positive label, or null if the training set lacks either class."""
    train_df = build_training_set(features, inputs, test_start)
    model = fit_logistic(
        materialize(
            train_df.select(
                "features", (col("label") > 0).cast("double").alias("label")
            )
        )
    )
    test_df = with_constants(
        with_features_and_label(select_period(features, test_start), inputs), model
    )
    return test_df.select(
        *BAR_KEY, (1 / (1 + exp(-linear_prediction()))).alias("probability")
    )


def fit_logistic(train_df: DataFrame) -> DataFrame:
    """Fit a linear model of the log-odds of a 0/1 ``label``. Return one row, or no rows if either class is missing.

    Minimizes total log loss on standardized ``features`` plus an L2 penalty of half the sum of squared coefficients.
    """
    moments = compute_moments(train_df)
    if moments is None or moments.mean[-1] in (0, 1):
        return POOLED_LINEAR_MODEL.create(train_df.sparkSession)

    weights = step = np.zeros(len(moments.mean))
    best_loss = np.inf
    for _ in range(_MAX_ITERATIONS):
        loss, gradient, hessian = _objective(train_df, moments, weights + step)
        if loss <= best_loss:
            best_loss = loss
            weights = weights + step
            step = -np.linalg.solve(hessian, gradient)
        else:
            step = step / 2
        if np.abs(step).max() < _STEP_TOLERANCE:
            *coefficients, intercept = weights + step
            return POOLED_LINEAR_MODEL.create(
                train_df.sparkSession, [moments.model(intercept, coefficients)]
            )
    raise ArithmeticError(
        f"The logistic model did not converge in {_MAX_ITERATIONS} passes"
    )


def _objective(
    train_df: DataFrame, moments: Moments, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the regularized loss, gradient and Hessian at ``weights``, whose last element is the intercept."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + len(weights) + len(weights) ** 2)
        for batch in filter(len, batches):
            standardized = (
                to_matrix(batch["features"]) - moments.mean[:-1]
            ) / moments.scale
            inputs = np.column_stack([standardized, np.ones(len(batch))])
            labels = batch["label"].to_numpy()
            logits = inputs @ weights
            probabilities = np.exp(-np.logaddexp(0, -logits))
            loss = (np.logaddexp(0, logits) - labels * logits).sum()
            hessian = (inputs.T * (probabilities * (1 - probabilities))) @ inputs
            sums += np.concatenate(
                [[loss], (probabilities - labels) @ inputs, hessian.ravel()]
            )
        yield pa.record_batch({"place": np.arange(len(sums)), "part": sums})

    totals = (
        train_df.mapInArrow(aggregate_partition, "place long, part double")
        .groupBy("place")
        .sum("part")
        .collect()
    )
    loss, gradient, hessian = np.split(
        [total for _, total in sorted(totals)], [1, 1 + len(weights)]
    )
    penalty_mask = np.append(np.ones(len(weights) - 1), 0.0)
    return (
        loss[0] + penalty_mask @ np.square(weights) / 2,
        gradient + penalty_mask * weights,
        hessian.reshape(len(weights), -1) + np.diag(penalty_mask),
    )
