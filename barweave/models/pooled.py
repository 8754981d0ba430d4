"""Market-wide models, trained on all tickers at once so that short histories get forecasts too."""

import math
from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, coalesce, col, floor, isnotnull, lit

from barweave.defaults import (
    BAR_KEY,
    CAUSAL_FEATURES,
    FEATURE_COLUMNS,
    LABEL_COLUMN,
    SEED,
    TEST_START,
)
from barweave.functions.numeric import finite
from barweave.models.folds import FoldPlan
from barweave.models.linear import LINEAR_MODEL_COLUMNS, linear_prediction
from barweave.models.moments import (
    Moments,
    merge_moments,
    compute_moments_by_block,
    compute_moments,
)
from barweave.operators.calendar import with_day_index
from barweave.operators.reshape import select_period
from barweave.sources.tables import Table
from barweave.storage import checkpoint

POOLED_LINEAR_MODEL = Table(
    "pooled_linear_model", {"train_rows": "bigint", **LINEAR_MODEL_COLUMNS}
)
_MODEL_BY_FOLD = Table("model_by_fold", {"fold": "int", **POOLED_LINEAR_MODEL.columns})
_LASSO_PATH = Table(
    "lasso_path",
    {
        "penalty": "double",
        "feature": "string",
        "coefficient": "double",
        "objective": "double",
    },
)

# MLlib runs hundreds of short jobs over the training rows, so tasks should be neither tiny nor huge. Task count and
# size both scale with the square root of the row count, from one task of the minimum size up to the maximum size.
_MIN_ROWS_PER_TASK = 2_500
_MAX_ROWS_PER_TASK = 1_000_000

_TREE_BINS = 255

_LASSO_TOLERANCE = 1e-10
_LASSO_MAX_SWEEPS = 100_000


def build_feature_vector(feature_cols: Sequence[str]) -> Column:
    """Assemble the feature columns into an array, replacing null and non-finite values with 0."""
    return array(*[coalesce(finite(name), lit(0.0)) for name in feature_cols])


def with_features_and_label(
    features_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Add a ``features`` array (see :func:`build_feature_vector`) and a ``label`` that is null unless finite."""
    return features_df.withColumns(
        {"features": build_feature_vector(feature_cols), "label": finite(LABEL_COLUMN)}
    )


def build_training_set(
    features_df: DataFrame, feature_cols: Sequence[str], before: date = TEST_START
) -> DataFrame:
    """Return the labelled rows dated before the cutoff, with their feature vectors."""
    return with_features_and_label(
        select_period(features_df, end=before), feature_cols
    ).where(isnotnull("label"))


def fit_ridge_from_moments(moments: Moments, alpha: float) -> dict:
    """Fit a ridge model from precomputed moments and return it in its storage format."""
    gram, xty = moments.standardized()
    coefficients = np.linalg.solve(
        gram + np.eye(len(gram)) * alpha / moments.count, xty
    )
    return moments.model(moments.mean[-1], coefficients)


def fit_ridge(train_df: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Fit a ridge model and return it as one :data:`POOLED_LINEAR_MODEL` row, or no rows if the input is empty."""
    moments = compute_moments(train_df)
    return POOLED_LINEAR_MODEL.create(
        train_df.sparkSession,
        [fit_ridge_from_moments(moments, alpha)] if moments else [],
    )


def forecast_ridge_walk_forward(
    features_df: DataFrame,
    plan: FoldPlan = FoldPlan(),
    alpha: float = 1.0,
    feature_cols: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Forecast with one ridge model per fold, with folds defined on the calendar shared by all tickers.

    Training reads each row once to compute moments per date block, then merges the blocks of each window.
    There is only one model per ``plan.step`` calendar dates, so the models are broadcast.
    """
    indexed_df = with_day_index(
        with_features_and_label(features_df, feature_cols), features_df
    )
    block_days = math.gcd(plan.window, plan.step)
    block_moments = compute_moments_by_block(
        indexed_df.where(isnotnull("label")), floor(col("day_index") / block_days)
    )

    models = []
    for fold in range(max(block_moments, default=-1) * block_days // plan.step + 1):
        start = fold * plan.step // block_days
        window_moments = merge_moments(
            block_moments[block]
            for block in range(start, start + plan.window // block_days)
            if block in block_moments
        )
        if window_moments:
            models.append(
                {"fold": fold, **fit_ridge_from_moments(window_moments, alpha)}
            )

    scoring_df = indexed_df.withColumn(
        "fold", plan.scoring_fold(col("day_index"))
    ).where(isnotnull("fold"))
    return scoring_df.join(
        broadcast(_MODEL_BY_FOLD.create(indexed_df.sparkSession, models)),
        "fold",
        "left",
    ).select(
        *BAR_KEY,
        "fold",
        coalesce("train_rows", lit(0)).alias("train_rows"),
        linear_prediction().alias("prediction"),
    )


def compute_lasso_path(
    features_df: DataFrame,
    penalties: Sequence[float] = (0.01, 0.001, 0.0001),
    feature_cols: Sequence[str] = CAUSAL_FEATURES,
    before: date = TEST_START,
) -> DataFrame:
    """Compute the standardized lasso coefficients at each penalty. Nonzero coefficients mark selected features.

    ``objective`` is half the mean squared error plus the penalty times the L1 norm of the coefficients.
    All penalties are solved from a single pass over the data.
    """
    moments = compute_moments(build_training_set(features_df, feature_cols, before))
    path = []
    for penalty in penalties if moments else ():
        gram, xty = moments.standardized()
        weights = _coordinate_descent(gram, xty, penalty)
        mse = (
            moments.scatter[-1, -1] / moments.count
            - 2 * weights @ xty
            + weights @ gram @ weights
        )
        objective = mse / 2 + penalty * np.abs(weights).sum()
        path += [
            {
                "penalty": penalty,
                "feature": name,
                "coefficient": weight,
                "objective": objective,
            }
            for name, weight in zip(feature_cols, weights)
        ]
    return _LASSO_PATH.create(features_df.sparkSession, path)


def _coordinate_descent(
    gram: np.ndarray, xty: np.ndarray, penalty: float
) -> np.ndarray:
    weights = np.zeros(len(xty))
    for _ in range(_LASSO_MAX_SWEEPS):
        prev_weights = weights.copy()
        for j in np.flatnonzero(np.diag(gram)):
            rho = xty[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = (rho - min(max(rho, -penalty), penalty)) / gram[j, j]
        if np.abs(weights - prev_weights).max() <= _LASSO_TOLERANCE * max(
            1.0, np.abs(weights).max()
        ):
            return weights
    raise RuntimeError(
        f"The lasso did not converge at penalty {penalty} in {_LASSO_MAX_SWEEPS} sweeps"
    )


def random_forest() -> Estimator:
    """Return the default market-wide random forest estimator."""
    return RandomForestRegressor(
        numTrees=50,
        maxDepth=5,
        minInstancesPerNode=20,
        featureSubsetStrategy="all",
        maxBins=_TREE_BINS,
        seed=SEED,
    )


def boosted_trees() -> Estimator:
    """Return the default market-wide gradient-boosted trees estimator."""
    return GBTRegressor(
        maxIter=100,
        maxDepth=3,
        stepSize=0.1,
        minInstancesPerNode=20,
        maxBins=_TREE_BINS,
        seed=SEED,
    )


def prepare_for_mllib(train_df: DataFrame, row_count: int) -> DataFrame:
    """Convert features to vectors and partition and sort deterministically, so seeded sampling repeats on any cluster.

    The result is checkpointed because MLlib would otherwise ship its full lineage with every job.
    """
    num_partitions = math.ceil(
        max(math.sqrt(row_count / _MIN_ROWS_PER_TASK), row_count / _MAX_ROWS_PER_TASK)
    )
    partitioned_df = train_df.repartition(
        num_partitions, *BAR_KEY
    ).sortWithinPartitions(*BAR_KEY)
    return checkpoint(
        partitioned_df.select(
            array_to_vector(col("features")).alias("features"), "label", "date"
        )
    )


def fit_estimator(train_df: DataFrame, estimator: Estimator) -> Model | None:
    """Fit any MLlib regressor on a training set. Return ``None`` if the set is empty."""
    row_count = train_df.count()
    return estimator.fit(prepare_for_mllib(train_df, row_count)) if row_count else None


def _predict(
    model: Model, features_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    vectors_df = with_features_and_label(features_df, feature_cols).select(
        *BAR_KEY, array_to_vector(col("features")).alias("features")
    )
    return model.transform(vectors_df)


def forecast(
    model: Model | None,
    features_df: DataFrame,
    feature_cols: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Score every row with a fitted MLlib regressor. ``prediction`` is null if ``model`` is ``None``."""
    if model is None:
        return features_df.select(
            *BAR_KEY, lit(None).cast("double").alias("prediction")
        )
    return _predict(model, features_df, feature_cols).select(*BAR_KEY, "prediction")
