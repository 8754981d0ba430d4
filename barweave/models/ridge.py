"""Ridge regression per ticker and fold, with tuning reports.

Means and cross-products are sufficient statistics for a ridge model. A ticker's windows and validation splits all
consist of the same few row blocks, so the statistics are computed once per block and then merged.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    mode,
    size,
    sort_array,
    struct,
    when,
)

from barweave.defaults import BAR_KEY, FEATURE_COLUMNS
from barweave.functions.numeric import finite, null_to_false
from barweave.models.folds import FOLD_KEY, FoldPlan, design_matrix
from barweave.models.linear import linear_prediction
from barweave.models.search import (
    TUNED,
    FoldSelections,
    History,
    SearchResult,
    Hyperparams,
    select_and_refit,
    nullify_invalid_models,
)
from barweave.models.walk_forward import WalkForward, to_list_array

_DOUBLE_ARRAY_TYPE = pa.list_(pa.float64())
_LINEAR_MODEL = {
    "center": _DOUBLE_ARRAY_TYPE,
    "scale": _DOUBLE_ARRAY_TYPE,
    "intercept": pa.float64(),
    "coefficients": _DOUBLE_ARRAY_TYPE,
}
_MODEL_COLUMNS = {
    "status": pa.string(),
    "alpha": pa.float64(),
    "cv_mse": _DOUBLE_ARRAY_TYPE,
    **_LINEAR_MODEL,
}


class _Solution(NamedTuple):
    """Scaling parameters and intercept per window, with coefficients per window and penalty."""

    center: np.ndarray
    scale: np.ndarray
    intercept: np.ndarray
    coefficients: np.ndarray

    def forecast(self, test_inputs: np.ndarray) -> np.ndarray:
        standardized = (test_inputs - self.center[:, None]) / self.scale[:, None]
        return self.coefficients @ standardized.mT + self.intercept[:, None, None]

    def models(self) -> list[dict[str, object]]:
        return [
            dict(zip(self._fields, values))
            for values in zip(*self[:-1], self.coefficients[:, 0])
        ]


class _Sums(NamedTuple):
    """Means and scatter matrices of equal-length row blocks, with the label as the last column."""

    rows: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, blocks: np.ndarray) -> "_Sums":
        """Compute per-block statistics, shifting by each block's first row so that constant columns get exact means."""
        mean = blocks[:, 0] + (blocks - blocks[:, :1]).mean(axis=1)
        deviations = blocks - mean[:, None]
        return cls(blocks.shape[1], mean, deviations.mT @ deviations)

    def spanning(self, starts: np.ndarray, num_rows: int) -> "_Sums":
        """Merge block statistics over ``num_rows`` rows from each start. Both must align with block boundaries."""
        block_indices = starts[:, None] // self.rows + np.arange(num_rows // self.rows)
        between_blocks = _Sums.of(self.mean[block_indices])
        return _Sums(
            num_rows,
            between_blocks.mean,
            self.scatter[block_indices].sum(axis=1)
            + self.rows * between_blocks.scatter,
        )

    def solve(self, candidates: Sequence[Hyperparams]) -> _Solution:
        """Solve the normal equations for each window and candidate penalty."""
        alphas = np.array([hyperparams["alpha"] for hyperparams in candidates])
        scatter = self.scatter[:, :-1, :-1]
        scale = np.sqrt(np.diagonal(scatter, axis1=1, axis2=2) / self.rows)
        scale[scale == 0] = 1.0
        gram = scatter / (scale[:, :, None] * scale[:, None, :])
        xty = self.scatter[:, :-1, -1:] / scale[..., None]
        regularized_gram = gram[:, None] + alphas[:, None, None] * np.eye(
            scale.shape[1]
        )
        coefficients = np.linalg.solve(regularized_gram, xty[:, None])[..., 0]
        return _Solution(self.mean[:, :-1], scale, self.mean[:, -1], coefficients)


@dataclass(frozen=True)
class Ridge:
    """Minimizes the sum of squared errors plus ``alpha`` times the sum of squared coefficients.

    Each fit standardizes the features by their mean and population standard deviation (1 for constant
    features). The intercept is not penalized. If ``alphas`` is empty, ``default_alpha`` is used.
    """

    alphas: Sequence[float] = (0.01, 0.1, 1.0, 10.0, 100.0)
    default_alpha: float = 1.0
    name: str = "ridge"
    is_costly = False
    model_type = pa.struct(_LINEAR_MODEL)
    prediction = staticmethod(linear_prediction)

    @property
    def grid(self) -> Mapping[str, Sequence]:
        """The grid of penalties to search."""
        return {"alpha": self.alphas}

    @property
    def defaults(self) -> Hyperparams:
        """The fallback penalty."""
        return {"alpha": self.default_alpha}

    def forecast(
        self,
        inputs: np.ndarray,
        labels: np.ndarray,
        test_inputs: np.ndarray,
        candidates: Sequence[Hyperparams],
    ) -> np.ndarray:
        """Return predictions with axes (window, candidate, test row). All penalties share one pass over the data."""
        return (
            _Sums.of(np.dstack([inputs, labels]))
            .solve(candidates)
            .forecast(test_inputs)
        )

    def fit(
        self, inputs: np.ndarray, labels: np.ndarray, hyperparams: Hyperparams
    ) -> list[dict[str, object]]:
        """Fit one linear model per window."""
        return _Sums.of(np.dstack([inputs, labels])).solve([hyperparams]).models()

    def tune(self, history: History, plan: FoldPlan) -> FoldSelections:
        """Tune and refit a linear model for each of a ticker's folds, using per-block statistics."""
        block_size = math.gcd(plan.window, plan.step, *plan.training_sizes)
        train_data = history.table[: history.starts.max(initial=0) + plan.window]
        block_stats = _Sums.of(train_data.reshape(-1, block_size, train_data.shape[1]))
        invalid_cumsum = np.append(0, np.cumsum(~np.isfinite(train_data).all(axis=1)))

        def validate(
            candidates: Sequence[Hyperparams], folds: np.ndarray
        ) -> np.ndarray:
            errors = []
            for train_size in plan.training_sizes:
                validation_data = history.rows(train_size, plan.validation_rows)[folds]
                predictions = (
                    block_stats.spanning(history.starts[folds], train_size)
                    .solve(candidates)
                    .forecast(validation_data[..., :-1])
                )
                errors.append(
                    np.square(predictions - validation_data[:, None, :, -1]).mean(
                        axis=2
                    )
                )
            return np.mean(errors, axis=0)

        def refit(hyperparams: Hyperparams, folds: np.ndarray) -> list[Mapping | None]:
            return nullify_invalid_models(
                block_stats.spanning(history.starts[folds], plan.window)
                .solve([hyperparams])
                .models()
            )

        return select_and_refit(
            self,
            invalid_cumsum[history.starts]
            == invalid_cumsum[history.starts + plan.window],
            validate,
            refit,
        )

    def search_history(self, history: History, plan: FoldPlan) -> SearchResult:
        """Tune each fold and forecast its test rows with the selected model."""
        selections = self.tune(history, plan)
        test_inputs = history.rows(plan.first_scored, plan.step)[..., :-1]
        forecasts = [
            model
            and (rows - model["center"]) / model["scale"] @ model["coefficients"]
            + model["intercept"]
            for model, rows in zip(selections.outcomes, test_inputs)
        ]
        return SearchResult.of(selections, forecasts, test_inputs)


def ridge_models(
    walk_forward: WalkForward, ridge: Ridge = Ridge(), folds: DataFrame | None = None
) -> DataFrame:
    """Fit a ridge model for every fold, or only for the given ``folds``.

    Each row has ``score_start``, ``status``, the selected ``alpha``, every candidate's ``cv_mse`` and the
    columns of a stored linear model, which are null if the fold failed.
    """
    return walk_forward.map_histories(
        partial(_fit_model_columns, ridge, walk_forward.plan), _MODEL_COLUMNS, folds
    ).drop("dates")


def _fit_model_columns(
    ridge: Ridge, plan: FoldPlan, history: History
) -> list[pa.Array]:
    selections = ridge.tune(history, plan)
    alphas = pa.array(
        [hyperparams and hyperparams["alpha"] for hyperparams in selections.settings],
        pa.float64(),
    )
    models = pa.array(selections.outcomes, ridge.model_type)
    return [
        pa.array(selections.status, pa.string()),
        alphas,
        to_list_array(selections.errors),
        *models.flatten(),
    ]


def score_with_models(walk_forward: WalkForward, models_df: DataFrame) -> DataFrame:
    """Score every row with its fold's stored model, without retraining. Rows with no model get nulls."""
    design_df = design_matrix(
        walk_forward.features, walk_forward.inputs, walk_forward.label
    )
    scoring_df = design_df.withColumn(
        "fold", walk_forward.plan.scoring_fold(col("row_index"))
    )
    prediction = finite(linear_prediction())
    return scoring_df.join(models_df, list(FOLD_KEY), "left").select(
        *BAR_KEY, "fold", "alpha", prediction.alias("prediction")
    )


def build_coefficient_table(
    models_df: DataFrame, feature_cols: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Return the standardized coefficients, one row per fitted model and ``term``, including the intercept."""
    terms = lit([*feature_cols, "intercept"]).alias("term")
    values = array_append("coefficients", col("intercept")).alias("coefficient")
    return models_df.where(isnotnull("alpha")).select(
        *FOLD_KEY, inline(arrays_zip(terms, values))
    )


def get_grid_scores(models_df: DataFrame, ridge: Ridge = Ridge()) -> DataFrame:
    """Return one row per fold and candidate penalty, with its validation error and a ``chosen`` flag."""
    scores = inline(arrays_zip(lit(list(ridge.alphas)).alias("alpha"), "cv_mse"))
    candidates_df = models_df.select(
        *FOLD_KEY, when(col("status") == TUNED, col("alpha")).alias("winner"), scores
    )
    return candidates_df.withColumn(
        "chosen", null_to_false(col("alpha") == col("winner"))
    ).drop("winner")


def summarize_tuning_history(models_df: DataFrame) -> DataFrame:
    """Summarize each ticker's selected penalties in fold order, how often they changed, and how many folds failed."""
    fold_alphas = collect_list(when(isnotnull("alpha"), struct("fold", "alpha")))
    summary_df = models_df.groupBy("ticker").agg(
        count("*").cast("int").alias("folds"),
        count("alpha").cast("int").alias("tuned"),
        count_if(isnull("alpha")).cast("int").alias("failed"),
        sort_array(fold_alphas)["alpha"].alias("alphas"),
        mode("alpha", deterministic=True).alias("usual_alpha"),
    )
    change_count = size(
        F.filter("alphas", lambda alpha, i: alpha != get("alphas", i - 1))
    )
    return summary_df.select(
        "ticker",
        "folds",
        "tuned",
        "failed",
        "alphas",
        change_count.alias("changes"),
        "usual_alpha",
    )
