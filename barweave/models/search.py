"""Per-fold hyperparameter search, refitting and forecasting within a training task."""

import itertools
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Protocol, runtime_checkable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from barweave.models.folds import FoldPlan

Hyperparams = Mapping[str, object]

TUNED = "tuned"
DEFAULT = "default"
FAILED = "failed"

# The fold samples column that holds search results computed before the samples reach Python.
SEARCHED = "searched"

# Enough folds to amortize NumPy's call overhead, and few enough to fit in the CPU cache.
_FOLDS_PER_BATCH = 48


class Learner(Protocol):
    """A regressor that is fitted on a batch of equal-length windows.

    Attributes:
        name: the name used for its prediction column and fit records.
        grid: the values to try for each hyperparameter.
        defaults: the fallback hyperparameters.
        is_costly: whether fitting a fold takes much longer than shuffling it.
    """

    name: str
    grid: Mapping[str, Sequence]
    defaults: Hyperparams
    is_costly: bool

    def forecast(
        self,
        inputs: np.ndarray,
        labels: np.ndarray,
        test_inputs: np.ndarray,
        candidates: Sequence[Hyperparams],
    ) -> np.ndarray:
        """Fit every candidate on every window and predict that window's test rows.

        ``inputs`` and ``test_inputs`` have axes (window, row, feature) and ``labels`` has (window, row). The
        result has (window, candidate, test row). Windows must be processed independently.
        """


class StorableLearner(Learner, Protocol):
    """A learner whose fitted models can be persisted in a table, as values of its Arrow ``model_type``."""

    model_type: pa.StructType

    def fit(
        self, inputs: np.ndarray, labels: np.ndarray, hyperparams: Hyperparams
    ) -> list[Mapping[str, object]]:
        """Fit one model per window. Its predictions match :meth:`forecast` with the same hyperparameters."""

    def prediction(self, model: Column, features: Column) -> Column:
        """Return a stored model's prediction for an array of finite features, or null if the model is null."""


@runtime_checkable
class HistoryLearner(Learner, Protocol):
    """A learner that reuses computation across a ticker's overlapping windows."""

    def search_history(self, history: "History", plan: FoldPlan) -> "SearchResult":
        """Return the same result as :func:`search` for the history's folds."""


def expand_grid(grid: Mapping[str, Sequence]) -> list[Hyperparams]:
    """Return all hyperparameter combinations in grid order, or an empty list for an empty grid."""
    return (
        [dict(zip(grid, values)) for values in itertools.product(*grid.values())]
        if grid
        else []
    )


@dataclass(frozen=True)
class FoldBatch:
    """A batch of rows from :func:`barweave.models.folds.fold_samples`, unpacked into arrays."""

    keys: pa.RecordBatch
    inputs: np.ndarray
    labels: np.ndarray
    unseen: np.ndarray
    searched: Mapping[str, pa.StructArray] = field(default_factory=dict)

    @classmethod
    def split(
        cls, samples: pa.RecordBatch, plan: FoldPlan, num_features: int
    ) -> Iterator["FoldBatch"]:
        """Unpack the samples into evenly sized batches. An incomplete final fold is padded with NaN."""
        num_rows = plan.first_scored + plan.step
        num_cols = num_features + 1
        for indices in np.array_split(
            np.arange(len(samples)), len(samples) // _FOLDS_PER_BATCH + 1
        ):
            batch = samples.take(indices)
            padded = np.full((len(batch), num_rows, num_cols), np.nan)
            for fold, cells in zip(padded, batch["cells"]):
                fold_rows = cells.values.to_numpy().reshape(-1, num_cols)[:num_rows]
                fold[: len(fold_rows)] = fold_rows
            train_data = padded[:, : plan.window]
            test_data = padded[:, plan.first_scored :]
            keys, precomputed = batch.drop_columns("cells"), {}
            if SEARCHED in keys.column_names:
                precomputed = {
                    entry.name: keys[SEARCHED].field(entry.name)
                    for entry in keys[SEARCHED].type
                }
                keys = keys.drop_columns(SEARCHED)
            yield cls(
                keys,
                train_data[..., :-1],
                train_data[..., -1],
                test_data[..., :-1],
                precomputed,
            )

    @property
    def usable(self) -> np.ndarray:
        """Boolean mask of the folds whose training window contains only finite values."""
        return np.isfinite(self.inputs).all(axis=(1, 2)) & np.isfinite(self.labels).all(
            axis=1
        )


@dataclass(frozen=True)
class History:
    """One ticker's features and label by row, with the window start index of each requested fold.

    An incomplete final fold is padded with NaN.
    """

    table: np.ndarray
    starts: np.ndarray

    def rows(self, offset: int, count: int) -> np.ndarray:
        """Return ``count`` rows per fold, beginning ``offset`` rows after the start of its window."""
        return self.table[self.starts[:, None] + offset + np.arange(count)]


@dataclass(frozen=True)
class FoldSelections:
    """Each fold's status, selected hyperparameters, validation error per candidate and refit result."""

    status: list[str]
    settings: list[Hyperparams | None]
    errors: np.ndarray
    outcomes: list


@dataclass(frozen=True)
class SearchResult(FoldSelections):
    """Model selection results together with each fold's predictions."""

    predictions: np.ndarray

    @classmethod
    def of(
        cls,
        selections: FoldSelections,
        forecasts: Sequence[np.ndarray | None],
        test_inputs: np.ndarray,
    ) -> "SearchResult":
        """Build the result, using NaN for failed folds and for rows with a non-finite feature or prediction."""
        predictions = np.full(test_inputs.shape[:2], np.nan)
        for fold, forecast in enumerate(forecasts):
            predictions[fold] = np.nan if forecast is None else forecast
        predictions[
            ~(np.isfinite(test_inputs).all(axis=2) & np.isfinite(predictions))
        ] = np.nan
        return cls(
            selections.status,
            selections.settings,
            selections.errors,
            selections.outcomes,
            predictions,
        )


def select_and_refit(
    learner: Learner,
    usable_mask: np.ndarray,
    validate: Callable[[Sequence[Hyperparams], np.ndarray], Sequence],
    refit: Callable[[Hyperparams, np.ndarray], Sequence],
) -> FoldSelections:
    """Refit each usable fold with its lowest-validation-error candidate, breaking ties by grid order.

    Given fold indices, ``validate`` returns each fold's errors and ``refit`` returns each fold's result or ``None``.
    A fold falls back to the learner's defaults if the grid is empty or its search or refit fails. If that also
    fails, or the fold is not usable, it is marked as failed.
    """
    candidates = expand_grid(learner.grid)
    pending_mask = usable_mask.copy()
    num_folds = len(usable_mask)
    selections = FoldSelections(
        [FAILED] * num_folds,
        [None] * num_folds,
        np.full((num_folds, len(candidates)), np.nan),
        [None] * num_folds,
    )
    for fold, errors in _run_folds_skipping_failures(
        learner,
        partial(validate, candidates),
        np.flatnonzero(usable_mask & bool(candidates)),
    ):
        selections.errors[fold] = errors
    validated_mask = np.isfinite(selections.errors).all(axis=1)

    def refit_and_record(
        fold_mask: np.ndarray, hyperparams: Hyperparams, status: str
    ) -> None:
        for fold, outcome in _run_folds_skipping_failures(
            learner, partial(refit, hyperparams), np.flatnonzero(fold_mask)
        ):
            (
                selections.status[fold],
                selections.settings[fold],
                selections.outcomes[fold],
            ) = (status, hyperparams, outcome)
            pending_mask[fold] = False

    for i, hyperparams in enumerate(candidates):
        refit_and_record(
            validated_mask & (selections.errors.argmin(axis=1) == i), hyperparams, TUNED
        )
    refit_and_record(pending_mask, learner.defaults, DEFAULT)
    return selections


def search(learner: Learner, batch: FoldBatch, plan: FoldPlan) -> SearchResult:
    """Run :func:`select_and_refit` on every fold with only finite training values, and forecast its test rows."""
    test_inputs = np.where(
        np.isfinite(batch.unseen).all(axis=2, keepdims=True), batch.unseen, 0.0
    )

    def refit(hyperparams: Hyperparams, folds: np.ndarray) -> list[np.ndarray | None]:
        predictions = learner.forecast(
            batch.inputs[folds], batch.labels[folds], test_inputs[folds], [hyperparams]
        )
        return _nullify_invalid_forecasts([forecast for (forecast,) in predictions])

    def extract_forecasts(precomputed: pa.StructArray) -> list[np.ndarray | None]:
        return _nullify_invalid_forecasts(
            [
                forecast.values.to_numpy()
                for forecast in precomputed.field("predictions")
            ]
        )

    selections = _select_and_refit_batch(learner, batch, plan, refit, extract_forecasts)
    return SearchResult.of(selections, selections.outcomes, batch.unseen)


def search_models(
    learner: StorableLearner, batch: FoldBatch, plan: FoldPlan
) -> FoldSelections:
    """Run the same model selection as :func:`search`, returning the fitted models as the outcomes."""

    def refit(hyperparams: Hyperparams, folds: np.ndarray) -> list[Mapping | None]:
        return nullify_invalid_models(
            learner.fit(batch.inputs[folds], batch.labels[folds], hyperparams)
        )

    def extract_models(precomputed: pa.StructArray) -> list[Mapping | None]:
        return nullify_invalid_models(
            [_unpacked(model) for model in precomputed.field("model")]
        )

    return _select_and_refit_batch(learner, batch, plan, refit, extract_models)


def _select_and_refit_batch(
    learner: Learner,
    batch: FoldBatch,
    plan: FoldPlan,
    refit: Callable[[Hyperparams, np.ndarray], Sequence],
    extract_outcomes: Callable[[pa.StructArray], Sequence],
) -> FoldSelections:
    """Run :func:`select_and_refit` on a batch, reusing precomputed search results if it has them.

    In that case ``extract_outcomes`` reads the refit results from them, and only the defaults are fitted here.
    """
    precomputed = batch.searched.get(learner.name)
    if precomputed is None:
        return select_and_refit(
            learner,
            batch.usable,
            partial(_compute_validation_errors, learner, batch, plan),
            refit,
        )

    def get_outcomes(hyperparams: Hyperparams, folds: np.ndarray) -> Sequence:
        return (
            refit(hyperparams, folds)
            if hyperparams is learner.defaults
            else extract_outcomes(precomputed.take(folds))
        )

    return select_and_refit(
        learner,
        batch.usable,
        lambda _, folds: precomputed.field("errors").take(folds).to_pylist(),
        get_outcomes,
    )


def _unpacked(model: pa.StructScalar) -> dict[str, object]:
    fields = ((name, value) for name, value in model.items() if value.is_valid)
    return {
        name: (
            value.values.to_numpy()
            if isinstance(value, pa.ListScalar)
            else value.as_py()
        )
        for name, value in fields
    }


def _nullify_invalid_forecasts(
    forecasts: Sequence[np.ndarray],
) -> list[np.ndarray | None]:
    return [forecast if np.isfinite(forecast).any() else None for forecast in forecasts]


def nullify_invalid_models(models: Sequence[Mapping]) -> list[Mapping | None]:
    """Replace each model that contains a non-finite value with ``None``."""
    return [
        model if all(np.isfinite(value).all() for value in model.values()) else None
        for model in models
    ]


def _compute_validation_errors(
    learner: Learner,
    batch: FoldBatch,
    plan: FoldPlan,
    candidates: Sequence[Hyperparams],
    folds: np.ndarray,
) -> np.ndarray:
    """Compute the mean squared error per fold and candidate, averaged over the time-series splits."""
    inputs = batch.inputs[folds]
    labels = batch.labels[folds]
    errors = []
    for train_size in plan.training_sizes:
        validation_slice = slice(train_size, train_size + plan.validation_rows)
        predictions = learner.forecast(
            inputs[:, :train_size],
            labels[:, :train_size],
            inputs[:, validation_slice],
            candidates,
        )
        errors.append(
            np.square(predictions - labels[:, None, validation_slice]).mean(axis=2)
        )
    return np.mean(errors, axis=0)


def _run_folds_skipping_failures(
    learner: Learner, compute: Callable[[np.ndarray], Sequence], folds: np.ndarray
) -> list[tuple]:
    """Return ``(fold, result)`` pairs, skipping only the folds that raise an exception or return ``None``."""
    try:
        results = compute(folds) if len(folds) else []
    except MemoryError:
        raise
    except Exception:
        if len(folds) > 1:
            return [
                pair
                for single_fold in folds[:, None]
                for pair in _run_folds_skipping_failures(learner, compute, single_fold)
            ]
        logging.getLogger(__name__).warning(
            "Could not fit %s on a window", learner.name, exc_info=True
        )
        return []
    return [
        (fold, result) for fold, result in zip(folds, results) if result is not None
    ]
