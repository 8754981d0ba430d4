"""Support for custom regressors in walk-forward training."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np

from barweave.models.search import Hyperparams


@dataclass(frozen=True)
class CustomRegressor:
    """A learner that wraps any estimator with ``fit(inputs, labels)`` and ``predict(inputs)``.

    ``build`` is called with one parameter combination from ``grid`` as keyword arguments, or with ``defaults``
    if the grid is empty or the search fails. A scikit-learn class can be passed directly.
    """

    name: str
    build: Callable[..., object]
    grid: Mapping[str, Sequence] = field(default_factory=dict)
    defaults: Hyperparams = field(default_factory=dict)
    is_costly: bool = True

    def forecast(
        self,
        inputs: np.ndarray,
        labels: np.ndarray,
        test_inputs: np.ndarray,
        candidates: Sequence[Hyperparams],
    ) -> np.ndarray:
        """Fit a new estimator per window and candidate. Return predictions indexed by (window, candidate, test row)."""
        predictions = np.empty((len(inputs), len(candidates), test_inputs.shape[1]))
        for window_idx, candidate_idx in np.ndindex(*predictions.shape[:2]):
            estimator = self.build(**candidates[candidate_idx])
            estimator.fit(inputs[window_idx].copy(), labels[window_idx].copy())
            predictions[window_idx, candidate_idx] = estimator.predict(
                test_inputs[window_idx].copy()
            )
        return predictions


class SimilarDays:
    """Example k-nearest neighbors regressor that averages the labels of the closest days by standardized features."""

    def __init__(self, days: int = 25) -> None:
        self.days = days

    def fit(self, inputs: np.ndarray, labels: np.ndarray) -> None:
        """Scale and store the training data. Requires at least ``days`` rows."""
        if len(inputs) < self.days:
            raise ValueError(f"Cannot average {self.days} of {len(inputs)} days")
        self.scale = np.where(np.ptp(inputs, axis=0) > 0, inputs.std(axis=0), 1.0)
        self.known, self.labels = inputs / self.scale, labels

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return the mean label of each row's nearest neighbors."""
        distance = (
            np.square(self.known).sum(axis=1) - 2 * (inputs / self.scale) @ self.known.T
        )
        return self.labels[
            np.argpartition(distance, self.days - 1, axis=1)[:, : self.days]
        ].mean(axis=1)
