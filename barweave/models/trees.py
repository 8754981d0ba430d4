"""Random forests and gradient-boosted trees for small walk-forward training windows.

MLlib runs several Spark jobs per tree, which suits one large model (see :mod:`barweave.models.pooled`)
but not millions of models of a few hundred rows each. Here Spark distributes the folds, and each task
fits a few dozen at once. Where supported, :mod:`barweave.models.compiled` runs the same search faster.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np

from barweave.defaults import SEED
from barweave.models.search import Hyperparams
from barweave.models.stored_trees import (
    TREE_MODEL,
    serialize_nodes,
    concat_trees,
    tree_prediction,
)
from barweave.models.tree_growth import Samples, Trees

# Target number of training rows per batch of trees, sized to fit in the CPU cache.
_ROWS_PER_BATCH = 6_000


def _group_candidates_by_param(
    candidates: Sequence[Hyperparams], name: str
) -> Iterator[tuple[int, dict[int, Hyperparams]]]:
    """Yield each value of a hyperparameter with its matching candidates, keyed by candidate index."""
    for value in dict.fromkeys(params[name] for params in candidates):
        yield value, {
            index: params
            for index, params in enumerate(candidates)
            if params[name] == value
        }


def _split_tree_batches(n_trees: int, n_rows: int) -> list[np.ndarray]:
    return np.array_split(
        np.arange(n_trees), min(n_trees * n_rows // _ROWS_PER_BATCH + 1, n_trees)
    )


@dataclass(frozen=True)
class RandomForest:
    """Random forest regressor using squared error, bootstrap sampling and exact split search over all features.

    A smaller forest is a prefix of a larger one and a shallower tree is a truncation of a deeper one, so
    one forest per ``min_leaf`` value covers the whole grid.
    """

    grid: Mapping[str, Sequence] = field(
        default_factory=lambda: {
            "trees": (50, 100),
            "max_depth": (3, 5, 7),
            "min_leaf": (10, 20),
        }
    )
    defaults: Hyperparams = field(
        default_factory=lambda: {"trees": 100, "max_depth": 30, "min_leaf": 1}
    )
    seed: int = SEED
    name: str = "rf"
    is_costly = True
    model_type = TREE_MODEL
    prediction = staticmethod(tree_prediction)

    def forecast(
        self,
        inputs: np.ndarray,
        labels: np.ndarray,
        test_inputs: np.ndarray,
        candidates: Sequence[Hyperparams],
    ) -> np.ndarray:
        """Return predictions indexed by (window, candidate, test row), clipped to each window's label range."""
        weights = self.draws(
            inputs.shape[1], max(params["trees"] for params in candidates)
        )
        return np.array(
            [
                _fit_predict_forests(*window, weights, candidates)
                for window in zip(inputs, labels, test_inputs)
            ]
        )

    def fit(
        self, inputs: np.ndarray, labels: np.ndarray, params: Hyperparams
    ) -> list[dict[str, object]]:
        """Fit one forest per window and return each as serialized node arrays."""
        weights = self.draws(inputs.shape[1], params["trees"])
        return [_fit_forest(*window, weights, params) for window in zip(inputs, labels)]

    def draws(self, n_rows: int, n_trees: int) -> np.ndarray:
        """Return the number of times each row appears in each tree's bootstrap sample."""
        return np.random.default_rng(self.seed).multinomial(
            n_rows, np.full(n_rows, 1 / n_rows), n_trees
        )


def _iter_bootstrap_batches(
    inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> Iterator[tuple[Samples, np.ndarray]]:
    """Yield a window's bootstrap samples and mean-centered labels for each batch of trees."""
    order = np.argsort(inputs, axis=0, kind="stable")
    for batch in _split_tree_batches(*weights.shape):
        rows, targets = (
            np.repeat(array[None], len(batch), axis=0)
            for array in (inputs, labels - labels.mean())
        )
        yield Samples(rows, order, weights[batch], midway=True), targets


def _fit_forest(
    inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray, params: Hyperparams
) -> dict[str, object]:
    limits = (params["max_depth"], params["min_leaf"])
    batches = _split_tree_batches(*weights.shape)
    trees, offsets = concat_trees(
        [
            samples.grow(targets, *limits)
            for samples, targets in _iter_bootstrap_batches(inputs, labels, weights)
        ]
    )
    roots = np.concatenate(
        [offset + np.arange(len(batch)) for offset, batch in zip(offsets, batches)]
    )
    metadata = {
        "level": labels.mean(),
        "weight": 1 / len(roots),
        "lowest": labels.min(),
        "highest": labels.max(),
    }
    return metadata | serialize_nodes(trees, roots)


def _fit_predict_forests(
    inputs, labels, test_inputs, weights: np.ndarray, candidates: Sequence[Hyperparams]
) -> np.ndarray:
    predictions = {
        (params["min_leaf"], params["max_depth"]): [] for params in candidates
    }
    for samples, targets in _iter_bootstrap_batches(inputs, labels, weights):
        test_batch = np.repeat(test_inputs[None], len(targets), axis=0)
        for min_leaf, group in _group_candidates_by_param(candidates, "min_leaf"):
            depths = {params["max_depth"] for params in group.values()}
            trees = samples.grow(targets, max(depths), min_leaf)
            for depth in depths:
                predictions[min_leaf, depth].append(trees.predict(test_batch, depth))
    means = [
        np.vstack(predictions[p["min_leaf"], p["max_depth"]])[: p["trees"]].mean(axis=0)
        for p in candidates
    ]
    return np.clip(labels.mean() + np.array(means), labels.min(), labels.max())


@dataclass(frozen=True)
class BoostedTrees:
    """Squared-error gradient boosting on binned features, with best-first tree growth.

    A model with fewer rounds is a prefix of one with more, so each ``max_depth`` value is trained only once.
    """

    grid: Mapping[str, Sequence] = field(
        default_factory=lambda: {"rounds": (100, 200), "max_depth": (3, 5)}
    )
    defaults: Hyperparams = field(
        default_factory=lambda: {"rounds": 100, "max_depth": 30}
    )
    learning_rate: float = 0.1
    min_leaf: int = 20
    max_leaves: int = 31
    max_bins: int = 255
    name: str = "hgb"
    is_costly = True
    model_type = TREE_MODEL
    prediction = staticmethod(tree_prediction)

    def forecast(
        self,
        inputs: np.ndarray,
        labels: np.ndarray,
        test_inputs: np.ndarray,
        candidates: Sequence[Hyperparams],
    ) -> np.ndarray:
        """Return predictions indexed by (window, candidate, test row)."""
        n_train = labels.shape[1]
        predictions = np.empty((len(labels), len(candidates), test_inputs.shape[1]))
        for batch in _split_tree_batches(*labels.shape):
            edges = _compute_bin_edges(inputs[batch], self.max_bins)
            bins = _assign_bins(
                np.concatenate([inputs[batch], test_inputs[batch]], axis=1), edges
            )
            for max_depth, group in _group_candidates_by_param(candidates, "max_depth"):
                n_rounds = max(params["rounds"] for params in group.values())
                for round_number, (_, fitted) in enumerate(
                    self._rounds(bins, labels[batch], max_depth, n_rounds), 1
                ):
                    for index, params in group.items():
                        if params["rounds"] == round_number:
                            predictions[batch, index] = fitted[:, n_train:]
        return predictions

    def fit(
        self, inputs: np.ndarray, labels: np.ndarray, params: Hyperparams
    ) -> list[dict[str, object]]:
        """Fit one model per window and return each as node arrays, using upper bin edges as thresholds."""
        models = []
        limits = (params["max_depth"], params["rounds"])
        for batch in _split_tree_batches(*labels.shape):
            edges = _compute_bin_edges(inputs[batch], self.max_bins)
            rounds = self._rounds(
                _assign_bins(inputs[batch], edges), labels[batch], *limits
            )
            trees, offsets = concat_trees([trees for trees, _ in rounds])
            for window, mean in enumerate(labels[batch].mean(axis=1)):
                unbinned = trees._replace(
                    threshold=edges[window, trees.input, trees.threshold.astype(int)]
                )
                models.append(
                    {"level": mean, "weight": self.learning_rate}
                    | serialize_nodes(unbinned, offsets + window)
                )
        return models

    def may_outgrow(self, n_rows: int, max_depth: int) -> bool:
        """Return whether a tree trained on ``n_rows`` rows can exceed ``max_leaves`` leaves."""
        return min(n_rows // self.min_leaf, 2**max_depth) > self.max_leaves

    def _rounds(
        self, bins: np.ndarray, labels: np.ndarray, max_depth: int, n_rounds: int
    ) -> Iterator[tuple[Trees, np.ndarray]]:
        """Yield each round's trees (one per window) and cumulative predictions for all rows, training rows first."""
        n_windows, n_train = labels.shape
        samples = Samples(
            bins[:, :n_train],
            np.argsort(bins[:, :n_train], axis=1, kind="stable"),
            None,
            midway=False,
        )
        fitted = labels.mean(axis=1, keepdims=True).repeat(bins.shape[1], axis=1)
        for _ in range(n_rounds):
            trees = samples.grow(labels - fitted[:, :n_train], max_depth, self.min_leaf)
            if self.may_outgrow(n_train, max_depth):
                trees.keep_best_leaves(n_windows, self.max_leaves)
            fitted += self.learning_rate * trees.predict(bins, max_depth)
            yield trees, fitted


def _compute_bin_edges(inputs: np.ndarray, max_bins: int) -> np.ndarray:
    """Return inf-padded edges per window and feature: between distinct values, or at quantiles if too many."""
    n_windows, n_rows, n_features = inputs.shape
    edges = np.full((n_windows, n_features, max_bins), np.inf)
    for window, column in np.ndindex(n_windows, n_features):
        values = np.sort(inputs[window, :, column])
        distinct = np.unique(values)
        ranks = np.arange(1, max_bins) * n_rows // max_bins
        lower, upper = (
            (distinct[:-1], distinct[1:])
            if len(distinct) <= max_bins
            else values[[ranks - 1, ranks]]
        )
        edges[window, column, : len(lower)] = lower / 2 + upper / 2
    return edges


def _assign_bins(inputs: np.ndarray, edges: np.ndarray) -> np.ndarray:
    bins = np.empty(inputs.shape, np.min_scalar_type(edges.shape[2]))
    for window, column in np.ndindex(edges.shape[:2]):
        bins[window, :, column] = np.searchsorted(
            edges[window, column], inputs[window, :, column]
        )
    return bins
