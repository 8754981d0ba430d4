"""Batched, level-wise training of small regression trees using exact split search on presorted features."""

import heapq
from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Node arrays for a batch of trees, roots first. Rows above a node's threshold go to its second child.

    Both children of a leaf point to the leaf itself. ``gain`` is the reduction in squared error from a node's split.
    """

    value: np.ndarray
    gain: np.ndarray
    input: np.ndarray
    threshold: np.ndarray
    children: np.ndarray

    def predict(self, inputs: np.ndarray, max_depth: int) -> np.ndarray:
        """Evaluate each tree on its slice of ``inputs`` (tree, row, feature), stopping at ``max_depth``."""
        tree, row = np.ogrid[: inputs.shape[0], : inputs.shape[1]]
        node = tree
        for _ in range(min(max_depth, len(self.value))):
            node = self.children.take(
                2 * node + (inputs[tree, row, self.input[node]] > self.threshold[node])
            )
        return self.value[node]

    def keep_best_leaves(self, n_trees: int, max_leaves: int) -> None:
        """Prune each tree in place to at most ``max_leaves`` leaves, matching best-first growth."""
        gain = self.gain.tolist()
        children = self.children.tolist()
        keep_split = np.zeros(len(self.gain), bool)
        for root in range(n_trees):
            leaves = [(-gain[root], root)]
            while len(leaves) < max_leaves and leaves[0][0] < 0:
                keep_split[node := heapq.heappop(leaves)[1]] = True
                for child in children[node]:
                    heapq.heappush(leaves, (-gain[child], child))
        self.children[~keep_split] = np.flatnonzero(~keep_split)[:, None]


class Samples:
    """Training data (tree, row, feature) for a batch of trees, presorted by each feature.

    ``weights`` holds each row's bootstrap count. If ``midway`` is set, a threshold is the midpoint of the two values
    it separates; otherwise it is the lower value.
    """

    def __init__(
        self,
        inputs: np.ndarray,
        order: np.ndarray,
        weights: np.ndarray | None,
        midway: bool,
    ) -> None:
        n_trees, n_rows, n_features = inputs.shape
        self.values = inputs.transpose(2, 0, 1).reshape(n_features, -1)
        self.order = (
            (order + n_rows * np.arange(n_trees)[:, None, None])
            .transpose(2, 0, 1)
            .reshape(n_features, -1)
        )
        self.sizes = np.full(n_trees, n_rows)
        self.weights = None
        self.midway = midway
        if weights is not None:
            self.sizes = np.count_nonzero(weights, axis=1)
            self.weights = weights.ravel()
            self.order = _select_by_mask(
                self.order, (self.weights > 0).take(self.order)
            )
        sorted_values = np.take_along_axis(self.values, self.order, axis=1)
        self.tied = np.flatnonzero(
            (sorted_values[:, 1:] == sorted_values[:, :-1]).any(axis=1)
        )

    def grow(self, targets: np.ndarray, max_depth: int, min_leaf: int) -> Trees:
        """Fit one tree per row of ``targets``, with at least ``min_leaf`` distinct samples per leaf."""
        # Quantize targets so that sums are exact and rounding errors cannot leak between trees in a batch.
        scale = np.maximum(
            np.abs(targets).max(axis=1) * (targets.shape[1] / 2**61),
            np.finfo(float).tiny,
        )
        quantized = np.rint(targets / scale[:, None]).astype(np.int64).ravel()
        quantized = quantized if self.weights is None else quantized * self.weights

        order, node_rows, sizes, levels, n_nodes = (
            self.order,
            self.order[0],
            self.sizes,
            [],
            0,
        )
        active = np.ones(len(sizes), bool)
        for depth in range(1, max_depth + 2):
            starts, nodes = np.cumsum(sizes) - sizes, np.arange(
                n_nodes, n_nodes := n_nodes + len(sizes)
            )
            sums = np.add.reduceat(quantized[node_rows], starts)
            weights = (
                sizes
                if self.weights is None
                else np.add.reduceat(self.weights[node_rows], starts)
            )
            levels.append(level := _make_leaves(nodes, sums / weights * scale))
            if not active.any():
                break
            parents = np.flatnonzero(active)
            sizes = sizes[active]
            gains, inputs, cuts = self._best_splits(
                order, quantized, sizes, sums[active], weights[active], min_leaf
            )
            if not (has_split := gains > 0).any():
                break

            node = np.repeat(np.arange(len(sizes)), sizes)
            position = np.arange(order.shape[1])
            rows = order[inputs[node], position]
            child = node + len(sizes) * (position > cuts[node])
            is_child = np.concatenate([has_split, has_split])
            sizes = np.bincount(child, minlength=2 * len(has_split))
            node_rows = rows[np.argsort(child, kind="stable")][
                np.repeat(is_child, sizes)
            ]
            active = is_child & (sizes >= 2 * min_leaf) & (depth < max_depth)

            parents, inputs, cuts = (
                parents[has_split],
                inputs[has_split],
                cuts[has_split],
            )
            level.gain[parents], level.input[parents] = gains[has_split], inputs
            level.threshold[parents] = self._between(
                *(self.values[inputs, order[inputs, cuts + i]] for i in (0, 1))
            )
            level.children[parents] = (
                n_nodes + np.arange(2 * len(parents)).reshape(2, -1).T
            )
            if active.any():
                side = np.zeros(len(quantized), np.int8)
                side[rows] = (active * np.repeat([1, 2], len(has_split)))[child]
                side = side.take(order)
                order = np.hstack(
                    [
                        _select_by_mask(order, side == 1),
                        _select_by_mask(order, side == 2),
                    ]
                )
            sizes = sizes[is_child]
            active = active[is_child]
            scale = np.tile(scale[parents], 2)
        return Trees(*map(np.concatenate, zip(*levels)))

    def _best_splits(
        self, order, targets, sizes, sums, weights, min_leaf
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's best gain, split feature, and the position in ``order`` of the left child's last row.

        If the left child has weight w out of W and a summed deviation d from the node's mean, the squared error
        decreases by ``d * d * W / (w * (W - w))``. This is the hot loop, so the gain is computed in place.
        """
        starts = np.cumsum(sizes) - sizes
        node = np.repeat(np.arange(len(sizes)), sizes)

        def cumsum_by_node(values: np.ndarray, totals: np.ndarray) -> np.ndarray:
            ordered = values.take(order)
            ordered[:, starts[1:]] -= totals[:-1]
            return np.cumsum(ordered, axis=1, out=ordered).astype(float)

        left_count = np.arange(1, len(node) + 1) - starts[node]
        total_weight = weights[node].astype(float)
        masked_weight = total_weight * (
            np.minimum(left_count, sizes[node] - left_count) >= min_leaf
        )
        left_weight = (
            left_count
            if self.weights is None
            else cumsum_by_node(self.weights, weights)
        )
        gain = cumsum_by_node(targets, sums)
        gain -= left_weight * (sums / weights)[node]
        gain *= gain
        gain *= masked_weight / np.maximum(
            left_weight * (total_weight - left_weight), 1
        )
        for feature in self.tied:
            sorted_values = self.values[feature].take(order[feature])
            gain[feature, :-1] *= sorted_values[1:] != sorted_values[:-1]

        gain_by_position = gain.max(axis=0)
        best_gains = np.maximum.reduceat(gain_by_position, starts)
        best_positions = np.flatnonzero(gain_by_position == best_gains[node])
        cuts = best_positions[np.searchsorted(best_positions, starts)]
        return best_gains, gain[:, cuts].argmax(axis=0), cuts

    def _between(self, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        midpoint = lower / 2 + upper / 2
        return np.where(self.midway & (midpoint < upper), midpoint, lower)


def _make_leaves(nodes: np.ndarray, values: np.ndarray) -> Trees:
    gains, thresholds = np.zeros((2, len(nodes)))
    return Trees(
        values, gains, np.zeros_like(nodes), thresholds, np.column_stack([nodes, nodes])
    )


def _select_by_mask(order: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Filter ``order`` by a mask, which must select the same number of entries for every feature."""
    return order.take(np.flatnonzero(mask)).reshape(len(order), -1)
