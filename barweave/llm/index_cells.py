"""Task-level operations on a nearest-neighbour index cell: centroid fitting, vector assignment and query routing."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from barweave.llm.arrays import (
    flatten_list_array,
    lengths_to_offsets,
    expand_counts,
    to_list_array,
)
from barweave.llm.centroids import (
    CentroidGraph,
    assign_posting_lists,
    fit_balanced_centroids,
)
from barweave.llm.vectors import to_matrix, normalize_rows

CENTROIDS_SCHEMA = "cell long, longest double, centroids array<array<double>>"

_VECTOR_BATCH_SIZE = 256
_MIN_DISTANCE = 1e-12


def fit_centroids(sample: pa.Table, seed: int) -> pa.Table:
    """Fit up to ``children`` balanced centroids to a sample of a cell and return them as the cell's row."""
    sample = sample.sort_by("draw")
    points = _project_to_sphere(sample["vector"], sample["longest"][0].as_py())
    centroids = fit_balanced_centroids(
        points,
        min(sample["children"][0].as_py(), len(points)),
        np.random.default_rng(seed),
    )
    return sample.select(["cell", "longest"])[:1].append_column(
        "centroids", pa.array([list(centroids)])
    )


def assign_children(
    replicas: int, slack: float, rows: pa.Table, cell: pa.Table
) -> pa.Table:
    """Add a ``homes`` column with each row's nearest child cell, plus replica cells for rows near a boundary."""
    centroids = to_matrix(cell["centroids"][0].values)
    points = _project_to_sphere(rows["vector"], cell["longest"][0].as_py())
    assignments = np.vstack(
        [
            assign_posting_lists(points[batch], centroids, replicas, slack)
            for batch in _batch_slices(len(rows))
        ]
    )
    child_ids = to_list_array(
        assignments[assignments >= 0].astype(np.int32),
        lengths_to_offsets((assignments >= 0).sum(axis=1)),
    )
    return rows.append_column("homes", child_ids)


class NearestChildren(NamedTuple):
    """Each query's nearest child cells in distance order, with their distance ratios and minimum result counts."""

    children: np.ndarray
    ratios: np.ndarray
    owed: np.ndarray
    reference: np.ndarray


class IndexCell:
    """A centroid graph over the non-empty children of a stored cell.

    A probe holds a query's ``vector``, the minimum number of rows required from this cell (``owed``), and its
    ``reference``: the squared distance to the nearest centroid of its first cell, or NaN until that cell is searched.
    """

    def __init__(self, row: pa.Table):
        self._children, self._sizes = (
            column.to_numpy() for column in row["sizes"][0].values.flatten()
        )
        self._graph = CentroidGraph.build(
            to_matrix(row["centroids"][0].values)[self._children]
        )

    def nearby(self, probes: pa.Table, width: int) -> NearestChildren:
        """Search the graph for each probe's ``width`` nearest children."""
        points = np.pad(normalize_rows(to_matrix(probes["vector"])), ((0, 0), (0, 1)))
        batch_results = [
            self._graph.search(points[batch], width)
            for batch in _batch_slices(len(points))
        ]
        indices, distances = map(np.vstack, zip(*batch_results))
        reference = probes["reference"].to_numpy()
        sizes = self._sizes[indices]
        reference = np.where(
            np.isnan(reference), np.maximum(distances[:, 0], _MIN_DISTANCE), reference
        )
        min_results = np.clip(
            probes["owed"].to_numpy()[:, None] - np.cumsum(sizes, axis=1) + sizes,
            0,
            sizes,
        )
        return NearestChildren(
            self._children[indices],
            np.sqrt(distances / reference[:, None]),
            min_results,
            reference,
        )

    def route(self, probes: pa.Table, width: int, max_ratio: float) -> pa.Table:
        """Return a row per ``probe`` index and ``child`` within ``max_ratio`` or needed for the minimum row count."""
        nearest = self.nearby(probes, width)
        probe_idx, rank = np.nonzero((nearest.ratios <= max_ratio) | (nearest.owed > 0))
        columns = (
            probe_idx,
            nearest.children[probe_idx, rank],
            nearest.owed[probe_idx, rank],
            nearest.reference[probe_idx],
        )
        return pa.table(columns, ["probe", "child", "owed", "reference"])

    def ratios_needed(
        self, probes: pa.Table, widths: Sequence[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum ratio to reach a cell in ``homes`` per probe and width, and the reference distances."""
        target_children, counts = flatten_list_array(probes["homes"])
        probe_idx = expand_counts(counts)[0]
        min_ratios = np.full((len(widths), len(probes)), np.inf)
        for i, width in enumerate(widths):
            if not i or widths[i - 1] < len(self._children):
                nearest = self.nearby(probes, width)
            ratios = np.where(
                nearest.children[probe_idx] == target_children[:, None],
                nearest.ratios[probe_idx],
                np.inf,
            )
            np.minimum.at(min_ratios[i], probe_idx, ratios.min(axis=1))
        return min_ratios.T, nearest.reference


def _project_to_sphere(vectors: pa.ChunkedArray, max_norm: float) -> np.ndarray:
    scaled = to_matrix(vectors) / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )


def _batch_slices(count: int) -> list[slice]:
    return [
        slice(start, start + _VECTOR_BATCH_SIZE)
        for start in range(0, count, _VECTOR_BATCH_SIZE)
    ]
