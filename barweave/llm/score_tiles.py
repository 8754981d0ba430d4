"""Exact integer scoring of items against documents by tiled dense matrix multiplication, with top-k selection."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from barweave.llm.arrays import lengths_to_offsets, expand_counts

# A double represents every integer below this exactly, so sums of products that stay below it are exact in any order.
MAX_EXACT_INTEGER = 1 << 53


class Postings(NamedTuple):
    """A sparse matrix in coordinate format with one column per term, sorted by term."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, terms: np.ndarray, values: np.ndarray) -> "Postings":
        """Build postings from unsorted entries."""
        order = np.argsort(terms)
        return cls(rows[order], terms[order], values[order])

    def tile(self, height: int, vocabulary: np.ndarray) -> np.ndarray:
        """Return a dense matrix containing only the columns for the terms in ``vocabulary``."""
        starts = np.searchsorted(self.terms, vocabulary)
        columns, offsets = expand_counts(
            np.searchsorted(self.terms, vocabulary, "right") - starts
        )
        indices = starts[columns] + offsets
        tile = np.zeros((len(vocabulary), height))
        tile[columns, self.rows[indices]] = self.values[indices]
        return tile.T


@dataclass(frozen=True)
class ItemTile:
    """A batch of items starting at index ``first``, with terms split into vocabularies small enough to sum exactly."""

    first: int
    count: int
    weights: Postings
    vocabularies: list[np.ndarray]

    def scores(self, impacts: Postings, n_documents: int) -> np.ndarray:
        """Score each item-document pair as the sum of weight times impact over the item's terms."""
        total = np.zeros((self.count, n_documents), np.int64)
        for vocabulary in self.vocabularies:
            partial = (
                self.weights.tile(self.count, vocabulary)
                @ impacts.tile(n_documents, vocabulary).T
            )
            total += partial.astype(np.int64)
        return total


def build_item_tiles(
    term_counts: np.ndarray,
    terms: np.ndarray,
    weights: np.ndarray,
    max_impact: int,
    height: int,
    width: int,
) -> list[ItemTile]:
    """Build item tiles from flattened ``terms`` and ``weights``, with ``term_counts`` entries per item.

    Each vocabulary has at most ``width`` terms, or fewer if needed to keep its sums below ``MAX_EXACT_INTEGER``.
    """
    width = min(
        width,
        (MAX_EXACT_INTEGER - 1) // max(int(weights.max(initial=0)) * max_impact, 1),
    )
    if width < 1:
        raise OverflowError(
            "A single product of a weight and an impact is too large for a double"
        )
    offsets = lengths_to_offsets(term_counts)
    tiles = []
    for first in range(0, len(term_counts), height):
        counts = term_counts[first : first + height]
        entries = slice(offsets[first], offsets[first + len(counts)])
        vocabulary = np.unique(terms[entries][weights[entries] > 0])
        chunks = [
            vocabulary[start : start + width]
            for start in range(0, len(vocabulary), width)
        ]
        tiles.append(
            ItemTile(
                first,
                len(counts),
                Postings.of(expand_counts(counts)[0], terms[entries], weights[entries]),
                chunks,
            )
        )
    return tiles


class TopKDocuments:
    """Tracks the top ``k`` documents per item, by descending score and then ascending id. A score of 0 is not a hit."""

    def __init__(self, items: int, k: int):
        self.scores, self.ids = np.zeros((2, items, k), np.int64)

    def offer(self, start: int, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Update the top k with a tile of scores for ``doc_ids`` and the items starting at index ``start``.

        A document tied with an item's k-th result displaces it if its id is smaller, so the result does not
        depend on how documents are tiled or on the order in which they arrive.
        """
        items = slice(start, start + len(scores))
        kth_scores = self.scores[items, -1:]
        kth_ids = self.ids[items, -1:]
        qualifies = (scores > kth_scores) | (
            (scores == kth_scores) & (kth_scores > 0) & (doc_ids < kth_ids)
        )
        for row in np.flatnonzero(qualifies.any(axis=1)):
            candidate_scores = np.append(
                self.scores[start + row], scores[row, qualifies[row]]
            )
            candidate_ids = np.append(self.ids[start + row], doc_ids[qualifies[row]])
            top_k = np.lexsort((candidate_ids, -candidate_scores))[
                : self.scores.shape[1]
            ]
            self.scores[start + row], self.ids[start + row] = (
                candidate_scores[top_k],
                candidate_ids[top_k],
            )

    def hits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item index, document id and score of each top-k hit."""
        is_hit = self.scores > 0
        return np.nonzero(is_hit)[0], self.ids[is_hit], self.scores[is_hit]
