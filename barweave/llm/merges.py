"""Vectorized byte-pair encoding (BPE) merges over batches of short words."""

from collections.abc import Sequence

import numpy as np
import pandas as pd

_NO_MERGE_RANK = 1 << 30


class MergeTable:
    """BPE merge rules of the form (left id, right id, merged id, rank). Lower ranks merge first."""

    def __init__(self, rules: Sequence[tuple[int, int, int, int]]):
        left, right, self._merged, ranks = np.array(rules, np.int64).reshape(-1, 4).T
        self._pairs = pd.Index(left << 32 | right)
        self._ranks = np.append(ranks, _NO_MERGE_RANK) << 32

    def apply(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the resulting token ids and word offsets.

        Words must be non-empty. Each iteration applies the lowest-ranked merge in every word.
        """
        ids, is_word_end = ids.astype(np.int64), np.zeros(len(ids), bool)
        is_word_end[offsets[1:] - 1] = True
        result = ids.copy()
        keep_mask = np.ones(len(ids), bool)
        original_indices = np.arange(len(ids))

        def lookup_rules(positions: np.ndarray) -> np.ndarray:
            return np.where(
                is_word_end[positions],
                -1,
                self._pairs.get_indexer(
                    ids[positions] << 32 | ids.take(positions + 1, mode="wrap")
                ),
            )

        rules = lookup_rules(original_indices)
        lengths = np.diff(offsets)
        while len(ids):
            best_merges = np.minimum.reduceat(
                self._ranks[rules] | np.arange(len(ids)), np.cumsum(lengths) - lengths
            )
            has_merge = best_merges >> 32 < _NO_MERGE_RANK
            positions = best_merges[has_merge] & 0xFFFFFFFF
            result[original_indices[positions]] = ids[positions] = self._merged[
                rules[positions]
            ]
            keep_mask[original_indices[positions + 1]], is_word_end[positions] = (
                False,
                is_word_end[positions + 1],
            )

            is_active = np.repeat(has_merge, lengths)
            is_merged = np.zeros(len(ids), bool)
            is_active[positions + 1], is_merged[positions] = False, True
            active = np.flatnonzero(is_active)
            lengths = lengths[has_merge] - 1
            ids, rules, is_word_end, original_indices = (
                ids[active],
                rules[active],
                is_word_end[active],
                original_indices[active],
            )
            positions = np.flatnonzero(is_merged[active])
            rules[positions], rules[positions - 1] = lookup_rules(
                positions
            ), lookup_rules(positions - 1)
        return result[keep_mask], np.append(0, np.cumsum(keep_mask))[offsets]
