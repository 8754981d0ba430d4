"""A word trie that stores Viterbi forward scores on its nodes, so shared prefixes are segmented only once."""

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from barweave.llm.arrays import flag_run_starts, lengths_to_offsets, expand_counts
from barweave.llm.piece_model import WORD_BOUNDARY_MARKER, PieceModel
from barweave.llm.pretokens import Pretokens, pretokenize, raw_bytes

# The trie is partitioned into branches of roughly this many nodes, and traversal is vectorized across branches.
_NODES_PER_BRANCH = 64
_MIN_BRANCHES = 4

_PAIR_CACHE_SIZE = 1_000_003


class Segmenter:
    """Per-task model wrapper that pretokenizes texts and validates pairs of adjacent pieces."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.processor = SentencePieceProcessor(model_proto=model.file)
        self._verdicts = np.full(_PAIR_CACHE_SIZE, -1)

    def words(self, texts: Sequence[str]) -> Pretokens:
        """Normalize and split texts at boundaries no piece spans: before word markers, digits and most punctuation."""
        normalized = pa.array(
            [
                self.processor.normalize(text).replace(WORD_BOUNDARY_MARKER, " ")
                for text in texts
            ],
            pa.string(),
        )
        return pretokenize(
            normalized,
            lambda data: self.model.may_cut[
                data[:-1].astype(np.uint16) << 8 | data[1:]
            ],
        )

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE-encoding each pair's characters reproduces the pair. Always true without merge rules.

        A segmentation matches the BPE output if and only if this holds for every pair of adjacent pieces.
        """
        model = self.model
        if model.merges is None:
            return np.ones(len(left), bool)
        pair_keys = left * len(model.lengths) + right
        entries = self._verdicts[pair_keys % _PAIR_CACHE_SIZE]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            pieces = np.column_stack([left[misses], right[misses]]).ravel()
            piece_idx, char_idx = expand_counts(model.lengths[pieces])
            characters = model.spellings[
                model.spelling_starts[pieces][piece_idx] + char_idx
            ]
            merged, starts = model.merges.apply(
                characters, lengths_to_offsets(model.lengths[pieces])[::2]
            )
            entries[misses] = pair_keys[misses] << 1 | (np.diff(starts) == 2) & (
                merged[starts[:-1]] == left[misses]
            )
            self._verdicts[pair_keys[misses] % _PAIR_CACHE_SIZE] = entries[misses]
        return entries & 1 == 1


def build_segmenters(model: PieceModel, with_unigram: bool) -> list[Segmenter]:
    """Build the model's segmenter and, optionally, a unigram segmenter that uses only its piece scores."""
    return [
        Segmenter(model),
        *([Segmenter(model.as_unigram())] if with_unigram else []),
    ]


class WordTrie:
    """A trie of sorted, distinct words, with nodes numbered depth-first from the root (node 0).

    For each node, ``forward`` is the score of the best segmentation of its prefix, ``piece`` is that segmentation's
    last piece, ``before`` is the backpointer to the node where that piece starts, and ``tokens`` is the token count.
    ``character`` is the prefix's last code point, and ``terminals`` maps each word to its terminal node.
    Ties are broken in favor of the longer last piece.
    """

    def __init__(self, words: pa.Array, segmenter: Segmenter):
        self._segmenter = segmenter
        order = pc.sort_indices(words).to_numpy()
        words = words.take(order)
        code_points = np.frombuffer(
            raw_bytes(words)[0].tobytes().decode().encode("utf-32-le"), np.int32
        )
        lengths = pc.utf8_length(words).to_numpy()
        suffix_lengths = lengths - _common_prefix_lengths(code_points, lengths)
        is_branch_start = flag_run_starts(
            lengths_to_offsets(suffix_lengths)[:-1] // _NODES_PER_BRANCH
        )
        suffix_lengths[is_branch_start] = lengths[is_branch_start]

        (word_idx, suffix_pos), node_offsets = (
            expand_counts(suffix_lengths),
            lengths_to_offsets(suffix_lengths) + 1,
        )
        depth = (lengths - suffix_lengths)[word_idx] + suffix_pos + 1
        last_char_idx = lengths_to_offsets(lengths)[word_idx] + depth - 1
        self.terminals = np.empty(len(words), np.int64)
        self.terminals[order] = node_offsets[1:] - 1
        self.character = np.append(0, code_points[last_char_idx])
        self.forward = np.zeros(node_offsets[-1])
        self.before, self.tokens = np.zeros((2, node_offsets[-1]), np.int32)
        # Until a node is visited, its piece is the longest one that could end there.
        self.piece = np.append(
            segmenter.model.unknown_id,
            segmenter.model.longest_pieces(code_points, last_char_idx, depth),
        )

        # Each branch keeps a stack of the nodes on its current path, with the root at the bottom.
        branch_idx = np.cumsum(is_branch_start) - 1
        branch_starts = node_offsets[:-1][is_branch_start]
        self._stacks = np.zeros(node_offsets[-1] + len(branch_starts), np.int32)
        self._slot = np.append(
            0, (branch_starts[branch_idx] + branch_idx)[word_idx] + depth
        )
        self._traverse(branch_starts, np.append(branch_starts, node_offsets[-1])[1:])

    def _traverse(self, nodes: np.ndarray, stops: np.ndarray) -> None:
        while len(nodes) >= _MIN_BRANCHES:
            self._visit(nodes)
            nodes, stops = (values[nodes + 1 < stops] for values in (nodes + 1, stops))
        for start, stop in zip(nodes.tolist(), stops.tolist()):
            self._visit_in_turn(range(start, stop))

    def _visit(self, nodes: np.ndarray) -> None:
        """Run a vectorized Viterbi step on the next node of each branch."""
        model = self._segmenter.model
        longest = self.piece[nodes]
        counts = model.ending_starts[longest + 1] - model.ending_starts[longest]
        (node_idx, candidate_idx), starts = (
            expand_counts(counts),
            lengths_to_offsets(counts)[:-1],
        )
        pieces = model.endings[model.ending_starts[longest][node_idx] + candidate_idx]
        prev_nodes = self._stacks[self._slot[nodes][node_idx] - model.lengths[pieces]]
        allowed = self._segmenter.may_follow(self.piece[prev_nodes], pieces)
        scores = np.where(
            allowed, self.forward[prev_nodes] + model.scores[pieces], -np.inf
        )
        max_indices = np.flatnonzero(
            scores == np.maximum.reduceat(scores, starts)[node_idx]
        )
        best = max_indices[flag_run_starts(node_idx[max_indices])]
        self._settle(nodes, scores[best], pieces[best], prev_nodes[best])

    def _visit_in_turn(self, nodes: range) -> None:
        """Run Viterbi steps sequentially, as a fallback for the remaining nodes of a very long word."""
        model = self._segmenter.model
        may_follow = cache(
            lambda left, right: self._segmenter.may_follow(
                np.array([left]), np.array([right])
            )[0]
        )
        for node in nodes:
            pieces = model.endings[
                model.ending_starts[self.piece[node]] : model.ending_starts[
                    self.piece[node] + 1
                ]
            ]
            prev_nodes = self._stacks[self._slot[node] - model.lengths[pieces]]
            scores = (self.forward[prev_nodes] + model.scores[pieces]).tolist()
            allowed = map(may_follow, self.piece[prev_nodes].tolist(), pieces.tolist())
            best = max(
                (i for i, is_allowed in enumerate(allowed) if is_allowed),
                key=scores.__getitem__,
            )
            self._settle(node, scores[best], pieces[best], prev_nodes[best])

    def _settle(self, nodes, scores, pieces, prev_nodes) -> None:
        """Store each node's best score, last piece, backpointer and token count.

        With byte fallback, an unknown character takes one token per UTF-8 byte. Otherwise, consecutive unknown
        characters share a single token.
        """
        model, token_counts = self._segmenter.model, 1
        if (is_unknown := pieces == model.unknown_id).any():
            utf8_widths = np.searchsorted(
                [0, 0x80, 0x800, 0x10000], self.character[nodes], "right"
            )
            token_counts = np.where(
                is_unknown,
                (
                    utf8_widths
                    if len(model.byte_ids)
                    else self.piece[prev_nodes] != pieces
                ),
                1,
            )
            token_counts = np.maximum(token_counts, prev_nodes == 0)
        self.forward[nodes], self.piece[nodes], self.before[nodes] = (
            scores,
            pieces,
            prev_nodes,
        )
        self.tokens[nodes], self._stacks[self._slot[nodes]] = (
            self.tokens[prev_nodes] + token_counts,
            nodes,
        )


def _common_prefix_lengths(code_points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix of each word and the previous word."""
    starts = lengths_to_offsets(lengths)[:-1]
    prev_lengths = np.append(0, lengths)[:-1]
    mismatches = np.flatnonzero(
        np.append(
            code_points
            != code_points[
                np.arange(len(code_points)) - np.repeat(prev_lengths, lengths)
            ],
            True,
        )
    )
    return np.minimum(
        mismatches[np.searchsorted(mismatches, starts)] - starts,
        np.minimum(lengths, prev_lengths),
    )
