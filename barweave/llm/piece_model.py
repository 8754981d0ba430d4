"""SentencePiece vocabulary stored as lookup tables for batched Viterbi segmentation."""

import copy
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
from sentencepiece import SentencePieceProcessor

from barweave.llm.arrays import lengths_to_offsets
from barweave.llm.merges import MergeTable

# The symbol SentencePiece uses to represent a space.
WORD_BOUNDARY_MARKER = "▁"

# SentencePiece unigram models score an unknown character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0

# Field numbers and enum values from the model file's protobuf schema.
_PIECE, _TRAINER_SPEC, _KIND = 1, 2, 3
_UNIGRAM, _BPE = 1, 2
_USER_DEFINED, _UNUSED = 4, 5


class PieceModel:
    """A unigram or BPE model with word boundary markers replaced by spaces. Tables are indexed by token id.

    The unknown id represents any single out-of-vocabulary character. A BPE model allows only the segmentations
    produced by its ``merges``; a unigram model allows any segmentation.
    """

    def __init__(self, model_proto: bytes):
        fields = list(_fields(model_proto))
        model_type = dict(_fields(dict(fields).get(_TRAINER_SPEC, b""))).get(
            _KIND, _UNIGRAM
        )
        piece_types = {
            dict(_fields(value)).get(_KIND)
            for field_number, value in fields
            if field_number == _PIECE
        }
        if model_type not in (_UNIGRAM, _BPE) or piece_types & {_USER_DEFINED, _UNUSED}:
            raise ValueError(
                "The model must be a unigram or BPE one without user-defined or unused pieces"
            )

        processor = SentencePieceProcessor(model_proto=model_proto)
        all_ids = list(range(processor.get_piece_size()))
        self.file = model_proto
        self.unknown_id = processor.unk_id()
        self.byte_ids = np.array(
            sorted(filter(processor.is_byte, all_ids), key=processor.id_to_piece),
            np.int32,
        )
        special_ids = {
            *self.byte_ids.tolist(),
            self.unknown_id,
            *filter(processor.is_control, all_ids),
        }
        pieces = [
            piece.replace(WORD_BOUNDARY_MARKER, " ")
            for piece in processor.id_to_piece(all_ids)
        ]
        pieces = [
            "" if token_id in special_ids else piece
            for token_id, piece in enumerate(pieces)
        ]
        self.ids = {piece: token_id for token_id, piece in enumerate(pieces) if piece}

        self.lengths = np.array([len(piece) or 1 for piece in pieces])
        self.scores = np.array(processor.get_score(all_ids))
        self.scores[self.unknown_id] = (
            self.scores[list(self.ids.values())].min() - _UNKNOWN_PENALTY
        )
        suffixes = [[piece[start:] for start in range(len(piece))] for piece in pieces]
        self.endings, self.ending_starts = self._id_lists(
            [list(filter(self.ids.__contains__, row)) for row in suffixes]
        )
        self.spellings, self.spelling_starts = self._id_lists(pieces)
        self.merges = self._merge_table() if model_type == _BPE else None
        self.may_cut = self._uncrossed_byte_pairs()

        # Trie of reversed pieces: each edge extends a suffix by the preceding character.
        states = {
            suffix: state
            for state, suffix in enumerate(
                sorted({suffix for row in suffixes for suffix in row})
            )
        }
        self._backward_edges = pd.Index(
            [states.get(suffix[1:], -1) << 21 | ord(suffix[0]) for suffix in states]
        )
        self._backward_pieces = np.array(
            [self.ids.get(suffix, -1) for suffix in states]
        )

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a SentencePiece model file."""
        return cls(Path(path).read_bytes())

    def as_unigram(self) -> "PieceModel":
        """Return a copy without merges, so that segmentation maximizes the total piece score."""
        model = copy.copy(self)
        model.merges = None
        return model

    def longest_pieces(
        self, codes: np.ndarray, last_indices: np.ndarray, max_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the id of the longest piece ending at each of ``last_indices``, up to ``max_lengths`` characters."""
        longest_ids = np.full(len(last_indices), self.unknown_id)
        active = np.arange(len(last_indices))
        state = -1
        length = 0
        while len(active):
            state = self._backward_edges.get_indexer(
                state << 21 | codes[last_indices[active] - length].astype(np.int64)
            )
            piece_ids = self._backward_pieces[state]
            length = length + 1
            matched = np.flatnonzero((state >= 0) & (piece_ids >= 0))
            longest_ids[active[matched]] = piece_ids[matched]
            extendable = np.flatnonzero((state >= 0) & (max_lengths[active] > length))
            active = active[extendable]
            state = state[extendable]
        return longest_ids

    def _id_lists(
        self, piece_lists: Sequence[Sequence[str]]
    ) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            [self.ids.get(piece, self.unknown_id) for piece in pieces or [""]]
            for pieces in piece_lists
        ]
        return np.array(
            [token_id for ids in id_lists for token_id in ids]
        ), lengths_to_offsets(list(map(len, id_lists)))

    def _merge_table(self) -> MergeTable:
        if not self.ids.keys() >= set("".join(self.ids)):
            raise ValueError(
                "Every character of a BPE model's pieces must be a piece itself"
            )
        ids = self.ids
        ranks = np.unique(-self.scores, return_inverse=True)[1].tolist()
        splits = [
            (piece[:pos], piece[pos:], ids[piece])
            for piece in ids
            for pos in range(1, len(piece))
        ]
        return MergeTable(
            [
                (ids[a], ids[b], merged, ranks[merged])
                for a, b, merged in splits
                if a in ids and b in ids
            ]
        )

    def _uncrossed_byte_pairs(self) -> np.ndarray:
        """Flag byte pairs that are safe to split: no character, piece or run of unknown characters spans them."""
        is_known = np.array(
            [
                len(self.byte_ids) > 0 or byte < 0x80 and chr(byte) in self.ids
                for byte in range(256)
            ]
        )
        can_split = is_known[:, None] | is_known
        data = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self.ids), np.uint8
        )
        can_split[data[:-1], data[1:]] = can_split[:, 0x80:0xC0] = False
        return can_split.ravel()


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
            if message[pos - 1] < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            pos += size
            yield field_number, message[pos - size : pos]
