"""Pre-tokenization: split texts at boundaries no token can cross, so each distinct pre-token is tokenized once."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Token ids are packed as little-endian 32-bit integers.
ID_TYPE = np.dtype("<i4")

_PRETOKEN_CACHE_SIZE = 500_000


class Pretokens(NamedTuple):
    """Dictionary-encoded pre-tokens: the distinct values, the index of each occurrence, and per-text offsets."""

    distinct: pa.Array
    sequence: np.ndarray
    offsets: np.ndarray


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name))


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its value offsets, including the end offset."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pretokenize(
    texts: pa.Array, can_split: Callable[[np.ndarray], np.ndarray]
) -> Pretokens:
    """Split texts into pre-tokens. ``can_split`` maps the concatenated bytes to one flag per adjacent byte pair."""
    data, text_offsets = raw_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = can_split(data)
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    encoded = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    ).dictionary_encode()
    return Pretokens(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(offsets, text_offsets),
    )


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of ``ids`` delimited by ``offsets`` into one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets * ID_TYPE.itemsize),
        pa.py_buffer(ids.astype(ID_TYPE)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class PretokenCache:
    """Applies ``compute`` once per distinct pre-token and stores the results in a bounded cache."""

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        kind: pa.DataType = pa.large_binary(),
    ):
        self._compute = compute
        self._known = pa.array([], pa.large_string())
        self._results = pa.array([], kind)

    def results(self, pretokens: Pretokens) -> pa.Array:
        """Return the result for each pre-token occurrence, computing any cache misses."""
        indices = np.array(pc.index_in(pretokens.distinct, self._known).fill_null(-1))
        misses = pretokens.distinct.filter(indices < 0)
        indices[indices < 0] = len(self._known) + np.arange(len(misses))
        results = (
            pa.concat_arrays([self._results, self._compute(misses)])
            if len(misses)
            else self._results
        )
        # Frequent pre-tokens tend to appear early, so keep the oldest entries when the cache is full.
        self._known = pa.concat_arrays([self._known, misses])[:_PRETOKEN_CACHE_SIZE]
        self._results = results[:_PRETOKEN_CACHE_SIZE]
        return results.take(indices).take(pretokens.sequence)

    def ids(self, pretokens: Pretokens) -> tuple[np.ndarray, np.ndarray]:
        """Unpack results that hold packed ids into a flat id array and per-text offsets, including the end offset."""
        data, byte_offsets = raw_bytes(self.results(pretokens))
        return data.view(ID_TYPE), byte_offsets[pretokens.offsets] // ID_TYPE.itemsize
