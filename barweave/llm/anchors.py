"""Anchor hashes: position-independent fingerprints for matching identical text spans.

A window's anchor is the minimum hash of its byte n-grams (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). Adjacent windows usually share an anchor, so a text has far fewer anchors than windows.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from barweave.llm.arrays import (
    flag_run_starts,
    lengths_to_offsets,
    mix64,
    expand_counts,
)

# Small enough for the hashes to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 1 << 15

_HASH_MULTIPLIER = 0xD6E8FEB86659FD93


class Stretches(NamedTuple):
    """Spans of windows with the same label, given by text index and window start range ``[first, stop)``."""

    text: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    label: np.ndarray

    def where(self, selector: np.ndarray) -> "Stretches":
        """Select spans by boolean mask or index array."""
        return Stretches(*(column[selector] for column in self))

    def merged(self) -> "Stretches":
        """Merge adjacent spans that have the same text and label."""
        is_start = flag_run_starts(self.text, self.label)
        is_start[1:] |= self.first[1:] != self.stop[:-1]
        return self.where(is_start)._replace(stop=self.stop[np.roll(is_start, -1)])

    def at_most(self, windows: int) -> "Stretches":
        """Split spans into chunks of at most ``windows`` windows."""
        span_indices, chunk_indices = expand_counts(
            -(-(self.stop - self.first) // windows)
        )
        chunks = self.where(span_indices)
        starts = chunks.first + chunk_indices * windows
        return chunks._replace(
            first=starts, stop=np.minimum(starts + windows, chunks.stop)
        )


def compute_anchor_spans(
    texts: Sequence[bytes], window_size: int, anchor_length: int
) -> Stretches:
    """Group the sliding windows of each text into spans labelled with their 64-bit anchor hash."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets([len(text) for text in texts])
    num_windows = max(len(data) - window_size + 1, 0)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[offsets] = is_start[
        np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    ] = True

    labels = [np.empty(0, np.uint64)]
    for batch_start in range(0, num_windows, _WINDOW_BATCH_SIZE):
        batch_stop = min(batch_start + _WINDOW_BATCH_SIZE, num_windows)
        overlap = min(batch_start, 1)
        anchors = _compute_anchors(
            data[batch_start - overlap : batch_stop + window_size - 1],
            window_size,
            anchor_length,
        )
        is_start[batch_start:batch_stop] |= flag_run_starts(anchors)[overlap:]
        labels.append(
            anchors[overlap + np.flatnonzero(is_start[batch_start:batch_stop])]
        )

    starts = np.flatnonzero(is_start[:num_windows])
    stops = np.append(starts, num_windows)[1:]
    text_ids = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    spans = Stretches(
        text_ids,
        starts - offsets[text_ids],
        stops - offsets[text_ids],
        mix64(np.concatenate(labels)),
    )
    return spans.where(starts + window_size <= offsets[text_ids + 1])


def _compute_anchors(
    data: np.ndarray, window_size: int, anchor_length: int
) -> np.ndarray:
    hashes = data.astype(np.uint64)
    for level, step in enumerate(_doubling_steps(anchor_length)):
        shifted = hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, 1 << level, 1 << 64))
        hashes = np.add(shifted, hashes[step:], out=shifted)
    hashes *= np.uint64(_HASH_MULTIPLIER)
    for step in _doubling_steps(window_size - anchor_length + 1):
        hashes = np.minimum(hashes[:-step], hashes[step:])
    return hashes


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts for repeatedly combining an array with itself until each element covers ``width`` inputs."""
    covered = 1
    while covered < width:
        yield min(covered, width - covered)
        covered *= 2
