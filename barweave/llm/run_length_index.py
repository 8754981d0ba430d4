"""A run-length compressed Burrows-Wheeler transform (BWT) index over one shard of passages.

The BWT of repetitive text has few runs of equal bytes. The index stores only a few integers per run, derived from
suffix array samples at the run boundaries, and retains neither the text nor the suffix array (Gagie, Navarro and
Prezza, "Optimal-time text indexing in BWT-runs bounded space", 2018).
"""

from collections.abc import Sequence

import numpy as np

from barweave.llm.arrays import flag_run_starts, lengths_to_offsets


class RunLengthIndex:
    """An index over concatenated passages, each followed by a terminator that never matches.

    Match lengths are exact below ``horizon``; longer matches are reported with a length of at least ``horizon``.
    """

    def __init__(self, passages: Sequence[bytes], horizon: int):
        self.lengths = np.fromiter(map(len, passages), np.int32, len(passages))
        self.terminators = (lengths_to_offsets(self.lengths + 1)[1:] - 1).astype(
            np.int32
        )
        size = int(self.terminators[-1]) + 1
        padded = b"\0".join(passages) + bytes(9)
        symbols = np.frombuffer(padded, np.uint8, size).astype(np.uint16) + 1
        symbols[self.terminators] = 0
        remaining = np.repeat(self.terminators, self.lengths + 1) - np.arange(
            size, dtype=np.int32
        )

        preceding = (_build_suffix_array(symbols, remaining) - 1) % size
        bwt = symbols[preceding]
        self.run_starts = np.flatnonzero(flag_run_starts(bwt)).astype(np.int32)
        run_lengths = np.diff(self.run_starts, append=size)
        first_samples = preceding[self.run_starts]
        last_samples = preceding[self.run_starts + run_lengths - 1]
        # Terminators sort by position, so the last terminator always directly precedes the first non-terminator row.
        last_samples[bwt[self.run_starts] == 0] = size - 1

        # Under LF mapping, a run's rows stay contiguous and follow those of the previous run of the same byte.
        order = np.argsort(bwt[self.run_starts], kind="stable")
        self.next_rows, self.restart_sources = np.empty((2, len(order)), np.int32)
        self.next_rows[order] = lengths_to_offsets(run_lengths[order])[:-1]
        self.restart_sources[order] = last_samples[np.roll(order, 1)]
        self.restart_lengths = _common_prefix_lengths(
            padded, remaining, first_samples, self.restart_sources, horizon
        )

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the source and length of each position's longest match among lexicographically smaller suffixes.

        All passages are traversed through the BWT together, from last byte to first. Within a run, a match extends
        by one byte; at the start of a run, it restarts from the sample at the end of the previous run.
        """
        sources, lengths = np.zeros((2, self.terminators[-1] + 1), np.int32)
        row = np.argsort(-self.lengths).astype(np.int32)
        active_counts = np.searchsorted(
            -self.lengths[row], -np.arange(self.lengths.max())
        )
        position = self.terminators[row]
        source = self.terminators[row - 1]
        length = np.zeros_like(row)
        for count in active_counts:
            run = np.searchsorted(self.run_starts, row[:count], "right") - 1
            run_offset = row[:count] - self.run_starts[run]
            row = self.next_rows[run] + run_offset
            position = position[:count] - 1
            source = np.where(run_offset, source[:count] - 1, self.restart_sources[run])
            length = np.where(run_offset, length[:count] + 1, self.restart_lengths[run])
            sources[position], lengths[position] = source, length
        return sources, lengths


def find_repeated_spans(
    passages: Sequence[bytes], ids: np.ndarray, min_length: int
) -> list[list[tuple[int, int]]]:
    """Return each passage's byte ranges covered by ``min_length``-byte substrings of a passage with a smaller id."""
    index = RunLengthIndex(passages, min_length)
    sources, lengths = index.matching_statistics()

    # Long matches link all occurrences of a substring into a chain; find each root by pointer jumping.
    roots = np.where(
        lengths >= min_length, sources, np.arange(len(sources), dtype=np.int32)
    )
    active = np.flatnonzero(lengths >= min_length)
    while len(active):
        roots[active] = ancestors = roots[roots[active]]
        active = active[roots[ancestors] != ancestors]
    id_ranks = np.repeat(
        np.unique(ids, return_inverse=True)[1].astype(np.int32), index.lengths + 1
    )
    min_ranks = id_ranks.copy()
    np.minimum.at(min_ranks, roots, id_ranks)

    bounds = np.flatnonzero(
        np.diff(min_ranks[roots] < id_ranks, prepend=False)
    ).reshape(-1, 2)
    passage_indices = np.searchsorted(index.terminators, bounds[:, 0])
    bounds -= (index.terminators - index.lengths)[passage_indices, None]
    spans = [[] for _ in passages]
    for passage_index, (start, stop) in zip(passage_indices.tolist(), bounds.tolist()):
        spans[passage_index].append((start, stop + min_length - 1))
    return spans


def _build_suffix_array(symbols: np.ndarray, remaining: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes. Terminators sort by position."""
    size = len(symbols)
    position_bits = len(symbols).bit_length()
    alphabet = np.cumsum(np.bincount(symbols) > 0) - 1
    symbol_bits = max(int(alphabet[-1]).bit_length(), 1)
    prefix_length = (63 - position_bits) // symbol_bits
    codes = np.pad(alphabet.astype(np.uint16)[symbols], (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= codes[offset : offset + size] * (remaining > offset)

    rows = np.arange(size, dtype=np.int32)
    rank = np.empty_like(rows)
    positions, is_group_start = _sort_by_key(keys, rows, position_bits)
    is_group_start |= remaining[positions] < prefix_length
    while True:
        rank[positions] = group = np.maximum.accumulate(rows * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        if not len(tied):
            break
        rows, positions = rows[tied], positions[tied]
        keys = group[tied].astype(np.int64) << position_bits
        keys |= rank[positions + prefix_length]
        positions, is_group_start = _sort_by_key(keys, positions, position_bits)
        prefix_length *= 2
    suffix_array = np.empty_like(rank)
    suffix_array[rank] = np.arange(size, dtype=np.int32)
    return suffix_array


def _sort_by_key(
    keys: np.ndarray, positions: np.ndarray, position_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions sorted by key and a mask of where the key changes. May overwrite ``keys``."""
    if int(keys.max()).bit_length() + position_bits > 63:
        order = np.argsort(keys, kind="stable")
        return positions[order], flag_run_starts(keys[order])
    keys <<= position_bits
    keys |= positions
    keys.sort()
    positions = keys.astype(np.int32) & ((1 << position_bits) - 1)
    keys >>= position_bits
    return positions, flag_run_starts(keys)


def _common_prefix_lengths(
    padded: bytes,
    remaining: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    horizon: int,
) -> np.ndarray:
    """Return each position pair's common prefix length, capped at ``horizon``. Compares eight bytes at a time."""
    words = np.ndarray(len(remaining), "<u8", padded, strides=1)
    limit = np.minimum(np.minimum(remaining[left], remaining[right]), horizon)
    lengths = np.zeros(len(left), np.int32)
    active = np.flatnonzero(limit)
    for offset in range(0, horizon, 8):
        difference = words[left[active] + offset] ^ words[right[active] + offset]
        lengths[active] += (
            np.bitwise_count(~difference & (difference - np.uint64(1))) // 8
        )
        active = active[(difference == 0) & (limit[active] > offset + 8)]
    return np.minimum(lengths, limit)
