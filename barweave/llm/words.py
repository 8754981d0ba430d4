"""Split batches of texts into words (runs of letters in one script) and compute substring hashes."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from barweave.llm.arrays import flag_run_starts, lengths_to_offsets, mix64

# Unicode blocks of common scripts, as inclusive code point ranges.
SCRIPT_RANGES = {
    "latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "tamil": [(0x0B80, 0x0BFF)],
    "thai": [(0x0E00, 0x0E7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "ethiopic": [(0x1200, 0x139F)],
    "kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
SCRIPTS = ("none", "other", *SCRIPT_RANGES)

_NUM_CODE_POINTS = 0x110000
_HASH_BASE = 0x9E3779B97F4A7C15


def build_script_table() -> np.ndarray:
    """Build a lookup table from code point to ``SCRIPTS`` index. Non-letters map to 0."""
    table = np.ones(_NUM_CODE_POINTS, np.uint8)
    for name, ranges in SCRIPT_RANGES.items():
        for first, last in ranges:
            table[first : last + 1] = SCRIPTS.index(name)
    return table * np.strings.isalpha(
        np.arange(_NUM_CODE_POINTS, dtype=np.uint32).view("U1")
    )


class WordBatch:
    """Word spans over a batch of concatenated, lowercased texts.

    Word ``i`` spans ``starts[i]`` to ``ends[i]``. Text ``t`` starts at ``origins[t]`` and contains words
    ``offsets[t]`` to ``offsets[t + 1]``. ``kinds`` holds dictionary-encoded word IDs, and ``examples`` maps each ID
    to one occurrence, so each distinct word only needs to be processed once.
    """

    def __init__(self, texts: Sequence[str], script_table: np.ndarray):
        # The dotted capital I is the only letter that gets longer when lowercased.
        joined = " ".join(["", *texts, ""]).replace("İ", "I").lower()
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        scripts = script_table[code_points]
        run_starts = np.flatnonzero(flag_run_starts(scripts))
        word_runs = np.flatnonzero(scripts[run_starts])
        self.starts = run_starts[word_runs]
        self.ends = run_starts[word_runs + 1]
        self.scripts = scripts[self.starts]
        self.origins = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.offsets = np.searchsorted(self.starts, self.origins)

        self._powers = np.cumprod(
            np.broadcast_to(np.uint64(_HASH_BASE), len(code_points))
        )
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(np.where(scripts, code_points, 1) * self._powers, out=self._sums[1:])
        self.kinds = (
            pa.array(self.hashes(self.starts - 1, self.ends + 1))
            .dictionary_encode()
            .indices.to_numpy()
        )
        self.examples = np.zeros(self.kinds.max(initial=-1) + 1, np.int64)
        self.examples[self.kinds] = np.arange(len(self.kinds))

    @property
    def texts(self) -> np.ndarray:
        """Index of the text containing each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return 64-bit rolling hashes of the given spans, treating all non-letters as the same character."""
        return mix64(
            (self._sums[ends] - self._sums[starts])
            * self._powers[::-1][starts]
            * self._unshift
        )

    @property
    def _unshift(self) -> np.uint64:
        return np.uint64(pow(_HASH_BASE, -len(self._powers), 1 << 64))
