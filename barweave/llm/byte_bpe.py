"""Encode text with a ``tokenizers`` definition, caching token ids per distinct word when the tokenizer allows it."""

import json
import os
import string
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from barweave.llm.arrays import lengths_to_offsets
from barweave.llm.merges import MergeTable
from barweave.llm.pretokens import (
    ID_TYPE,
    PretokenCache,
    pretokenize,
    pack_ids,
    raw_bytes,
)

# Short Latin or Cyrillic words, which the byte-level regex never splits.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]{1,20}$"

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = {0xC2, 0xE1, 0xE2, 0xE3}

_VISIBLE = 1
_WHITE = 2
_BREAK = 4
_LETTER = 8
_PUNCTUATION = 16

_TEXT_BATCH_SIZE = 2_000


class TextEncoder:
    """Produces the same ids as running the tokenizer on full texts. Special tokens are encoded as plain text."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = None
        config = json.loads(tokenizer_json)
        if _is_plain_byte_level(config):
            self._memo = PretokenCache(self._packed)
            self._classes = _build_byte_class_table()
            vocabulary = config["model"]["vocab"]
            merges = config["model"]["merges"]
            pairs = (
                merge.split(" ") if isinstance(merge, str) else merge
                for merge in merges
            )
            rules = [
                (vocabulary[a], vocabulary[b], vocabulary[a + b], rank)
                for rank, (a, b) in enumerate(pairs)
            ]
            self._merges = MergeTable(rules)
            self._byte_ids = np.array(
                [vocabulary[char] for char in _bytes_to_unicode()]
            )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's start offset, followed by the final end offset."""
        if self._memo is None:
            return self._encode(texts)
        return self._memo.ids(
            pretokenize(texts, partial(self._may_cut, text_starts=raw_bytes(texts)[1]))
        )

    def _may_cut(self, data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Flag the byte boundaries where splitting does not change byte-level pre-tokenization.

        A split is safe before the last whitespace character preceding a visible character, after that whitespace
        unless it is a space, and between a letter and punctuation.
        """
        classes = np.append(self._classes[data], np.uint8(0))
        left = classes[:-2]
        right = classes[1:-1]
        lookahead = classes[2:]
        is_word_prefix = (right & _WHITE > 0) & (lookahead & _VISIBLE > 0)
        # Trailing whitespace in a text is never a word prefix, regardless of how the next text starts.
        is_word_prefix[text_starts[text_starts >= 2] - 2] = False
        is_line_start = (left & _BREAK > 0) & (right & _VISIBLE > 0)
        return (
            is_word_prefix
            | is_line_start
            | (left & _LETTER > 0) & (right & _PUNCTUATION > 0)
        )

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        batches = (
            texts[start : start + _TEXT_BATCH_SIZE].to_pylist()
            for start in range(0, len(texts), _TEXT_BATCH_SIZE)
        )
        ids = [
            encoding.ids
            for batch in batches
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
            list(map(len, ids))
        )

    def _packed(self, words: pa.Array) -> pa.Array:
        """Encode plain words with vectorized BPE merges to avoid per-call overhead; use the tokenizer for the rest."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        data, offsets = raw_bytes(words.filter(is_plain))
        encoded_groups = self._encode(words.filter(~is_plain)), self._merges.apply(
            self._byte_ids[data], offsets
        )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain) + (~is_plain).sum(), np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([pack_ids(*group) for group in encoded_groups]).take(
            indices
        )


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer only applies byte-level regex splitting and BPE merges."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_settings = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, options),
    ]
    return (
        (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
            model.get("type"),
        )
        == ("ByteLevel", True, "BPE")
        and not any(unsupported_settings)
        and all(token["special"] for token in config["added_tokens"])
        and all(char in model["vocab"] for char in _bytes_to_unicode())
    )


def _bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: visible bytes to themselves, the rest to code points from U+0100 up."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(0x100 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


def _build_byte_class_table() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[
        sorted({*range(0x21, 0x7F), *range(0xC2, 0xF5)} - _UNICODE_SPACE_LEAD_BYTES)
    ] = _VISIBLE
    for characters, flag in (
        (string.whitespace, _WHITE),
        (string.whitespace.replace(" ", ""), _BREAK),
        (string.ascii_letters, _LETTER),
        (string.punctuation, _PUNCTUATION),
    ):
        table[list(characters.encode())] |= flag
    return table
