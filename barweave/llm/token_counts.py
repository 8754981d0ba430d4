"""Count tokens without materializing them, using a pre-token trie whose nodes store forward scores and counts."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from barweave.llm.arrays import lengths_to_offsets
from barweave.llm.frames import map_rows, named, broadcast_model, text_of
from barweave.llm.piece_model import PieceModel
from barweave.llm.pretokens import PretokenCache
from barweave.llm.word_trie import Segmenter, WordTrie, build_segmenters

_COUNT_COLUMNS = {"n_bytes": "long", "n_pretokens": "long", "n_tokens": "long"}


def count_tokens(
    documents: DataFrame,
    model: PieceModel,
    carry: Sequence[str] = ("doc_id",),
    text_column: str = "text",
    with_unigram: bool = False,
) -> DataFrame:
    """Return each row's ``carry`` columns with its ``n_bytes``, ``n_pretokens`` and ``n_tokens``.

    ``with_unigram`` adds ``n_unigram_tokens``, the length of the segmentation with the highest total score. This
    equals ``n_tokens`` for a unigram model, but a BPE model's merges may produce a different segmentation.

    Counts match the model's encoding without BOS or EOS tokens. Null and empty texts have zero counts, and texts
    are never truncated. Rows are counted independently, so duplicates and null ids are preserved. Other columns are
    ignored, result columns replace ``carry`` columns of the same name, and empty input produces empty output.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model)

    def make_counter():
        segmenters = build_segmenters(model_broadcast.value, with_unigram)
        caches = [
            PretokenCache(partial(_count_word_tokens, segmenter), pa.int32())
            for segmenter in segmenters
        ]

        def count_batch(texts: pa.Array):
            words = segmenters[0].words(texts.to_pylist())
            token_counts = [
                np.diff(
                    lengths_to_offsets(cache.results(words).to_numpy())[words.offsets]
                )
                for cache in caches
            ]
            return pc.binary_length(texts), np.diff(words.offsets), *token_counts

        return count_batch

    output_schema = _COUNT_COLUMNS | (
        {"n_unigram_tokens": "long"} if with_unigram else {}
    )
    return map_rows(
        documents,
        carry,
        [text_of(text_column)],
        output_schema,
        make_counter,
        slice_size=4 << 20,
    )


def _count_word_tokens(segmenter: Segmenter, words: pa.Array) -> pa.Array:
    return terminal_counts(WordTrie(words, segmenter))


def terminal_counts(trie: WordTrie) -> pa.Array:
    """Return the token count stored at each word's terminal node."""
    return pa.array(trie.tokens[trie.terminals])


def aggregate_token_counts(
    documents: DataFrame,
    model: PieceModel,
    by: Sequence[str],
    text_column: str = "text",
) -> DataFrame:
    """Return :func:`count_tokens` totals and ``n_documents`` per group, such as a source. Null keys form a group too."""
    sums = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    counts = count_tokens(documents, model, by, text_column)
    return counts.groupBy(*map(named, by)).agg(count("*").alias("n_documents"), *sums)
