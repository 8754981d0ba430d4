"""Language identification for monolingual and mixed-language texts.

A word's script determines its candidate languages, and its character n-grams give it a score for each candidate.
Viterbi decoding then labels the words, applying a penalty for every language switch.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barweave.llm.arrays import (
    flag_run_starts,
    lengths_to_offsets,
    chunk_ranges_by_size,
    expand_counts,
    to_list_array,
)
from barweave.llm.frames import (
    map_rows,
    named,
    broadcast_model,
    slice_batches,
    materialize,
    text_of,
)
from barweave.llm.words import SCRIPTS, WordBatch, build_script_table

UNDETERMINED_LANGUAGE = "und"
NGRAM_LENGTHS = (2, 3, 4)

_NGRAM_BUCKETS = 1 << 18
_NUM_FEATURES = _NGRAM_BUCKETS + len(SCRIPTS)

# Partition each language's features into this many stripes to keep parallelism high even with few languages.
_NUM_STRIPES = 256

# Probability mass that each language reserves for unseen n-grams.
_SMOOTHING = 0.01

# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_FRACTION = 0.01
_EXCLUDED_LOG_PROB = -1e4

_CHARACTER_BATCH_SIZE = 1 << 20
_SCORE_BATCH_SIZE = 32 << 20
_LANGUAGES_PER_TASK = 32


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of hashed n-grams, and a mask of the scripts each language uses."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    scripts: np.ndarray

    def word_scores(self, words: WordBatch) -> np.ndarray:
        """Return the log-likelihood of each word (columns) per language (rows), relative to its best language."""
        ngrams, counts = _hash_ngrams(words)
        offsets = lengths_to_offsets(counts)[:-1]
        scores = np.zeros((len(self.languages), len(counts)), np.float32)
        for row, log_probs in zip(scores, self.log_probabilities):
            row[:] = np.add.reduceat(log_probs[ngrams].mean(axis=0), offsets)
        is_candidate = self.scripts[:, words.scripts[words.examples]]
        scores[~is_candidate & is_candidate.any(axis=0)] = -np.inf
        return np.maximum(scores - scores.max(axis=0), _EXCLUDED_LOG_PROB).take(
            words.kinds, axis=1
        )


def fit_language_model(
    documents: DataFrame,
    max_languages: int = 256,
    language_column: str = "lang",
    text_column: str = "text",
) -> LanguageModel:
    """Fit a model from the n-gram and script counts of documents with a language label and at least one letter.

    Counts are pre-aggregated before the shuffle, so a dominant language does not become a hot key. The model has a
    fixed size per language, and exceeding ``max_languages`` raises an error. Duplicate rows are all counted.
    """
    labelled_df = documents.select(
        text_of(text_column), named(language_column).cast("string").alias("language")
    ).dropna()
    counts_df = labelled_df.mapInArrow(
        _count_ngrams, "language string, feature long, count long"
    )
    counts_df = materialize(
        counts_df.groupBy("language", "feature").agg(F.sum("count").alias("count"))
    )
    languages = sorted(
        row.language
        for row in counts_df.select("language").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"{language_column} holds more than {max_languages} languages")

    stripes = counts_df.withColumn("stripe", col("feature") % _NUM_STRIPES).groupBy(
        "language", "stripe"
    )
    packed = stripes.applyInArrow(
        _pack_stripe, "language string, stripe long, counts binary"
    ).toArrow()
    feature_counts = np.zeros((len(languages), _NUM_FEATURES), np.float32)
    for language, stripe, row in zip(
        packed["language"].to_pylist(), packed["stripe"].to_pylist(), packed["counts"]
    ):
        feature_counts[languages.index(language), stripe::_NUM_STRIPES] = np.frombuffer(
            row.as_buffer(), np.float32
        )
    ngram_freqs, script_freqs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(feature_counts, [_NGRAM_BUCKETS])
    )
    log_probabilities = np.log(
        (1 - _SMOOTHING) * ngram_freqs + _SMOOTHING / _NGRAM_BUCKETS
    )
    return LanguageModel(
        tuple(languages), log_probabilities, script_freqs >= _MIN_SCRIPT_FRACTION
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 25.0,
    carry: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Return each row's passthrough (``carry``) columns with its ``lang_pred``, ``score`` and language ``spans``.

    Spans are half-open code point ranges aligned to word boundaries. The prediction is the language with the most
    letters, with ties broken alphabetically. Its score is its fraction of the letters multiplied by its probability
    on those letters.

    A text that is null or has no letters is labelled ``und`` with score 0 and no spans, as is every text if the model
    has no languages. Texts are never truncated, and rows are labelled independently, so duplicate rows and null ids
    are preserved. Columns not in ``carry`` are ignored, and outputs replace passthrough columns of the same name.
    Empty input returns no rows.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model)

    def create_kernel():
        script_table = build_script_table()
        return lambda texts: _label_texts(
            texts.to_pylist(), model_broadcast.value, script_table, switch_penalty
        )

    outputs = {
        "lang_pred": "string",
        "score": "double",
        "spans": "array<struct<start: long, end: long, lang: string>>",
    }
    slice_size = _SCORE_BATCH_SIZE // (len(model.languages) + 4)
    return map_rows(
        documents, carry, [text_of(text_column)], outputs, create_kernel, slice_size
    )


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each word's Viterbi label. ``scores`` has one column per word, and ``offsets`` marks text boundaries.

    Decoding is vectorized across texts, one word at a time. A path keeps its language unless switching scores higher.
    """
    lengths = np.diff(offsets)
    by_length = np.argsort(-lengths, kind="stable")
    active_counts = np.searchsorted(
        -lengths[by_length], -np.arange(lengths.max(initial=0))
    )
    step, text_rank = expand_counts(active_counts)
    order = offsets[by_length][text_rank] + step
    step_offsets = lengths_to_offsets(active_counts).tolist()

    forward = scores.take(order, axis=1)
    for prev_offset, offset, stop in zip(
        step_offsets, step_offsets[1:], step_offsets[2:]
    ):
        previous = forward[:, prev_offset : prev_offset + stop - offset]
        forward[:, offset:stop] += np.maximum(
            previous - np.maximum.reduce(previous), -penalty
        )
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    forward = forward.take(inverse_order, axis=1)

    # Backtrack: keep the language until reaching a word where it trails the best score by more than the penalty.
    switch_points = [
        np.append(-1, np.flatnonzero(row))
        for row in forward - forward.max(axis=0) < -penalty
    ]
    labels = np.zeros(len(order), np.int64)
    for offset, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        while stop > offset:
            label = forward[:, stop - 1].argmax()
            start = max(
                switch_points[label][switch_points[label].searchsorted(stop) - 1] + 1,
                offset,
            )
            labels[start:stop], stop = label, start
    return labels


def _label_texts(
    texts: Sequence[str], model: LanguageModel, script_table: np.ndarray, penalty: float
):
    if not model.languages:
        return (
            [UNDETERMINED_LANGUAGE] * len(texts),
            [0.0] * len(texts),
            [[]] * len(texts),
        )
    chunks = []
    for start, stop in chunk_ranges_by_size(
        np.array([len(text) for text in texts]), _CHARACTER_BATCH_SIZE
    ):
        words = WordBatch(texts[start:stop], script_table)
        text_offsets = words.origins[text_idx := words.texts]
        chunks.append(
            (
                model.word_scores(words),
                start + text_idx,
                words.starts - text_offsets,
                words.ends - text_offsets,
            )
        )
    scores, text_idx, starts, ends = map(np.hstack, zip(*chunks))
    labels = viterbi_decode(
        scores, np.searchsorted(text_idx, np.arange(len(texts) + 1)), penalty
    )

    letter_counts = np.bincount(
        text_idx * len(scores) + labels, ends - starts, len(texts) * len(scores)
    ).reshape(len(texts), -1)
    top_language = letter_counts.argmax(axis=1)
    is_top_language = labels == top_language[text_idx]
    log_likelihoods = np.stack(
        [np.bincount(text_idx, row * is_top_language, len(texts)) for row in scores]
    )
    likelihoods = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    probability = likelihoods[top_language, np.arange(len(texts))] / likelihoods.sum(
        axis=0
    )
    letter_fraction = letter_counts.max(axis=1) / np.maximum(
        letter_counts.sum(axis=1), 1
    )

    language_names = pa.array([*model.languages, UNDETERMINED_LANGUAGE])
    is_span_start = flag_run_starts(text_idx, labels)
    fields = [
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
        language_names.take(labels[is_span_start]),
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    predictions = language_names.take(
        np.where(letter_fraction > 0, top_language, len(scores))
    )
    span_offsets = np.searchsorted(text_idx[is_span_start], np.arange(len(texts) + 1))
    return (
        predictions,
        letter_fraction * probability,
        to_list_array(spans, span_offsets),
    )


def _hash_ngrams(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hash buckets and position counts per distinct word. N-grams end at each letter and the word end."""
    starts = words.starts[words.examples]
    counts = words.ends[words.examples] - starts + 1
    word_idx, position = expand_counts(counts)
    stops = starts[word_idx] + position + 1
    hashes = np.stack(
        [
            words.hashes(stops - np.minimum(size, position + 2), stops)
            for size in NGRAM_LENGTHS
        ]
    )
    return hashes.view(np.int64) & (_NGRAM_BUCKETS - 1), counts


def _pack_stripe(counts: pa.Table) -> pa.Table:
    """Pack one stripe of a language's counts into a dense row of about 4 KB. Expects at most one row per feature."""
    row = np.zeros(
        len(range(counts["stripe"][0].as_py(), _NUM_FEATURES, _NUM_STRIPES)), np.float32
    )
    row[counts["feature"].to_numpy() // _NUM_STRIPES] = counts["count"].to_numpy()
    return pa.table(
        {
            "language": counts["language"][:1],
            "stripe": counts["stripe"][:1],
            "counts": [row.tobytes()],
        }
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition's feature counts per language: n-gram buckets first, then word counts per script."""
    script_table, totals = build_script_table(), {}

    def flush() -> Iterator[pa.RecordBatch]:
        while totals:
            language, counts = totals.popitem()
            features = np.flatnonzero(counts)
            columns = (
                pa.repeat(language, len(features)),
                features,
                counts[features].astype(np.int64),
            )
            yield pa.record_batch(list(columns), ["language", "feature", "count"])

    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            for chunk in slice_batches(
                [batch.filter(pc.equal(batch["language"], language))],
                0,
                _CHARACTER_BATCH_SIZE,
            ):
                words = WordBatch(chunk.column(0).to_pylist(), script_table)
                ngrams, counts = _hash_ngrams(words)
                weights = np.tile(
                    np.repeat(np.bincount(words.kinds), counts), len(ngrams)
                )
                script_counts = np.bincount(words.scripts, minlength=len(SCRIPTS))
                feature_counts = np.append(
                    np.bincount(ngrams.ravel(), weights, _NGRAM_BUCKETS), script_counts
                )
                totals[language] = totals.get(language, 0) + feature_counts
            if len(totals) >= _LANGUAGES_PER_TASK:
                yield from flush()
    yield from flush()
