"""Score toxicity as expected severity, using ordinal regression on hashed words, word stems and bigrams.

Spark computes each feature's document frequency in flagged and clean examples and selects the features that are
far more frequent in one class than in the other. The regression is fitted on this small feature set only, and
scoring is a single pass with no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    exp,
    greatest,
    lit,
    log,
    when,
)

from barweave.llm.arrays import flatten_list_array, mix64, to_list_array
from barweave.llm.frames import (
    bounded_sample,
    map_rows,
    named,
    slice_batches,
    unique_column_name,
    materialize,
    text_of,
)
from barweave.llm.ordinal import SparseRows, exceedance, fit_ordinal
from barweave.llm.words import WordBatch, build_script_table

STEM_LENGTHS = (3, 4, 5, 6)

# Nearly all bigrams are rare, so they are hashed into buckets 1 to PAIR_BUCKETS.
PAIR_BUCKETS = 1 << 20

# Likelihood-ratio test critical values, for significance levels of about 1e-3 and 1e-6 respectively.
_SIGNIFICANCE_THRESHOLD = 10.0
_PAIR_SIGNIFICANCE_THRESHOLD = 24.0

# In large samples even common words differ significantly. They add little signal and would bloat the feature matrix.
_MIN_RATIO = 2.0

# Feature values are divided by this power of a text's vocabulary size: a long clean text accumulates chance matches,
# but an abusive passage should still count when it is part of a long text.
_LENGTH_POWER = 0.25
_LENGTH_PRIOR = 10


@dataclass(frozen=True)
class SelectedFeatures:
    """The sorted hashes of the selected features and the signed strength of their association with toxicity."""

    hashes: np.ndarray
    strengths: np.ndarray

    def features(self, words: WordBatch) -> SparseRows:
        """Build a sparse matrix with one row per text and one column per selected feature.

        Term frequencies are log-scaled so that a stem shared by many harmless words cannot inflate the score.
        """
        text_ids, term_ids, term_counts = _count_term_frequencies(words)
        columns = self._columns(_hash_features(words))
        entry_indices, feature_slots = np.nonzero((columns >= 0)[term_ids])
        word_cells = (
            text_ids[entry_indices] << 32
            | columns[term_ids[entry_indices], feature_slots]
        )

        bigram_text_ids, bigram_hashes = _hash_bigrams(words)
        columns = self._columns(bigram_hashes)
        bigram_cells, bigram_counts = np.unique(
            (bigram_text_ids << 32 | columns)[columns >= 0], return_counts=True
        )

        cells, cell_indices = np.unique(
            np.append(word_cells, bigram_cells), return_inverse=True
        )
        frequencies = np.bincount(
            cell_indices, np.sqrt(np.append(term_counts[entry_indices], bigram_counts))
        )
        rows, columns = cells >> 32, cells & 0xFFFFFFFF
        length_norm = (np.bincount(text_ids)[rows] + _LENGTH_PRIOR) ** _LENGTH_POWER
        return SparseRows(
            rows,
            columns,
            (1 + np.log(frequencies)) * self.strengths[columns] / length_norm,
            len(self.hashes),
        )

    def _columns(self, hashes: np.ndarray) -> np.ndarray:
        """Return the column index of each feature hash, or -1 if the feature was not selected."""
        columns = np.searchsorted(self.hashes, hashes)
        return np.where(
            (np.append(self.hashes, 0)[columns] == hashes) & (hashes != 0), columns, -1
        )


@dataclass(frozen=True)
class ToxicityModel:
    """An ordinal regression model with one weight per selected feature, shared across the ordered grade thresholds."""

    markers: SelectedFeatures
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, texts: Sequence[str], script_table: np.ndarray) -> np.ndarray:
        """Return each text's probability of a grade above 0, above 1 and so on."""
        rows, columns, values, _ = self.markers.features(WordBatch(texts, script_table))
        return exceedance(
            np.bincount(rows, values * self.weights[columns], len(texts)),
            self.thresholds,
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    grade_column: str = "toxic",
    split_top_grade: int = 1,
    max_examples: int = 30_000,
    penalty: float = 0.003,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labeled documents, with grades starting at 0 for clean ones.

    Binary labels carry no severity information. For these, ``split_top_grade`` splits the highest grade into that
    many equal-sized grades, by quantiles of each example's summed feature values.

    Labels with a null id or a null or negative grade are ignored, and the highest grade per id is used. Documents
    with the same id are deduplicated to the lexicographically greatest text. Without flagged examples, the model
    classifies everything as clean.
    """
    grades = labels.select(
        named(id_column).alias("id"), named(grade_column).cast("int").alias("grade")
    )
    grades = (
        grades.dropna()
        .where(col("grade") >= 0)
        .groupBy("id")
        .agg(F.max("grade").alias("grade"))
    )
    sampled_grades = broadcast(
        bounded_sample(grades, "id", grades.count(), max_examples)
    )
    texts = documents.select(
        named(id_column).alias("id"), text_of(text_column).alias("text")
    ).join(sampled_grades, "id")
    examples = materialize(
        texts.groupBy("id", "grade").agg(F.max("text").alias("text"))
    )
    selected_features = _select_features(examples)

    def make_featurizer():
        script_table = build_script_table()

        def featurize_batch(texts: pa.Array):
            rows, columns, values, _ = selected_features.features(
                WordBatch(texts.to_pylist(), script_table)
            )
            offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
            return to_list_array(columns, offsets), to_list_array(values, offsets)

        return featurize_batch

    output_schema = {"columns": "array<int>", "values": "array<double>"}
    featurized = (
        map_rows(
            examples, ["id", "grade"], [col("text")], output_schema, make_featurizer
        )
        .toArrow()
        .sort_by("id")
    )
    (columns, counts), (values, _) = flatten_list_array(
        featurized["columns"]
    ), flatten_list_array(featurized["values"])
    features = SparseRows(
        np.repeat(np.arange(len(counts)), counts),
        columns,
        values,
        len(selected_features.hashes),
    )
    grades = _split_top_grade(featurized["grade"].to_numpy(), features, split_top_grade)
    return ToxicityModel(selected_features, *fit_ordinal(features, grades, penalty))


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    carry: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Return each row's ``carry`` columns, expected ``severity``, most likely ``grade``, ``p_toxic`` and ``toxic``.

    A text is toxic if its probability of a grade above 0 exceeds ``threshold``; ties go to the lower grade. Null and
    empty texts score like any text with no selected features, and texts are never truncated. Rows are scored
    independently, so duplicates and null ids are preserved. Other columns are ignored, result columns replace
    ``carry`` columns of the same name, and empty input produces empty output.
    """

    def make_scorer():
        script_table = build_script_table()

        def score_batch(texts: pa.Array):
            exceedance_probs = model.exceedance(texts.to_pylist(), script_table)
            grade = np.diff(exceedance_probs, prepend=1, append=0).argmin(axis=1)
            return (
                exceedance_probs.sum(axis=1),
                grade,
                exceedance_probs[:, 0],
                exceedance_probs[:, 0] > threshold,
            )

        return score_batch

    output_schema = {
        "severity": "double",
        "grade": "int",
        "p_toxic": "double",
        "toxic": "boolean",
    }
    return map_rows(
        documents,
        carry,
        [text_of(text_column)],
        output_schema,
        make_scorer,
        slice_size=1 << 20,
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Drop the documents that :func:`score_toxicity` classifies as toxic, leaving all columns unchanged."""
    temp_columns = [
        unique_column_name(documents, f"column{index}")
        for index in range(len(documents.columns))
    ]
    scored = score_toxicity(
        documents.toDF(*temp_columns),
        model,
        threshold,
        temp_columns,
        temp_columns[documents.columns.index(text_column)],
    )
    return scored.where(~col("toxic")).select(*temp_columns).toDF(*documents.columns)


def _select_features(examples: DataFrame) -> SelectedFeatures:
    is_flagged = col("grade") > 0
    num_flagged, num_clean = examples.agg(
        count_if(is_flagged), count_if(~is_flagged)
    ).first()
    if not (num_flagged and num_clean):
        return SelectedFeatures(np.empty(0, np.int64), np.empty(0))
    counts = examples.select("text", is_flagged).mapInArrow(
        _count_features, "hash long, flagged long, clean long"
    )
    counts = counts.groupBy("hash").agg(
        F.sum("flagged").alias("flagged"), F.sum("clean").alias("clean")
    )

    def log_likelihood(doc_freq: Column, total: int) -> Column:
        return sum(
            count * log(greatest(count, lit(1)) / total)
            for count in (doc_freq, total - doc_freq)
        )

    flagged_freq = col("flagged")
    clean_freq = col("clean")
    log_likelihood_ratio = (
        log_likelihood(flagged_freq, num_flagged)
        + log_likelihood(clean_freq, num_clean)
        - log_likelihood(flagged_freq + clean_freq, num_flagged + num_clean)
    )
    log_freq_ratio = log(
        (flagged_freq + 0.5) / num_flagged / ((clean_freq + 0.5) / num_clean)
    )
    critical_value = when(
        col("hash").between(1, PAIR_BUCKETS), _PAIR_SIGNIFICANCE_THRESHOLD
    ).otherwise(_SIGNIFICANCE_THRESHOLD)
    feature_stats = counts.select(
        "hash",
        (2 * log_likelihood_ratio - critical_value).alias("excess"),
        log_freq_ratio.alias("odds"),
    )
    selected = feature_stats.where(
        (col("excess") > 0) & (exp(F.abs("odds")) >= _MIN_RATIO)
    )
    hashes, excess, log_freq_ratio = (
        column.to_numpy() for column in selected.toArrow().sort_by("hash").columns
    )
    strengths = log_freq_ratio * np.sqrt(excess)
    return SelectedFeatures(hashes, strengths / np.abs(strengths).max(initial=0))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each feature's document frequency in flagged and clean examples, per batch slice."""
    script_table = build_script_table()
    for batch in slice_batches(batches, 0, 1 << 20):
        words = WordBatch(batch.column(0).to_pylist(), script_table)
        text_ids, term_ids, _ = _count_term_frequencies(words)
        word_hashes, (bigram_text_ids, bigram_hashes) = _hash_features(
            words
        ), _hash_bigrams(words)
        hashes, hash_indices = np.unique(
            np.append(word_hashes, bigram_hashes), return_inverse=True
        )
        word_cells = (
            text_ids[:, None] << 32
            | hash_indices[: word_hashes.size].reshape(word_hashes.shape)[term_ids]
        )
        cells, _ = np.unique(
            np.append(
                word_cells, bigram_text_ids << 32 | hash_indices[word_hashes.size :]
            ),
            return_counts=True,
        )
        feature_ids, is_flagged = (
            cells & 0xFFFFFFFF,
            batch.column(1).to_numpy(zero_copy_only=False)[cells >> 32],
        )
        flagged_freq, clean_freq = (
            np.bincount(feature_ids[mask], minlength=len(hashes))
            for mask in (is_flagged, ~is_flagged)
        )
        yield pa.record_batch(
            {"hash": hashes, "flagged": flagged_freq, "clean": clean_freq}
        ).filter(hashes != 0)


def _hash_features(words: WordBatch) -> np.ndarray:
    """Hash each distinct word and its stems, using 0 for stems longer than the word."""
    starts = words.starts[words.examples]
    ends = words.ends[words.examples]
    stem_ends = [starts + length for length in STEM_LENGTHS]
    stem_hashes = [
        words.hashes(starts - 1, np.minimum(stem_end, ends)) * (stem_end <= ends)
        for stem_end in stem_ends
    ]
    return np.stack([words.hashes(starts - 1, ends + 1), *stem_hashes], axis=1).view(
        np.int64
    )


def _hash_bigrams(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each bigram. Bigrams do not cross text boundaries."""
    word_hashes = words.hashes(
        words.starts[words.examples] - 1, words.ends[words.examples] + 1
    )
    bigram_hashes = (
        mix64(word_hashes)[words.kinds[:-1]] + word_hashes[words.kinds[1:]]
    ) % PAIR_BUCKETS + 1
    text_ids = words.texts
    is_same_text = text_ids[:-1] == text_ids[1:]
    return text_ids[1:][is_same_text], bigram_hashes[is_same_text].view(np.int64)


def _count_term_frequencies(
    words: WordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, term id and count of each distinct (text, term) pair."""
    pairs, counts = np.unique(words.texts << 32 | words.kinds, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _split_top_grade(
    grades: np.ndarray, features: SparseRows, num_bins: int
) -> np.ndarray:
    is_top_grade = (grades == grades.max(initial=0)) & (grades > 0)
    if not is_top_grade.any():
        return grades
    feature_sums = np.bincount(features.rows, features.values, len(grades))
    return grades + is_top_grade * np.searchsorted(
        np.quantile(feature_sums[is_top_grade], np.arange(1, num_bins) / num_bins),
        feature_sums,
    )
