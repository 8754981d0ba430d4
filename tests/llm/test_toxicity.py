"""Tests for ordinal regression with known parameters and for the toxicity model on held-out documents."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from barweave.llm.arrays import mix64
from barweave.llm.ordinal import SparseRows, exceedance, fit_ordinal
from barweave.llm.toxicity import (
    PAIR_BUCKETS,
    STEM_LENGTHS,
    SelectedFeatures,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from barweave.llm.words import WordBatch, build_script_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    assert_same_multiset,
)

# Harmless synthetic stems used as placeholders for toxic words of grades 1 to 3.
STEMS = ("grumb", "snarf", "vorgl")
LABEL_SCHEMA = "doc_id long, grade int"


def graded_text(number):
    grade = number % 4
    word_count = random.Random(number).randint(20, 200)
    toxic_words = (
        [STEMS[grade - 1] + suffix for suffix in random_text(-number, 3).split()]
        if grade
        else []
    )
    return " ".join([random_text(number, word_count), *toxic_words])


def text_in_context(number):
    """Generate a text. Every fourth one contains a placeholder toxic phrase; the rest reverse, quote or omit it."""
    return f"{random_text(number, 40)} {('blip blop', 'blop blip', 'quoting blip blop', '')[number % 4]}"


def to_sparse_rows(matrix):
    rows, columns = np.nonzero(matrix)
    return SparseRows(rows, columns, matrix[rows, columns], matrix.shape[1])


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    weights = [2.0, -1.0, 0.0]
    thresholds = [-1.0, 0.5, 3.0]
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=20_000))
    fitted = fit_ordinal(to_sparse_rows(features), grades, 1e-6)
    np.testing.assert_allclose(np.concatenate(fitted), weights + thresholds, atol=0.08)


@pytest.mark.parametrize(
    ("grades", "above"),
    [
        ([], [0]),
        ([0, 0], [0]),
        ([2], [1, 1]),
        ([0, 0, 0, 2], [0.25, 0.25]),
        ([1, 2, 2, 3], [1, 0.75, 0.25]),
    ],
)
def test_fit_without_features_matches_grade_distribution(grades, above):
    _, thresholds = fit_ordinal(
        to_sparse_rows(np.zeros((len(grades), 0))), np.array(grades, int), 1.0
    )
    np.testing.assert_allclose(exceedance(np.zeros(1), thresholds)[0], above, atol=1e-3)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *((doc_id, graded_text(doc_id)) for doc_id in range(900)),
        (0, None),
        (None, "text"),
    ]
    labels = [
        *((doc_id, doc_id % 4) for doc_id in range(900)),
        (None, 1),
        (1, None),
        (1, 0),
        (4, -1),
        (9999, 3),
    ]
    return fit_toxicity(
        make_corpus(spark, rows),
        make_corpus(spark, labels, LABEL_SCHEMA),
        "grade",
        max_examples=600,
    )


def test_predicts_grades_of_held_out_documents(spark, model):
    rows = [(doc_id, graded_text(doc_id)) for doc_id in range(1000, 1200)]
    scores = score_toxicity(make_corpus(spark, rows), model).toPandas()
    true_grades = scores["doc_id"] % 4
    assert scores["toxic"].equals(true_grades > 0)
    assert (scores["grade"] == true_grades).mean() > 0.95 and (
        scores["severity"] - true_grades
    ).abs().mean() < 0.1


@pytest.fixture(scope="module")
def context_model(spark):
    rows = [(doc_id, text_in_context(doc_id)) for doc_id in range(800)]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(800)]
    return fit_toxicity(
        make_corpus(spark, rows), make_corpus(spark, labels, LABEL_SCHEMA), "grade"
    )


def test_word_order_and_mitigating_context_affect_predictions(spark, context_model):
    rows = [(doc_id, text_in_context(doc_id)) for doc_id in range(1000, 1100)]
    split_phrase_rows = [(1, "blip"), (2, "blop")]
    scores = score_toxicity(
        make_corpus(spark, [*split_phrase_rows, *rows]), context_model
    ).toPandas()
    assert scores["toxic"].equals(scores["doc_id"] % 4 == 0)


@pytest.mark.parametrize(
    ("fitted", "text_of"), [("model", graded_text), ("context_model", text_in_context)]
)
def test_scores_match_reference_sum_over_words_stems_and_bigrams(
    spark, request, fitted, text_of
):
    model = request.getfixturevalue(fitted)
    script_table = build_script_table()
    feature_weights = dict(
        zip(model.markers.hashes.tolist(), model.weights * model.markers.strengths)
    )

    def hash_word_features(word):
        lengths = np.array(
            [len(word) + 1, *(length for length in STEM_LENGTHS if length <= len(word))]
        )
        return (
            WordBatch([word], script_table)
            .hashes(0 * lengths, lengths + 1)
            .view(np.int64)
            .tolist()
        )

    def hash_bigram(bigram):
        first, second = np.array(
            [hash_word_features(word)[:1] for word in bigram]
        ).view(np.uint64)
        return (mix64(first) + second).item() % PAIR_BUCKETS + 1

    def compute_severity(text):
        word_counts = Counter(text.split())
        feature_counts = Counter()
        for word, count in word_counts.items():
            feature_counts.update(
                dict.fromkeys(hash_word_features(word), math.sqrt(count))
            )
        for bigram_hash, count in Counter(
            map(hash_bigram, pairwise(text.split()))
        ).items():
            feature_counts[bigram_hash] = math.sqrt(count)
        raw_score = sum(
            feature_weights.get(feature, 0) * (1 + math.log(count))
            for feature, count in feature_counts.items()
        )
        return sum(
            1 / (1 + math.exp(threshold - raw_score / (len(word_counts) + 10) ** 0.25))
            for threshold in model.thresholds
        )

    texts = [f"{text_of(seed)} {'snarfle ' * (seed % 3)}" for seed in range(2000, 2024)]
    actual = (
        score_toxicity(make_corpus(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    np.testing.assert_allclose(
        [row.severity for row in actual], list(map(compute_severity, texts))
    )


def test_text_at_threshold_is_kept_and_assigned_lower_grade(spark):
    neutral_model = ToxicityModel(
        SelectedFeatures(np.empty(0, np.int64), np.empty(0)), np.empty(0), np.zeros(1)
    )
    documents = make_corpus(spark, [(1, "any text")])
    assert tuple(score_toxicity(documents, neutral_model).first()) == (
        1,
        0.5,
        0,
        0.5,
        False,
    )
    assert drop_toxic(documents, neutral_model).count() == 1


def test_keeps_clean_edge_cases_and_detects_toxicity_at_end_of_long_text(spark, model):
    clean_rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(0, 300) * 1000]),
        (None, "a"),
        (4, "a"),
    ]
    documents = make_corpus(
        spark, [*clean_rows, (99, f"{random_text(0, 300) * 1000} {graded_text(3)}")]
    )
    filtered_df = drop_toxic(documents, model)
    assert filtered_df.columns == documents.columns and set(
        filtered_df.first()[2:]
    ) == {"kept"}
    assert_same_multiset(filtered_df.select("doc_id", "text").collect(), clean_rows)


def test_handles_empty_training_set_and_empty_corpus(spark, model):
    empty_model = fit_toxicity(
        make_corpus(spark, []),
        make_corpus(spark, [], LABEL_SCHEMA),
        "grade",
        split_top_grade=3,
    )
    assert tuple(
        score_toxicity(make_corpus(spark, [(1, graded_text(1))]), empty_model).first()
    ) == (1, 0, 0, 0, False)
    assert score_toxicity(make_corpus(spark, []), model).collect() == []
