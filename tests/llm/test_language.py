"""Tests for language identification on synthetic languages, and Viterbi decoding against exhaustive search."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barweave.llm.language import (
    NGRAM_LENGTHS,
    viterbi_decode,
    fit_language_model,
    identify_languages,
)
from barweave.llm.words import WordBatch, build_script_table
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, random_text

ALPHABETS = {"aa": "aeioulmnrst", "bb": "aeioukzwrst", "cyr": "абвгдеклмно"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (random_text(seed, 100, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(30)
    ]
    rows += [(None, "aa"), ("12 34", "digits"), ("zzz", None)]
    return fit_language_model(make_corpus(spark, rows, "text string, lang string"))


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 5), min_size=1, max_size=4),
    st.integers(0, 8),
    st.integers(0, 999),
)
def test_viterbi_finds_an_optimal_path_for_each_text(lengths, penalty, seed):
    offsets = np.cumsum([0, *lengths])
    scores = np.random.default_rng(seed).integers(-9, 0, (3, offsets[-1])).astype(float)
    labels = viterbi_decode(scores, offsets, penalty)

    def score_path(path, start):
        emission_score = sum(
            scores[label, word_index] for word_index, label in enumerate(path, start)
        )
        return emission_score - penalty * sum(
            previous != current for previous, current in pairwise(path)
        )

    for start, stop in pairwise(offsets):
        paths = product(range(3), repeat=stop - start)
        assert score_path(labels[start:stop], start) == max(
            score_path(path, start) for path in paths
        )


def test_words_split_by_script_and_hashes_ignore_case_and_position():
    words = WordBatch(["İab, AB!", "", "9ab日本"], build_script_table())
    assert (words.ends - words.starts).tolist() == [
        3,
        2,
        2,
        2,
    ] and words.texts.tolist() == [0, 0, 2, 2]
    reference = WordBatch(["ab"], build_script_table())
    assert set(words.hashes(words.starts, words.ends)[1:3]) == set(
        reference.hashes(reference.starts, reference.ends)
    )


def test_identifies_language_of_held_out_texts(spark, model):
    rows = [
        (lang, random_text(seed, 15, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for seed in range(100, 140)
    ]
    documents_df = make_corpus(spark, rows, "lang string, text string")
    predictions = identify_languages(
        documents_df, model, carry=["lang", "score"]
    ).collect()
    assert model.languages == tuple(ALPHABETS)
    assert len(predictions) == 120 and all(
        row.lang_pred == row.lang and 0.9 < row.score <= 1 for row in predictions
    )


def test_splits_mixed_text_into_spans_but_ignores_isolated_same_script_word(
    spark, model
):
    first = f"😀 {random_text(50, 40, 'aeilmn')} kaz {random_text(51, 40, 'aeilmn')}"
    second = random_text(52, 30, "aoukzw")
    text = f"{first}. {second} я"
    (row,) = identify_languages(make_corpus(spark, [(1, text)]), model).collect()
    expected_spans = [
        (2, len(first), "aa"),
        (len(first) + 2, len(text) - 2, "bb"),
        (len(text) - 1, len(text), "cyr"),
    ]
    assert (
        list(map(tuple, row.spans)) == expected_spans
        and row.lang_pred == "aa"
        and 0.6 < row.score < 0.8
    )


def test_handles_edge_case_rows(spark, model):
    long_mixed_text = f"{random_text(0, 100, ALPHABETS['aa'])} {random_text(1, 200_000, ALPHABETS['bb'])}"
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "12 + ²", long_mixed_text]),
        (None, "a"),
        (4, "a"),
    ]
    predictions = identify_languages(
        make_corpus(spark, rows), model, carry=["text"]
    ).collect()
    assert len(predictions) == len(rows)
    for text, language, score, spans in predictions:
        if any(map(str.isalpha, text or "")):
            assert (
                language in (["bb"] if text == long_mixed_text else ALPHABETS)
                and 0 < score <= 1
            )
        else:
            assert (language, score, spans) == ("und", 0, [])


def test_handles_empty_training_set_null_text_and_empty_corpus(spark, model):
    empty_model = fit_language_model(make_corpus(spark, [], "text string, lang string"))
    assert (
        identify_languages(make_corpus(spark, [(1, "text")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert (
        identify_languages(make_corpus(spark, [(1, None)]), model).first().lang_pred
        == "und"
    )
    assert identify_languages(make_corpus(spark, []), model).collect() == []


def test_word_scores_match_reference_mean_ngram_log_probabilities(spark):
    def extract_ngrams(word):
        padded = f" {word} "
        return [
            padded[max(stop - size, 0) : stop]
            for stop in range(2, len(padded) + 1)
            for size in NGRAM_LENGTHS
        ]

    train_texts = {"x": "abba ab baa ab", "y": "bab bb abb"}
    test_words = ["abb", "aab", "b"]
    fitted_model = fit_language_model(
        make_corpus(spark, train_texts.items(), "lang string, text string")
    )
    ngram_counts = [
        Counter(ngram for word in text.split() for ngram in extract_ngrams(word))
        for text in train_texts.values()
    ]
    expected = np.array(
        [
            [
                sum(
                    np.log(0.99 * counts[ngram] / counts.total() + 0.01 / 2**18)
                    for ngram in extract_ngrams(word)
                )
                / 3
                for word in test_words
            ]
            for counts in ngram_counts
        ]
    )
    scores = fitted_model.word_scores(
        WordBatch([" ".join(test_words)], build_script_table())
    )
    np.testing.assert_allclose(scores, expected - expected.max(axis=0), atol=1e-4)
    predictions = (
        identify_languages(make_corpus(spark, enumerate(test_words)), fitted_model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [
        "xy"[lang_index] for lang_index in expected.argmax(axis=0)
    ]


def test_letter_count_ties_are_broken_by_language_name(spark, model):
    predictions = identify_languages(
        make_corpus(spark, [(1, "где lmn"), (2, "lmn где")]), model
    ).collect()
    assert [(row.lang_pred, len(row.spans)) for row in predictions] == [("aa", 2)] * 2


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(
            make_corpus(
                spark, [("word", lang) for lang in "abc"], "text string, lang string"
            ),
            max_languages=2,
        )
