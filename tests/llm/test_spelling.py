"""Tests for spelling variant detection against a brute-force comparison of all word pairs."""

import itertools
import random

import pytest

from barweave.llm import spelling
from barweave.llm.spelling import (
    find_single_edit_pairs,
    find_spelling_variants,
    extract_words,
)
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, assert_same_multiset


def make_word_occurrences(spark, counts):
    return make_corpus(
        spark,
        [(word,) for word, count in counts.items() for _ in range(count)],
        "word string",
    )


def test_extracts_latin_letter_runs_and_lowercases_only_ascii(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:4]),
        (None, "ÉCOLE naïve×Two3x ǅa"),
        (5, "Ab"),
        (5, "Ab"),
        (6, "x" * 100_000),
    ]
    words_df = extract_words(make_corpus(spark, rows), min_length=2, carry=("doc_id",))
    assert_same_multiset(
        words_df.collect(),
        [
            (None, "École"),
            (None, "naïve×two"),
            (5, "ab"),
            (5, "ab"),
            (6, "x" * 100_000),
        ],
    )


def test_canonical_forms_require_five_times_the_count_and_roots_resolve_transitively(
    spark,
):
    chain = {
        "abcdef": 5,
        "abcdefg": 25,
        "abcdefgh": 125,
        "abcdefghé": 625,
        "abcdefghéj": 3125,
    }
    tied = {"planet": 5, "planes": 30, "planed": 30, "Planet": 30}
    edge_cases = {
        "stream": 5,
        "streak": 24,
        "master": 900,
        "mastre": 5,
        "maste": 90,
        "mister": 4,
        None: 9,
        "": 9,
    }
    long_words = {"x" * 3000: 25, "x" * 1500 + "y" + "x" * 1499: 5, "x" * 3002: 5}
    counts = chain | tied | edge_cases | long_words
    actual = find_spelling_variants(make_word_occurrences(spark, counts)).collect()
    assert_same_multiset(actual, brute_force.spelling_variants(counts))
    by_word = {row.word: row[1:] for row in actual}
    assert (
        by_word["abcdef"] == ("abcdefg", "abcdefghéj", 5, 1, 25)
        and by_word["planet"][0] == "Planet"
    )
    assert by_word["stream"] == (None, "stream", 5, 1, None) and by_word["mastre"] == (
        None,
        "mastre",
        5,
        0,
        None,
    )


@pytest.mark.parametrize(
    ("parts", "bucket_size"), [(6, 10_000), (3, 8)], ids=["whole", "split"]
)
def test_finds_all_pairs_among_anagrams_without_joining_oversized_buckets(
    spark, monkeypatch, parts, bucket_size
):
    rng = random.Random(0)
    max_bucket_sizes = []
    original_verify = spelling._verified
    words = {*map("".join, itertools.permutations("abcdé😀"))}
    words |= {"".join(rng.choices("abcdé😀", k=rng.randint(1, 7))) for _ in range(900)}

    def spy_on_verify(members, tasks):
        max_bucket_sizes.append(
            members.groupBy("bucket").count().agg({"count": "max"}).first()[0] or 0
        )
        return original_verify(members, tasks)

    monkeypatch.setattr(spelling, "_verified", spy_on_verify)
    actual = find_single_edit_pairs(
        make_word_occurrences(spark, dict.fromkeys(words, 1)), parts, bucket_size
    ).collect()
    assert_same_multiset(
        actual,
        [
            pair
            for pair in itertools.combinations(sorted(words), 2)
            if brute_force.is_one_edit(*pair)
        ],
    )
    assert len(actual) > 1000 and (
        max(max_bucket_sizes) >= 720
        if bucket_size > 720
        else max(max_bucket_sizes) <= 6 + 6 * 6
    )


def test_empty_corpus_returns_no_rows(spark):
    assert find_spelling_variants(extract_words(make_corpus(spark, []))).collect() == []
