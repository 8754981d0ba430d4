"""Tests for the run-length index and repeated passage removal against a brute-force lookup of all windows."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barweave.llm.anchors import compute_anchor_spans
from barweave.llm.repeated_passages import (
    find_repeated_passages,
    remove_repeated_passages,
)
from barweave.llm.run_length_index import RunLengthIndex, find_repeated_spans
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    assert_same_multiset,
)

passages = st.lists(
    st.lists(st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 9])).map(b"".join),
    min_size=1,
)


@settings(deadline=None)
@given(passages)
def test_matching_statistics_return_longest_match_among_smaller_suffixes(texts):
    sources, lengths = RunLengthIndex(
        texts, horizon=max(map(len, texts))
    ).matching_statistics()
    suffixes = [text[start:] for text in texts for start in range(len(text) + 1)]
    suffix_array = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    for previous, position in zip(suffix_array, suffix_array[1:]):
        if suffixes[position]:
            common_prefix = os.path.commonprefix(
                [suffixes[previous], suffixes[position]]
            )
            assert lengths[position] == len(common_prefix) and (
                sources[position] == previous or not common_prefix
            )


def test_duplicate_texts_add_almost_no_runs_to_index():
    text = random_text(0, 80).encode()
    assert len(RunLengthIndex([text] * 200, 50).run_starts) <= len(text) + 1


@settings(deadline=None)
@given(passages, st.integers(1, 20), st.randoms())
def test_shard_flags_spans_present_in_lower_id_documents(texts, length, rng):
    ids = [rng.randrange(4) for _ in texts]
    actual = find_repeated_spans(texts, np.array(ids), length)
    for spans, ranges in zip(
        actual, brute_force.repeated_ranges(list(zip(ids, texts)), length)
    ):
        assert {pos for span in spans for pos in range(*span)} == {
            pos for span in ranges for pos in range(*span)
        }


def test_each_window_has_one_content_defined_anchor():
    long_text = random_text(0, 14_000, "ab").encode()
    texts = [b"", long_text, b"short", long_text[777:40_000], b""]
    anchors = {}
    spans = compute_anchor_spans(texts, 20, 10)
    windows = [
        (text_index, pos, anchor)
        for text_index, start, stop, anchor in zip(*spans)
        for pos in range(start, stop)
    ]
    assert [window[:2] for window in windows] == [
        (i, pos) for i, text in enumerate(texts) for pos in range(len(text) - 19)
    ]
    assert all(
        anchors.setdefault(texts[text_index][pos : pos + 20], anchor) == anchor
        for text_index, pos, anchor in windows
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    base = random_text(0, 300)
    line = random_text(1, 40)[:70]
    edited = [
        base[:pos] + "#" + base[pos + 1 :] for pos in rng.sample(range(len(base)), 15)
    ]
    padded = [
        f"{random_text(seed, 9)}{line[: rng.choice([30, 49, 50, 70])]}{random_text(-seed, 9)}"
        for seed in range(2, 80)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *edited,
        *[base] * 10,
        *padded,
        random_text(99, 30) * 3,
        random_text(98, 30_000) + base,
    ]
    rng.shuffle(texts)
    duplicate = random_text(97, 30)
    return [
        *enumerate(texts),
        (None, base),
        (-5, duplicate),
        (-5, duplicate),
        (-5, f"other {duplicate}"),
        (2**40, duplicate),
    ]


@pytest.mark.parametrize(
    ("block_bytes", "group_bytes"),
    [(1 << 22, 1 << 20), (9_000, 1_500)],
    ids=["whole", "cut"],
)
def test_removed_ranges_are_independent_of_partitioning(
    spark, rows, block_bytes, group_bytes
):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(text), ranges, brute_force.remove_ranges(text, ranges))
        for (doc_id, text), ranges in zip(
            encoded, brute_force.repeated_ranges(encoded, 50)
        )
    ]
    actual = find_repeated_passages(
        make_corpus(spark, rows), 50, block_bytes, group_bytes
    ).collect()
    assert_same_multiset(
        [
            (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
            for row in actual
        ],
        expected,
    )


def test_removal_preserves_columns_and_valid_utf8_and_drops_emptied_documents(spark):
    shared = random_text(0, 20)
    documents = make_corpus(
        spark,
        [
            (1, f"{shared}é"),
            (2, f"start {shared}è end"),
            (3, shared),
            (4, None),
            (5, ""),
        ],
    )
    deduped_df = remove_repeated_passages(documents)
    assert deduped_df.columns == documents.columns and set(deduped_df.first()[2:]) == {
        "kept"
    }
    assert_same_multiset(
        deduped_df.select("doc_id", "text").collect(),
        [(1, f"{shared}é"), (2, "start  end"), (4, None), (5, "")],
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "too short")], [(1, random_text(0, 50))]],
    ids=["none", "short", "single"],
)
def test_corpus_without_repeats_has_no_removed_ranges(spark, rows):
    assert [
        row.removed
        for row in find_repeated_passages(make_corpus(spark, rows)).collect()
    ] == [[] for _ in rows]


def test_removes_overlapping_indivisible_matches_together_and_keeps_unaffected_matches(
    spark,
):
    documents = make_corpus(
        spark, [(1, "shared head a1"), (2, "shared head a12b34 own a56b78")]
    )
    deduped_df = remove_repeated_passages(
        documents, min_length=10, indivisible=[r"a\d+b", r"b\d+"]
    ).select("doc_id", "text")
    assert_same_multiset(
        deduped_df.collect(), [(1, "shared head a1"), (2, " own a56b78")]
    )


def test_invalid_utf8_is_preserved_in_unmodified_text(spark):
    # Synthetic texts with deliberately invalid UTF-8.
    rows = [(1, b"\xff a shared passage"), (2, b"\xfe!a shared passage")]
    raw_df = spark.createDataFrame(rows, "doc_id long, text binary")
    deduped_df = remove_repeated_passages(
        raw_df.withColumn("text", raw_df["text"].cast("string")), min_length=10
    )
    assert_same_multiset(
        deduped_df.selectExpr("doc_id", "binary(text)").collect(),
        [(1, b"\xff a shared passage"), (2, b"!")],
    )
