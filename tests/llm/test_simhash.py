"""Tests for SimHash fingerprints and clusters against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from barweave.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    find_fingerprint_pairs,
    cluster_by_simhash,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    assert_same_multiset,
)


@pytest.mark.parametrize(
    "text",
    [*EDGE_CASE_TEXTS, "A b", "A b C d", "ÀB cd ef", "a b " * 40_000],
    ids=lambda text: "",
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert compute_simhash((text or "").encode(), 3) % 2**64 == brute_force.simhash(
        text
    )


@pytest.mark.parametrize(
    ("distance", "bucket_size"),
    [(0, 32), (1, 32), (2, 1000), (2, 3), (3, 3), (4, 1000)],
)
def test_finds_exactly_the_pairs_within_hamming_distance(spark, distance, bucket_size):
    rng, fingerprints = random.Random(distance), []
    for group in range(20):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(12):
            flipped_bits = rng.sample(
                range(64) if group % 2 else range(28, 64), rng.randint(1, 4)
            )
            fingerprints.append(
                fingerprints[-1] ^ sum(1 << bit for bit in flipped_bits)
            )
    fingerprints = sorted({value - 2**63 for value in fingerprints})

    def is_within_distance(a, b):
        return ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= distance

    actual = find_fingerprint_pairs(
        spark.createDataFrame(fingerprints, "long").toDF("node"), distance, bucket_size
    ).collect()
    edges = [(fingerprints.index(a), fingerprints.index(b)) for a, b in actual]
    expected_edges = [
        pair
        for pair in combinations(range(len(fingerprints)), 2)
        if is_within_distance(*pair)
    ]
    assert set(edges) == set(expected_edges)
    assert brute_force.classes_of(len(fingerprints), edges) == brute_force.classes_of(
        len(fingerprints), expected_edges
    )


@pytest.mark.parametrize("distance", [2, 4])
def test_oversized_buckets_are_split_without_losing_pairs(spark, distance):
    rng = random.Random(distance)
    base = rng.getrandbits(64)
    variable_bits = [*rng.sample(range(63), 11), 63]
    near_duplicates = {
        base ^ sum(1 << bit for bit in variable_bits if rng.random() < 0.4)
        for _ in range(600)
    }
    same_high_bits = {
        base ^ sum(1 << bit for bit in rng.sample(range(32), 3)) for _ in range(300)
    }
    fingerprints = sorted(value - 2**63 for value in near_duplicates | same_high_bits)

    actual = (
        find_fingerprint_pairs(
            spark.createDataFrame(fingerprints, "long").toDF("node"), distance, 32
        )
        .distinct()
        .collect()
    )
    assert_same_multiset(
        actual,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if ((a ^ b) % 2**64).bit_count() <= distance
        ],
    )


def test_clusters_edge_case_duplicate_and_near_duplicate_documents(spark):
    base = random_text(0, 600)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{base} {random_text(seed, 2)}" for seed in range(30)),
        *[base.upper()] * 30,
        random_text(1, 50),
    ]
    rows = [
        *enumerate(texts),
        (3, "same id, other text"),
        (4, "a"),
        (None, base),
        (None, "no id at all"),
    ]
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    cluster_ids = brute_force.min_component_ids([doc_id for doc_id, _ in rows], edges)
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)

    documents = make_corpus(spark, rows)
    expected = [
        (doc_id, f"{value:016x}", cluster_id)
        for (doc_id, _), value, cluster_id in zip(rows, fingerprints, cluster_ids)
    ]
    assert_same_multiset(cluster_by_simhash(documents).collect(), expected)
    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.columns == documents.columns and set(deduped_df.first()[2:]) == {
        "kept"
    }
    assert_same_multiset(
        deduped_df.select("doc_id", "text").collect(),
        {row for row, cluster_id in zip(rows, cluster_ids) if row[0] == cluster_id},
    )


def test_empty_corpus_returns_no_rows(spark):
    assert cluster_by_simhash(make_corpus(spark, [])).collect() == []


def test_rejects_unsupported_max_distance(spark):
    with pytest.raises(ValueError, match="distance"):
        cluster_by_simhash(make_corpus(spark, []), max_distance=9)
