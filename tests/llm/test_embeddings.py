"""Tests for embedding deduplication and nearest-neighbour search against exact pairwise scores."""

import math
from collections import defaultdict

import numpy as np
import pytest

from barweave.llm.centroids import (
    CentroidGraph,
    assign_posting_lists,
    fit_balanced_centroids,
    squared_distances,
)
from barweave.llm.embedding_dedup import (
    SKETCH_BITS,
    SignHash,
    cluster_embeddings,
    compute_hamming_radius,
)
from barweave.llm.neighbours import IndexSettings, PostingIndex, nearest_neighbours
from barweave.llm.vectors import normalize_rows, select_vectors
from tests.llm import brute_force
from tests.llm.support import assert_same_multiset, make_embeddings

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 16,
    [1.0] * 15 + [None],
    [1.0] * 15 + [math.nan],
    [1.0] * 15 + [-math.inf],
]


def make_clustered_vectors(count, clusters, noise, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(clusters, 16))[
        rng.integers(clusters, size=count)
    ] + noise * rng.normal(size=(count, 16))


@pytest.mark.parametrize("slice_size", [1024, 16], ids=["whole", "tiled"])
def test_edge_counts_and_clusters_match_brute_force(spark, slice_size):
    matrix = np.vstack(
        [
            make_clustered_vectors(150, 25, 0.33),
            make_clustered_vectors(90, 1, 0.05, seed=1),
        ]
    )
    matrix = np.vstack(
        [matrix, matrix[[3] * 40], matrix[:3] * 1e300, matrix[:3] * 1e-300]
    )
    ids = [*range(len(matrix) - 2, 0, -1), None, 7]
    adjacency = normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.9
    component_ids = brute_force.min_component_ids(ids, zip(*np.nonzero(adjacency)))
    expected = [
        (vec_id, int(row.sum()) - 1, component_id, vec_id == component_id)
        for vec_id, row, component_id in zip(ids, adjacency, component_ids)
    ]

    singletons = list(
        enumerate([*INVALID_VECTORS, *INVALID_VECTORS, matrix[0, :15].tolist()], 1000)
    )
    embeddings_df = make_embeddings(spark, [*zip(ids, matrix.tolist()), *singletons])
    actual = cluster_embeddings(
        embeddings_df, miss_probability=1e-6, slice_size=slice_size
    ).collect()
    assert_same_multiset(
        actual, [*expected, *((vec_id, 0, vec_id, True) for vec_id, _ in singletons)]
    )


def sample_hash_mismatches(hasher, cosine):
    """Return a per-table hash mismatch mask for 5,000 random vector pairs with exactly this cosine similarity."""
    rng = np.random.default_rng(0)
    first = normalize_rows(rng.normal(size=(5000, 64)))
    noise = rng.normal(size=(5000, 64))
    orthogonal = normalize_rows(
        noise - first * (first * noise).sum(axis=1, keepdims=True)
    )
    second = cosine * first + math.sqrt(1 - cosine**2) * orthogonal
    return hasher.codes(first, hasher.planes(64)) != hasher.codes(
        second, hasher.planes(64)
    )


def test_false_negative_rate_at_threshold_is_within_tolerance():
    assert (
        sample_hash_mismatches(SignHash.sized_for(10**6, 0.9, 0.01), 0.9)
        .all(axis=1)
        .mean()
        < 0.015
    )


def test_sketch_filter_accepts_pairs_at_threshold_and_rejects_unrelated_pairs():
    bit_hasher = SignHash(SKETCH_BITS, 1, seed=1)
    assert (
        0.002
        < (
            sample_hash_mismatches(bit_hasher, 0.9).sum(axis=1)
            > compute_hamming_radius(0.9, 0.01)
        ).mean()
        < 0.015
    )
    assert sample_hash_mismatches(bit_hasher, 0.0).sum(
        axis=1
    ).min() > compute_hamming_radius(0.9, 1e-6)


def test_posting_lists_are_balanced_and_boundary_vectors_are_replicated():
    points = np.vstack(
        [make_clustered_vectors(2000, 400, 1.0), make_clustered_vectors(1000, 1, 0.01)]
    )
    assignments = assign_posting_lists(
        points,
        fit_balanced_centroids(points, 50, np.random.default_rng(0)),
        replicas=3,
        slack=0.1,
    )
    assert np.bincount(assignments[:, 0]).max() < 3 * 60
    assert set((assignments >= 0).sum(axis=1)) == {1, 2, 3}


def test_graph_search_finds_nearest_centroids():
    centroids = fit_balanced_centroids(
        make_clustered_vectors(8000, 40, 0.4), 1000, np.random.default_rng(0)
    )
    points = make_clustered_vectors(50, 40, 0.4)
    centroid_ids, _ = CentroidGraph.build(centroids).search(points, 32)
    assert (
        centroid_ids[:, :5] == np.argsort(squared_distances(points, centroids))[:, :5]
    ).mean() > 0.95


def collect_ranked_hits(df):
    hits = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: row.rank):
        hits[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(hits[row.query_id])
    return hits


@pytest.mark.parametrize("clusters", [30, 3000], ids=["clustered", "uniform"])
def test_recall_with_varying_norms_and_many_duplicate_vectors(spark, clusters):
    matrix = make_clustered_vectors(3000, clusters, 0.3) * np.random.default_rng(
        1
    ).uniform(0.5, 2, (3000, 1))
    matrix[::3] = matrix[0]
    embeddings_df = make_embeddings(spark, enumerate(matrix.tolist()))
    settings = IndexSettings(list_size=16, sample_size=2000, page_size=300)
    hits = collect_ranked_hits(
        nearest_neighbours(
            embeddings_df, embeddings_df.where("vec_id % 7 = 0"), settings=settings
        )
    )
    recalls = []
    for query_id in range(0, 3000, 7):
        exact_scores = (matrix * matrix[query_id]).sum(axis=1)
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-exact_scores, kind="stable")
            if vec_id != query_id
        ][:20]
        actual_ids = [vec_id for vec_id, _ in hits[query_id]]
        assert hits[query_id] == [
            (vec_id, exact_scores[vec_id])
            for vec_id in sorted(set(actual_ids), key=lambda i: (-exact_scores[i], i))
        ]
        assert len(actual_ids) == 20 and query_id not in actual_ids
        recalls.append(len({*actual_ids} & {*expected_ids}) / 20)
    assert np.mean(recalls) >= 0.9


def test_search_on_clustered_data_scans_few_postings(spark):
    matrix = normalize_rows(make_clustered_vectors(4000, 40, 0.1))
    vectors_df = select_vectors(
        make_embeddings(spark, enumerate(matrix.tolist())), "vec_id", "embedding"
    )
    index = PostingIndex.build(vectors_df, IndexSettings(list_size=16))
    probe_config = index.calibrate(vectors_df, k=10, recall=0.95)
    num_postings = index.postings.selectExpr("sum(size(element_at(path, -1)))").first()[
        0
    ]
    assert (
        index.comparisons(vectors_df.where("id < 100"), 10, probe_config) / 100
        < 0.1 * num_postings
    )


def test_index_depth_scales_with_table_size_and_search_handles_mixed_dimensions(spark):
    matrices = {
        16: make_clustered_vectors(2000, 40, 0.3),
        5: make_clustered_vectors(300, 10, 0.3)[:, :5],
    }
    vectors = {
        10_000 * dim + i: row
        for dim, matrix in matrices.items()
        for i, row in enumerate(matrix)
    }
    vectors_df = select_vectors(
        make_embeddings(
            spark, ((vec_id, row.tolist()) for vec_id, row in vectors.items())
        ),
        "vec_id",
        "embedding",
    )
    index = PostingIndex.build(vectors_df, IndexSettings(list_size=8, fanout=8))
    queries_df = vectors_df.where("id % 10 = 0")
    list_sizes = index.levels[-1].selectExpr("inline(sizes)").toPandas()["count"]
    assert (
        len(index.levels) == 3
        and list_sizes.sum() == len(vectors)
        and list_sizes.mean() < 9
    )

    def find_exact_neighbours(query_id):
        candidate_ids = [
            vec_id
            for vec_id, row in vectors.items()
            if len(row) == len(vectors[query_id]) and vec_id != query_id
        ]
        return sorted(
            candidate_ids, key=lambda vec_id: -vectors[vec_id] @ vectors[query_id]
        )[:5]

    actual = {
        (row.query_id, row.id)
        for row in index.search(
            queries_df, 5, index.calibrate(queries_df, 5, 0.96)
        ).collect()
    }
    expected = {
        (query_id, vec_id)
        for query_id in list(vectors)[::10]
        for vec_id in find_exact_neighbours(query_id)
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_small_table_returns_all_valid_candidates_with_ties_broken_by_id(spark):
    ones, halves = [1.0] * 16, [0.5] * 16
    valid_rows = [
        (0, ones),
        (5, halves),
        (3, halves),
        (3, halves),
        (4, [-1.0] * 16),
        (6, halves),
        (6, ones),
    ]
    embeddings_df = make_embeddings(
        spark,
        [
            *valid_rows,
            (None, ones),
            (9, ones[:3]),
            (8, halves[:3]),
            (99, ones[:2]),
            *enumerate(INVALID_VECTORS, 10),
        ],
    )
    queries_df = embeddings_df.where("vec_id = 0 OR vec_id >= 9")
    assert collect_ranked_hits(nearest_neighbours(embeddings_df, queries_df)) == {
        0: [(6, 16), (3, 8), (5, 8), (4, -16)],
        9: [(8, 1.5)],
    }


@pytest.mark.parametrize("rows", [[], [(0, None)], [(0, [1.0])], [(1, [1.0])]], ids=str)
def test_handles_empty_and_single_row_tables(spark, rows):
    embeddings_df = make_embeddings(spark, rows)
    assert (
        nearest_neighbours(embeddings_df, embeddings_df.where("vec_id = 0")).collect()
        == []
    )
    assert_same_multiset(
        cluster_embeddings(embeddings_df).collect(),
        [(vec_id, 0, vec_id, True) for vec_id, _ in rows],
    )
