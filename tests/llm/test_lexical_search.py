"""Tests for ranked lexical search against brute-force scoring, and for the exactness of tiled scoring."""

import numpy as np
import pytest

from barweave.llm.lexical_search import TilingConfig, search_documents
from barweave.llm.score_tiles import (
    MAX_EXACT_INTEGER,
    TopKDocuments,
    Postings,
    build_item_tiles,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    assert_same_multiset,
)

ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(
    "tiling",
    [TilingConfig(), TilingConfig(2000, items=3, terms=5, documents=7)],
    ids=["whole", "tiled"],
)
def test_ranks_and_scores_match_brute_force(spark, tiling):
    duplicate_text = random_text(-1, 30, "abc")
    documents = [
        *enumerate(
            [*EDGE_CASE_TEXTS, random_text(0, 50_000, "abc"), "ÉCOLE École école ECOLE"]
        ),
        *(
            (doc_id, random_text(doc_id, doc_id % 60, "abC"))
            for doc_id in range(100, 200)
        ),
        *(
            (doc_id, duplicate_text)
            for doc_id in range(60, -60, -2)
            if not 0 <= doc_id < 20
        ),
        *[(500, f"{duplicate_text} twice")] * 2,
        (None, duplicate_text),
    ]
    query_texts = [
        *EDGE_CASE_TEXTS,
        duplicate_text,
        "twice twice",
        "École",
        "unheard",
        *(random_text(seed, 25, "abc") for seed in range(8)),
    ]
    items = [*enumerate(query_texts), (None, "ecole")]
    hits_df = search_documents(
        make_corpus(spark, documents),
        make_corpus(spark, items, ITEM_SCHEMA),
        k=10,
        tiling=tiling,
    )
    assert hits_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_multiset(
        hits_df.collect(), brute_force.rank_documents(documents, items, k=10)
    )


def test_supports_string_item_ids_and_deduplicates_items_by_max_text(spark):
    documents = [(1, "apple"), (2, "pear"), (3, "plum")]
    items_df = make_corpus(
        spark,
        [("q", "apple"), ("q", "pear"), ("q", "pear"), ("q", None)],
        "item_id string, text string",
    )
    actual = search_documents(make_corpus(spark, documents), items_df).collect()
    assert_same_multiset(
        actual, brute_force.rank_documents(documents, [("q", "pear")], k=50)
    )


@pytest.mark.parametrize(
    ("documents", "items"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "")])],
)
def test_empty_documents_or_items_return_no_rows(spark, documents, items):
    assert (
        search_documents(
            make_corpus(spark, documents), make_corpus(spark, items, ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_scores_stay_exact_beyond_double_precision():
    rng = np.random.default_rng(0)
    terms = np.arange(500)
    weights = rng.integers(1 << 29, 1 << 30, 500) | 1
    impacts = rng.integers(1 << 19, 1 << 20, 500) | 1
    (tile,) = build_item_tiles(
        np.array([500]), terms, weights, 1 << 20, height=4, width=1024
    )
    expected = sum(
        int(weight) * int(impact) for weight, impact in zip(weights, impacts)
    )
    assert expected > 16 * MAX_EXACT_INTEGER and expected != int(float(expected))
    assert (
        tile.scores(Postings.of(np.zeros(500, int), terms, impacts), 1).item()
        == expected
    )


def test_ties_are_broken_by_smallest_id_regardless_of_tile_order():
    top_k = TopKDocuments(1, k=3)
    for ids in np.random.default_rng(0).permutation(np.arange(-20, 20)).reshape(8, 5):
        top_k.offer(0, 7 + (ids == 19)[None], ids)
    assert [part.tolist() for part in top_k.hits()] == [
        [0, 0, 0],
        [19, -20, -19],
        [8, 7, 7],
    ]
