"""Tests for token counting, encoding and decoding against the SentencePiece library."""

import copy

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from barweave.llm.piece_codec import best_path_ids, decode_pieces, encode_pieces
from barweave.llm.piece_model import PieceModel
from barweave.llm.pretokens import PretokenCache, vocabulary_path
from barweave.llm.queries import PIECE_VOCABULARY
from barweave.llm.token_counts import (
    count_tokens,
    terminal_counts,
    aggregate_token_counts,
)
from barweave.llm.word_trie import Segmenter, WordTrie
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    assert_same_multiset,
)

ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, random_text(0, 20_000, "etaoné"), "a ▁ mark"]),
    (None, "no id"),
    (4, "a"),
]


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(vocabulary_path(PIECE_VOCABULARY))


@pytest.fixture(scope="module")
def segmenter(model):
    return Segmenter(model)


def encode(segmenter, texts):
    cache = PretokenCache(
        lambda words: best_path_ids(WordTrie(words, segmenter), segmenter.model)
    )
    ids, offsets = cache.ids(segmenter.words(texts))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.one_of(st.text(), st.text("  \nthean.é0ꙮ▁", max_size=80)), min_size=1),
    st.sampled_from([0, 100]),
)
def test_encoding_matches_sentencepiece_for_small_and_large_batches(
    segmenter, texts, more_words
):
    texts.append(random_text(0, more_words, "etaon"))
    assert encode(segmenter, texts) == segmenter.processor.encode(texts)


@pytest.mark.parametrize("count", [3, 300])
def test_unigram_model_returns_most_likely_segmentation(model, count):
    # An appended trainer spec overrides the model type (1 = unigram).
    unigram = PieceModel(model.file + b"\x12\x02\x18\x01")
    id_to_piece = {piece_id: piece for piece, piece_id in unigram.ids.items()}

    def compute_best_score(word):
        splits = [end for end in range(1, len(word) + 1) if word[:end] in unigram.ids]
        return (
            max(
                unigram.scores[unigram.ids[word[:end]]] + compute_best_score(word[end:])
                for end in splits
            )
            if word
            else 0
        )

    words = sorted(
        {f" {word}" for word in random_text(1, count, "etaoins").split()}, key=hash
    )
    trie = WordTrie(pa.array(words), Segmenter(unigram))
    paths = [
        np.frombuffer(packed, "<i4")
        for packed in best_path_ids(trie, unigram).to_pylist()
    ]
    assert ["".join(map(id_to_piece.get, ids)) for ids in paths] == words
    assert [unigram.scores[ids].sum() for ids in paths] == list(
        map(compute_best_score, words)
    )
    assert trie.forward[trie.terminals].tolist() == list(map(compute_best_score, words))
    assert terminal_counts(trie).to_pylist() == list(map(len, paths))


def test_shuffled_scores_change_unigram_columns_but_not_bpe_columns(spark, model):
    shuffled_model = copy.copy(model)
    shuffled_model.scores = np.random.default_rng(0).permutation(model.scores)
    documents_df = make_corpus(spark, [(1, random_text(2, 200, "etaoins"))])
    original, shuffled = (
        encode_pieces(documents_df, piece_model, with_unigram=True).first()
        for piece_model in (model, shuffled_model)
    )
    assert original.ids == shuffled.ids and original.unigram_ids != shuffled.unigram_ids
    assert model.scores[original.unigram_ids].sum() > max(
        model.scores[original.ids].sum(), model.scores[shuffled.unigram_ids].sum()
    )
    assert count_tokens(
        documents_df, shuffled_model, with_unigram=True
    ).first().n_unigram_tokens == len(shuffled.unigram_ids)


@pytest.mark.parametrize("more_words", [0, 300])
def test_segmentation_ties_are_broken_by_longest_last_piece(model, more_words):
    tied_model = model.as_unigram()
    tied_model.scores = -1.0 * tied_model.lengths
    assert encode(Segmenter(tied_model), ["interest", random_text(0, more_words)])[
        0
    ] == [model.ids[" interest"]]


def test_shared_prefix_is_scored_once(segmenter):
    words = [" interest", " internal", " inter", " internet"]
    assert len(WordTrie(pa.array(words), segmenter).forward) == len(
        {word[:end] for word in words for end in range(10)}
    )


def test_counts_tokens_and_round_trips_documents(spark, model):
    processor = SentencePieceProcessor(model_proto=model.file)
    documents_df = make_corpus(spark, ROWS)
    expected = [
        (doc_id, text or "", processor.encode(text or "")) for doc_id, text in ROWS
    ]
    counts = count_tokens(documents_df, model).drop("n_pretokens").collect()
    assert_same_multiset(
        counts,
        [(doc_id, len(text.encode()), len(ids)) for doc_id, text, ids in expected],
    )

    encoded_df = encode_pieces(
        documents_df, model, verify=True, carry=["doc_id", "ids"]
    )
    assert_same_multiset(
        encoded_df.collect(),
        [(doc_id, ids, "▁" not in text) for doc_id, text, ids in expected],
    )
    assert_same_multiset(
        decode_pieces(encoded_df, model).collect(),
        [(doc_id, text.replace("▁", " ")) for doc_id, text, _ in expected],
    )

    (total,) = aggregate_token_counts(documents_df, model, ["a.b`c"]).collect()
    assert (total.n_documents, total.n_tokens) == (
        len(ROWS),
        sum(len(ids) for *_, ids in expected),
    )


def test_decode_handles_special_and_invalid_token_ids(spark, model):
    # Synthetic token id lists, deliberately malformed.
    word_id = model.ids[" word"]
    truncated_utf8_ids = model.byte_ids[[0xE2, 0x96]].tolist()
    expected_by_ids = {
        (): "",
        (1, word_id, 2): "word",
        (word_id, 0, None, -1, 10**6): "word" + " ⁇ " * 4,
        (word_id, *truncated_utf8_ids): "word��",
    }
    encoded_df = spark.createDataFrame(
        [*enumerate(map(list, expected_by_ids)), (9, None)],
        "doc_id long, ids array<long>",
    )
    assert_same_multiset(
        decode_pieces(encoded_df, model).collect(),
        [*enumerate(expected_by_ids.values()), (9, "")],
    )


def test_empty_corpus_returns_no_rows(spark, model):
    assert (
        count_tokens(make_corpus(spark, []), model).collect()
        == encode_pieces(make_corpus(spark, []), model).collect()
        == []
    )
