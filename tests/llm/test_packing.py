"""Tests for sequence packing against the tokenizers library and a reference best-fit implementation."""

import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barweave.llm.byte_bpe import TextEncoder
from barweave.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from barweave.llm.pretokens import vocabulary_path
from barweave.llm.queries import PACKING_VOCABULARY
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_text,
    assert_same_multiset,
)


def load_reference_encoder(vocabulary_name):
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary_name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[PACKING_VOCABULARY, "word_bpe_49k.json"])
def encoders(request):
    return TextEncoder(
        Path(vocabulary_path(request.param)).read_text(encoding="utf-8")
    ), load_reference_encoder(request.param)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.one_of(st.text(), st.text("   \n\n\r\t\x0b\x1c \u0085 　ast'l.1é€")),
        min_size=1,
    )
)
def test_encoding_by_distinct_words_matches_full_text_encoding(encoders, texts):
    encoder, reference_encode = encoders
    ids, offsets = encoder.ids(pa.array(["skipped", *texts])[1:])
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(reference_encode, texts)
    )


@pytest.mark.parametrize(
    "limits",
    [
        SequenceLimits(64),
        SequenceLimits(64, 3, 2500, (1.0, 1.0, 1.0)),
        SequenceLimits(64, 5, 1700, (0, 0, 1)),
    ],
)
def test_best_fit_minimizes_residual_capacity_for_each_piece(limits):
    lengths = sorted(
        random.Random(0).choices(range(1, limits.longest_piece + 1), k=300),
        reverse=True,
    )
    capacities = np.array(limits.capacities)
    residuals = []
    expected = []
    for length in lengths:
        demand = np.array([length, 1, length**2])
        norms = [
            ((residual - demand) / capacities) ** 2 @ limits.weights
            for residual in residuals
        ]
        candidates = [
            (norm, bin_index)
            for bin_index, norm in enumerate(norms)
            if (residuals[bin_index] >= demand).all()
        ]
        if not candidates:
            residuals.append(capacities.copy())
        best_bin = min(candidates)[1] if candidates else len(residuals) - 1
        expected.append((best_bin, 64 - residuals[best_bin][0]))
        residuals[best_bin] -= demand
    assert (
        list(zip(*pack_best_fit(lengths, limits))) == expected
        and np.min(residuals) >= 0
    )


def test_exceeding_any_limit_starts_a_new_sequence():
    assert pack_best_fit([40, 20, 4], SequenceLimits(64))[0].tolist() == [0, 0, 0]
    assert pack_best_fit([40, 20, 5], SequenceLimits(64))[0].tolist() == [0, 0, 1]
    assert pack_best_fit([40, 20, 4], SequenceLimits(64, documents=2))[0].tolist() == [
        0,
        0,
        1,
    ]
    assert pack_best_fit([40, 20, 4], SequenceLimits(64, attention=1700))[
        0
    ].tolist() == [0, 1, 0]


def test_packs_every_token_once_without_gaps_and_with_little_padding(spark):
    rng = random.Random(0)
    reference_encode = load_reference_encoder(PACKING_VOCABULARY)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 127,
        " a" * 128,
        random_text(0, 9000),
        *(random_text(seed, rng.randrange(40)) for seed in range(400)),
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(4, "a")] * 200]
    expected = []
    for doc_id, text in rows:
        ids = [*reference_encode(text), 0]
        boundaries = [0, *range(len(ids) % 128 or 128, len(ids) + 1, 128)]
        expected += [
            (doc_id, piece, boundaries[piece], ids[boundaries[piece] : end])
            for piece, end in enumerate(boundaries[1:])
        ]

    path = vocabulary_path(PACKING_VOCABULARY)
    packed_df = pack_documents(
        make_corpus(spark, rows),
        path,
        SequenceLimits(128),
        with_ids=True,
        pool_size=400,
    )
    pieces = sorted(packed_df.collect(), key=lambda piece: piece.offset)
    sequences = defaultdict(list)
    assert_same_multiset(
        [(piece.doc_id, piece.piece, piece.start, piece.ids) for piece in pieces],
        expected,
    )
    for piece in pieces:
        assert (piece.length, piece.ids_crc32) == (
            len(piece.ids),
            zlib.crc32(np.array(piece.ids, "<u4")),
        )
        assert piece.offset == len(sequences[piece.sequence_id]) <= 128 - piece.length
        sequences[piece.sequence_id] += piece.ids
    assert len(sequences) <= sum(map(len, sequences.values())) / 128 * 1.02
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == sequences


def test_empty_corpus_returns_no_rows(spark):
    assert (
        pack_documents(
            make_corpus(spark, []), vocabulary_path(PACKING_VOCABULARY)
        ).collect()
        == []
    )


def test_trailing_whitespace_is_encoded_regardless_of_next_text(encoders):
    encoder, reference_encode = encoders
    texts = ["\n\n", "0", "a  ", "", "b"]
    ids, offsets = encoder.ids(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(reference_encode, texts)
    )


def test_trailing_whitespace_is_encoded_regardless_of_next_text(encoders):
    encoder, reference_encode = encoders
    texts = ["\n\n", "0", "a  ", "", "b"]
    ids, offsets = encoder.ids(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(reference_encode, texts)
    )
