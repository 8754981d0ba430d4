"""SentencePiece encoding and decoding. Encoding uses a Viterbi search shared across common word prefixes."""

import codecs
from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from barweave.llm.arrays import lengths_to_offsets, to_list_array
from barweave.llm.frames import map_rows, named, broadcast_model, text_of
from barweave.llm.piece_model import WORD_BOUNDARY_MARKER, PieceModel
from barweave.llm.pretokens import PretokenCache, pack_ids
from barweave.llm.word_trie import Segmenter, WordTrie, build_segmenters

# The text that SentencePiece decodes the unknown id to.
UNKNOWN_TEXT = " ⁇ "

_DECODE_ERROR_HANDLER = "barweave.replace_each_byte"


def encode_pieces(
    documents: DataFrame,
    model: PieceModel,
    verify: bool = False,
    carry: Sequence[str] = ("doc_id",),
    text_column: str = "text",
    with_unigram: bool = False,
) -> DataFrame:
    """Encode each row's text to token ``ids`` without BOS or EOS tokens, passing through the ``carry`` columns.

    ``with_unigram`` adds ``unigram_ids``, the segmentation with the highest total score, with ties broken by the
    longer last piece. For a unigram model these equal ``ids``; a BPE model's merges may produce different ids.

    ``verify`` decodes all ids and adds ``round_trip``, which is true if the result matches the input text. It matches
    unless the model normalizes the text or the text contains the word boundary marker, which decodes to a space.

    Null and empty texts yield no ids, and texts are never truncated. Rows are encoded independently, so duplicates
    and rows with a null id are preserved. Columns not in ``carry`` are ignored, and output columns overwrite
    pass-through columns of the same name. Empty input gives an empty result.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model)

    def make_encoder():
        segmenters = build_segmenters(model_broadcast.value, with_unigram)
        caches = [
            PretokenCache(partial(_encode_words, segmenter)) for segmenter in segmenters
        ]
        decoder = _Decoder(segmenters[0].processor) if verify else None

        def encode(texts: pa.Array):
            words = segmenters[0].words(texts.to_pylist())
            encodings = [to_list_array(*cache.ids(words)) for cache in caches]
            if not verify:
                return encodings
            round_trip_matches = (
                pc.equal(pa.array(decoder.texts(ids), texts.type), texts)
                for ids in encodings
            )
            return *encodings, reduce(pc.and_, round_trip_matches)

        return encode

    output_types = dict.fromkeys(
        ["ids", "unigram_ids"] if with_unigram else ["ids"], "array<int>"
    )
    output_types |= {"round_trip": "boolean"} if verify else {}
    return map_rows(
        documents,
        carry,
        [text_of(text_column)],
        output_types,
        make_encoder,
        slice_size=4 << 20,
    )


def _encode_words(segmenter: Segmenter, words: pa.Array) -> pa.Array:
    return best_path_ids(WordTrie(words, segmenter), segmenter.model)


def decode_pieces(
    encoded: DataFrame,
    model: PieceModel,
    carry: Sequence[str] = ("doc_id",),
    ids_column: str = "ids",
) -> DataFrame:
    """Decode each row's token ids to ``text``, passing through the ``carry`` columns.

    A null list decodes to an empty string, and control ids are skipped. Null, unknown and out-of-range ids decode
    to " ⁇ ", and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    broadcast_proto = encoded.sparkSession.sparkContext.broadcast(model.file)

    def make_decoder():
        decoder = _Decoder(SentencePieceProcessor(model_proto=broadcast_proto.value))
        return lambda ids: [decoder.texts(ids)]

    return map_rows(
        encoded,
        carry,
        [named(ids_column).cast("array<long>")],
        {"text": "string"},
        make_decoder,
    )


def best_path_ids(trie: WordTrie, model: PieceModel) -> pa.Array:
    """Return each word's packed ids by backtracking along the Viterbi path from its terminal node to the root."""
    offsets = lengths_to_offsets(trie.tokens[trie.terminals])
    token_nodes = np.zeros(offsets[-1], np.int64)
    nodes, starts = trie.terminals, offsets[:-1]
    while len(nodes):
        token_nodes[starts + trie.tokens[nodes] - 1] = nodes
        nodes = trie.before[nodes]
        nodes, starts = nodes[nodes > 0], starts[nodes > 0]

    # The leading bytes of an out-of-vocabulary character still point to the root, which also maps to the unknown id.
    ids = trie.piece[token_nodes]
    if len(model.byte_ids):
        unknown_nodes = token_nodes[ids == model.unknown_id]
        fallback_bytes = "".join(
            map(chr, trie.character[unknown_nodes[unknown_nodes > 0]].tolist())
        ).encode()
        ids[ids == model.unknown_id] = model.byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
    return pack_ids(ids, offsets)


class _Decoder:
    def __init__(self, processor: SentencePieceProcessor):
        def piece_to_bytes(piece_id: int, piece: str) -> bytes:
            if piece.startswith("<0x") and processor.is_byte(piece_id):
                return bytes.fromhex(piece[3:-1])
            return (
                b""
                if processor.is_control(piece_id)
                else piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
            )

        self._unknown = processor.unk_id()
        pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
        pieces[self._unknown] = UNKNOWN_TEXT
        self._surfaces = pa.array(
            [piece_to_bytes(*entry) for entry in enumerate(pieces)]
        )
        self._added_space = (
            b" " if processor.normalize("a").startswith(WORD_BOUNDARY_MARKER) else b""
        )
        codecs.register_error(
            _DECODE_ERROR_HANDLER, lambda error: ("�", error.start + 1)
        )

    def texts(self, ids: pa.ListArray) -> list[str]:
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._surfaces))
        )
        surfaces = self._surfaces.take(
            pc.if_else(in_range, flat_ids, None).fill_null(self._unknown)
        )
        joined = pc.binary_join(
            to_list_array(
                surfaces,
                lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()),
            ),
            b"",
        )
        return [
            text.removeprefix(self._added_space).decode(errors=_DECODE_ERROR_HANDLER)
            for text in joined.to_pylist()
        ]
