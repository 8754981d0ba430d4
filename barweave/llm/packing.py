"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents and attention cost (the sum of its chunks' squared lengths).
In descending order of length, each chunk is assigned to the open sequence that satisfies all three limits and is
left with the smallest weighted residual norm (Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for vector bin
packing", 2011). Chunks are hash-partitioned into pools of bounded size that are packed in parallel; every pool
reflects the length distribution of the corpus.
"""

import math
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from barweave.llm.arrays import lengths_to_offsets, expand_counts, to_list_array
from barweave.llm.byte_bpe import TextEncoder
from barweave.llm.frames import map_rows, named, materialize, text_of


@dataclass(frozen=True)
class SequenceLimits:
    """Per-sequence limits on tokens, documents and attention cost, and the weight of each in the residual norm.

    ``documents`` and ``attention`` default to the maximum that the token limit allows.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.001)

    def __post_init__(self):
        if min(self.capacities) < 1:
            raise ValueError("A sequence must have room for at least one token")

    @property
    def longest_piece(self) -> int:
        """The maximum chunk length, in tokens, that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.capacities[2]))

    @property
    def capacities(self) -> tuple[int, int, int]:
        """The limits on tokens, documents and attention cost."""
        max_documents = self.tokens if self.documents is None else self.documents
        return (
            self.tokens,
            max_documents,
            self.tokens**2 if self.attention is None else self.attention,
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    limits: SequenceLimits = SequenceLimits(),
    end_id: int = 0,
    with_ids: bool = False,
    pool_size: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize the documents, append the EOS token ``end_id`` to each, and assign every chunk to a sequence.

    A document is split only if it cannot fit in one sequence. Its first chunk may be short; the rest are full length.
    Each output row has the document id, the chunk index ``piece``, its ``start`` in the document, ``length``,
    ``ids_crc32``, ``ids`` if ``with_ids`` is set, ``sequence_id`` and its ``offset`` in the sequence, where chunks
    are contiguous. Packing uses only the lengths, and token ids are joined back afterwards.

    A null or empty text yields only the EOS token, and texts are never truncated. Every row is packed, including
    duplicates and rows with a null id. Ties between chunks of equal length are broken by id, and ties between
    sequences by creation order. Other columns are ignored. Empty input gives an empty result.
    """
    texts = documents.select(
        named(id_column).alias("id"), text_of(text_column).alias("text")
    )
    chunks = _split_into_chunks(
        texts, tokenizer_path, limits.longest_piece, end_id, with_ids
    )
    chunks = materialize(chunks.withColumn("row", monotonically_increasing_id()))
    pool_id = pmod(
        xxhash64("id", "copy", "piece", "ids_crc32"),
        lit(chunks.count() // pool_size + 1),
    )
    pooled = chunks.withColumn("pool", pool_id).drop("copy", "ids")

    def pack_pool(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [
                ("length", "descending"),
                *((name, "ascending") for name in ("id", "piece", "ids_crc32")),
            ]
        )
        sequence_indices, offsets = pack_best_fit(rows["length"].to_pylist(), limits)
        sequence_ids = pa.array(rows["pool"].to_numpy() << 32 | sequence_indices)
        return (
            rows.drop_columns("pool")
            .append_column("sequence_id", sequence_ids)
            .append_column("offset", [offsets])
        )

    schema = f"{pooled.drop('pool').schema.toDDL()}, sequence_id long, offset long"
    packed = pooled.groupBy("pool").applyInArrow(pack_pool, schema)
    if with_ids:
        packed = packed.join(chunks.select("row", "ids"), "row")
    return packed.drop("row").withColumnRenamed("id", id_column)


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Concatenate chunks packed ``with_ids`` into one row per ``sequence_id``, with ``ids`` and ``boundaries``."""
    grouped = chunks.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    )
    return grouped.select(
        "sequence_id",
        flatten("parts.ids").alias("ids"),
        col("parts.offset").alias("boundaries"),
    )


def pack_best_fit(
    lengths: Sequence[int], limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks of the given lengths in input order, returning each chunk's sequence index and offset."""
    capacities = np.array(limits.capacities)[:, None]
    weights = np.array(limits.weights) / capacities[:, 0].astype(float) ** 2
    residuals = np.repeat(capacities, len(lengths), axis=1)
    sequence_indices, offsets = np.zeros((2, len(lengths)), np.int64)
    num_sequences = 0
    for chunk_index, length in enumerate(lengths):
        demand = np.array([[length], [1], [length * length]])
        candidates = np.flatnonzero(residuals[0, :num_sequences] >= length)
        remaining = residuals.take(candidates, axis=1) - demand
        norms = np.where(
            remaining.min(axis=0) >= 0,
            weights @ np.square(remaining, dtype=float),
            np.inf,
        )
        if len(candidates) and norms[best := norms.argmin()] < np.inf:
            target = candidates[best]
        else:
            target = num_sequences
            num_sequences = num_sequences + 1
        sequence_indices[chunk_index], offsets[chunk_index] = (
            target,
            limits.tokens - residuals[0, target],
        )
        residuals[:, target] -= demand[:, 0]
    return sequence_indices, offsets


def _split_into_chunks(
    documents: DataFrame,
    tokenizer_path: str,
    max_length: int,
    end_id: int,
    with_ids: bool,
) -> DataFrame:
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    fields = {"piece": "int", "start": "long", "length": "long", "ids_crc32": "long"}
    fields |= {"ids": "array<int>"} if with_ids else {}

    def make_chunker():
        encoder = TextEncoder(broadcast_tokenizer.value)

        def tokenize_and_chunk(texts: pa.Array, document_ids: pa.Array):
            ids, offsets = encoder.ids(texts)
            ids, doc_lengths = np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1
            chunk_counts = -(-doc_lengths // max_length)
            doc_indices, chunk_indices = expand_counts(chunk_counts)
            ends = (
                doc_lengths[doc_indices]
                - (chunk_counts[doc_indices] - 1 - chunk_indices) * max_length
            )
            lengths = np.minimum(ends, max_length)
            chunk_offsets = lengths_to_offsets(lengths)
            checksums = [
                zlib.crc32(ids[start:stop])
                for start, stop in zip(chunk_offsets, chunk_offsets[1:])
            ]
            columns = [
                chunk_indices,
                ends - lengths,
                lengths,
                checksums,
                to_list_array(ids, chunk_offsets),
            ][: len(fields)]
            chunks = pa.StructArray.from_arrays(columns, list(fields))
            return _number_occurrences(document_ids.to_pylist()), to_list_array(
                chunks, lengths_to_offsets(chunk_counts)
            )

        return tokenize_and_chunk

    chunk_schema = ", ".join(
        f"{name}: {data_type}" for name, data_type in fields.items()
    )
    output_types = {"copy": "int", "pieces": f"array<struct<{chunk_schema}>>"}
    chunked = map_rows(
        documents,
        ["id"],
        [col("text"), col("id")],
        output_types,
        make_chunker,
        slice_size=4 << 20,
    )
    return chunked.select("id", "copy", inline("pieces"))


def _number_occurrences(values: Sequence) -> list[int]:
    """Return each value's running count. This salts duplicate rows, which would otherwise hash to the same pool."""
    counts, occurrences = Counter(), []
    for value in values:
        counts[value] += 1
        occurrences.append(counts[value])
    return occurrences
