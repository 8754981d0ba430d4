"""Top-k BM25 search for many query items, using integer scores and blocked dense matrix multiplication.

Items are processed in blocks of bounded size. For each block:

1. A single pass over the corpus materializes each document's length and its term frequencies for the block's terms.
2. Spark aggregates these into corpus statistics, which determine each term's IDF weight.
3. Each task multiplies tiles of item weights by tiles of document impacts, both restricted to the vocabulary of
   the tile's items, and keeps the top k documents per item.
4. Only these local top-k results are shuffled, then merged in two stages.

Texts and posting lists are never shuffled, so frequent terms and duplicate documents do not cause skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    log,
    pmod,
    row_number,
    xxhash64,
)

from barweave.llm.arrays import (
    flag_run_starts,
    flatten_list_array,
    lengths_to_offsets,
    expand_counts,
    to_list_array,
)
from barweave.llm.frames import (
    as_utf8_bytes,
    map_rows,
    named,
    broadcast_model,
    materialize,
    materialize_steps,
)
from barweave.llm.score_tiles import TopKDocuments, Postings, build_item_tiles
from barweave.operators.ordering import OrderedGroups

MAX_IMPACT = 1_000_000

# Maps term bytes to lowercase and separators to 0. All bytes of non-ASCII characters count as term bytes.
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters: term ``saturation`` (k1) in tenths and ``length_weight`` (b) in hundredths."""

    saturation: int = 20
    length_weight: int = 50

    def __post_init__(self):
        if self.saturation < 0 or not 0 <= self.length_weight <= 100:
            raise ValueError(
                "The saturation cannot be negative, and the length weight is 0 to 100"
            )

    def impacts(
        self,
        doc_lengths: np.ndarray,
        doc_indices: np.ndarray,
        term_freqs: np.ndarray,
        corpus_stats: tuple[int, int],
    ) -> np.ndarray:
        """Compute each posting's impact (its saturated, length-normalized term frequency), in millionths."""
        num_docs, total_length = corpus_stats
        # Use Python integers: on a large corpus the product overflows 64 bits, although the quotient fits.
        relative_lengths = np.array(
            [
                self.length_weight * length * num_docs // total_length
                for length in doc_lengths.tolist()
            ],
            np.int64,
        )
        norms = 100 - self.length_weight + relative_lengths
        return (
            1000
            * MAX_IMPACT
            * term_freqs
            // (1000 * term_freqs + self.saturation * norms[doc_indices])
        )


@dataclass(frozen=True)
class TilingConfig:
    """Block and tile sizes. These never affect the result.

    A block holds ``block_bytes`` of items and may exceed that by at most one item. ``items``, ``terms`` and
    ``documents`` cap the dimensions of each matrix multiplication.
    """

    block_bytes: int = 8 << 20
    items: int = 32
    terms: int = 1024
    documents: int = 1024


def search_documents(
    documents: DataFrame,
    items: DataFrame,
    k: int = 50,
    ranking: BM25Params = BM25Params(),
    tiling: TilingConfig = TilingConfig(),
    id_column: str = "doc_id",
    item_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each item's top ``k`` documents scoring above 0: item id, 1-based ``rank``, document id and ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A term's weight is
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``, where N is the number of documents with at least one term and df is
    the term's document frequency. The score is the sum of weight times impact over the item's distinct terms. Ties
    are broken by ascending document id.

    Null and empty texts have no terms and never match. Texts are never truncated. Documents are not deduplicated:
    each row is counted and ranked independently. A document with a null id contributes to the statistics but is
    never returned. Items are deduplicated by id, including null, keeping the lexicographically greatest text. Other
    columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("A search returns at least one document per item")
    texts = documents.select(
        named(id_column).cast("long").alias("id"),
        as_utf8_bytes(text_column).alias("text"),
    )
    unique_items = items.groupBy(named(item_column).alias("item")).agg(
        F.max(as_utf8_bytes(text_column)).alias("text")
    )
    searches = (
        partial(_search_block, block, k, ranking, tiling)
        for block in _split_into_blocks(unique_items, tiling.block_bytes, k)
    )
    hits = reduce(
        DataFrame.union, [materialize_steps(texts, [search]) for search in searches]
    )
    return hits.toDF(item_column, "rank", id_column, "score")


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize UTF-8 texts, returning a flat array of terms and the number of terms in each text."""
    texts = texts.to_pylist()
    normalized = np.frombuffer(
        b" ".join([b"", *texts, b""]).translate(_TERM_TRANSLATION_TABLE), np.uint8
    )
    is_term_byte = normalized != 0
    starts, ends = np.flatnonzero(flag_run_starts(is_term_byte))[1:].reshape(-1, 2).T
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(normalized[is_term_byte]),
    ]
    text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers), np.diff(
        np.searchsorted(starts, text_offsets)
    )


def _split_into_blocks(
    items: DataFrame, block_bytes: int, k: int
) -> Iterator[DataFrame]:
    """Yield one or more blocks of items, each of about ``block_bytes`` at most.

    An item's size is its text length plus one byte per hit, so empty items also count toward the limit.
    """
    items = materialize(items.withColumn("bytes", F.length("text").cast("long") + k))
    if (items.agg(F.sum("bytes")).first()[0] or 0) <= block_bytes:
        yield items
        return
    blocked_items = (
        OrderedGroups.of(items, [], ["item"]).running_sum("reached", col("bytes")).rows
    )
    blocked_items = materialize(
        blocked_items.withColumn(
            "block", floor((col("reached") - col("bytes")) / block_bytes)
        )
    )
    for (block,) in blocked_items.select("block").distinct().toLocalIterator():
        yield blocked_items.where(col("block") == block)


def _search_block(
    block: DataFrame,
    k: int,
    ranking: BM25Params,
    tiling: TilingConfig,
    texts: DataFrame,
) -> DataFrame:
    spark = texts.sparkSession
    items = block.select("item", "text").toArrow()
    item_terms, item_lengths = split_terms(items["text"])
    vocabulary = item_terms.unique()
    bags_of_words = materialize(_build_bags_of_words(texts, vocabulary))
    num_docs, total_length = bags_of_words.agg(count("*"), F.sum("length")).first()

    item_term_ids, terms_per_item = flatten_list_array(
        _count_terms(item_terms, item_lengths, vocabulary)[0]
    )
    weights = _compute_term_weights(bags_of_words, num_docs, len(vocabulary))[
        item_term_ids
    ]
    tiles = build_item_tiles(
        terms_per_item, item_term_ids, weights, MAX_IMPACT, tiling.items, tiling.terms
    )
    broadcast_items = broadcast_model(spark, (tiles, items["item"].combine_chunks()))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles, item_ids = broadcast_items.value
        top_k = TopKDocuments(len(item_ids), k)
        for batch in batches:
            for chunk in pa.table(batch).to_batches(tiling.documents):
                (term_ids, terms_per_doc), (term_freqs, _) = flatten_list_array(
                    chunk["terms"]
                ), flatten_list_array(chunk["counts"])
                doc_indices = expand_counts(terms_per_doc)[0]
                impacts = ranking.impacts(
                    chunk["length"].to_numpy(),
                    doc_indices,
                    term_freqs.astype(np.int64),
                    (num_docs, total_length),
                )
                postings = Postings.of(doc_indices, term_ids, impacts)
                doc_ids = chunk["id"].to_numpy()
                for tile in tiles:
                    top_k.offer(tile.first, tile.scores(postings, len(chunk)), doc_ids)
        item_indices, doc_ids, scores = top_k.hits()
        yield pa.record_batch(
            {"item": item_ids.take(item_indices), "id": doc_ids, "score": scores}
        )

    schema = f"{block.select('item').schema.toDDL()}, id long, score long"
    local_hits = bags_of_words.where(isnotnull("id")).mapInArrow(
        score_partition, schema
    )
    # Every task emits k documents per item, so reduce them per shard before the final top-k merge.
    shard = pmod(xxhash64("id"), lit(math.isqrt(num_docs // tiling.documents) + 1))
    return _best(_best(local_hits.withColumn("shard", shard), k, "shard"), k).select(
        "item", "rank", "id", "score"
    )


def _build_bags_of_words(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return the ``length``, in-vocabulary ``terms`` and their ``counts`` for each document with at least one term."""
    broadcast_vocabulary = broadcast_model(texts.sparkSession, vocabulary)

    def vectorize(texts: pa.Array):
        terms, lengths = split_terms(texts)
        return lengths, *_count_terms(terms, lengths, broadcast_vocabulary.value)

    output_types = {"length": "long", "terms": "array<int>", "counts": "array<int>"}
    return map_rows(
        texts, ["id"], [col("text")], output_types, lambda: vectorize, 4 << 20
    ).where(col("length") > 0)


def _count_terms(
    terms: pa.Array, lengths: np.ndarray, vocabulary: pa.Array
) -> tuple[pa.Array, pa.Array]:
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    text_indices = np.repeat(np.arange(len(lengths)), lengths)
    packed_keys, counts = np.unique(
        (text_indices << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    offsets = np.searchsorted(packed_keys >> 32, np.arange(len(lengths) + 1))
    return to_list_array(packed_keys.astype(np.int32), offsets), to_list_array(
        counts, offsets
    )


def _compute_term_weights(
    bags_of_words: DataFrame, num_docs: int, vocab_size: int
) -> np.ndarray:
    """Return the IDF weight of each vocabulary term, or 0 for terms that appear in no document."""
    doc_freqs = (
        bags_of_words.select(explode("terms").alias("term")).groupBy("term").count()
    )
    idf_table = doc_freqs.select(
        "term", floor(1000 * log((2 * num_docs + 2) / (2 * col("count") + 1)))
    ).toArrow()
    weights = np.zeros(vocab_size, np.int64)
    weights[idf_table.column(0).to_numpy()] = idf_table.column(1).to_numpy()
    return weights


def _best(hits: DataFrame, k: int, *partition_columns: str) -> DataFrame:
    window = Window.partitionBy("item", *partition_columns).orderBy(desc("score"), "id")
    return hits.withColumn("rank", row_number().over(window)).where(col("rank") <= k)
