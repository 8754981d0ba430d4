"""Detect near-duplicate documents by joining on single-wildcard variants of their SimHash fingerprint segments.

When two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, some segment differs in
at most one bit. Masking each bit of each segment in turn therefore gives them a common signature, and an equi-join
followed by a bit count finds every pair. Fingerprints are deduplicated first, so a group of copies costs one row.

Oversized buckets are split before the self-join. The bits that still vary among their members are segmented in the
same way until every bucket is small, so every pair is verified regardless of corpus or cluster size.
"""

from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    lpad,
    sequence,
    shiftright,
    size,
    when,
    xxhash64,
)

from barweave.llm.components import assign_component_ids
from barweave.llm.frames import (
    as_utf8_bytes,
    salted_lookup_join,
    map_rows,
    named,
    row_key,
    unique_column_name,
    materialize,
)
from barweave.session import SHUFFLE_PARTITIONS

FINGERPRINT_BITS = 64
HASH_SEED = 42
MAX_HAMMING_DISTANCE = 4

_SHINGLE_BATCH_SIZE = 65_535
_BIT_MASKS = 1 << np.arange(FINGERPRINT_BITS, dtype=np.int64)


def cluster_by_simhash(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 32,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, hex ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are connected when their fingerprints differ in at most ``max_distance`` bits. ``bucket_size`` limits
    the size of the signature buckets that are self-joined; it affects only the query plan, not the result.

    A null, empty or blank text has fingerprint zero and is matched like any other, and texts are never truncated.
    Rows with a duplicate or null id are each clustered by their own text. Null ids are skipped when labeling a
    cluster, so a cluster with only null ids has a null ``component_id``. Other columns are ignored, and empty input
    produces empty output.
    """
    clusters = _classes(
        documents, shingle_words, max_distance, bucket_size, id_column, text_column
    )
    fingerprint_hex = lower(lpad(F.hex("node"), FINGERPRINT_BITS // 4, "0"))
    return clusters.select(
        col("key.id").alias(id_column),
        fingerprint_hex.alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 32,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`cluster_by_simhash` cluster, preserving all columns.

    If several rows share that document's id and text, only one is kept.
    """
    clusters = _classes(
        documents, shingle_words, max_distance, bucket_size, id_column, text_column
    )
    representative_keys = (
        clusters.where(col("key.id").eqNullSafe(col("component_id")))
        .select("key")
        .distinct()
    )
    key_column = unique_column_name(documents, "key")
    keyed = documents.withColumn(key_column, row_key(id_column, text_column))
    deduplicated = keyed.join(
        materialize(representative_keys).toDF(key_column), key_column, "left_semi"
    ).dropDuplicates([key_column])
    return deduplicated.select(*map(named, documents.columns))


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute a text's signed 64-bit SimHash by a strict bitwise majority vote over its shingles' XXH64 hashes.

    The text is split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle forms one shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1).tobytes(),
        signed=True,
    )


def find_fingerprint_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return all pairs ``a`` < ``b`` of distinct fingerprints (``node``) within ``max_distance``. Pairs may repeat."""
    members = fingerprints.select(
        "node", lit(-1).cast("long").alias("open"), lit(0).cast("long").alias("blanked")
    )
    # Repartition explicitly: each row explodes into dozens of signatures, so this narrow table's size understates the work.
    num_partitions = int(fingerprints.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    pair_dfs = []
    while not (pair_dfs and members.isEmpty()):
        signatures = _generate_signatures(
            members.repartition(num_partitions, F.hash(*members.columns)), max_distance
        )
        candidates = materialize(
            salted_lookup_join(
                signatures,
                materialize(_find_candidate_buckets(signatures)),
                "bucket",
                spread_by="node",
            )
        )
        # A bucket with at most max_distance varying bits has only a few members and needs no splitting.
        is_oversized = (col("size") > bucket_size) & (
            bit_count("varying") > max_distance
        )
        pair_dfs.append(_verify_pairs(candidates.where(~is_oversized), max_distance))
        remaining_bits = col("open").bitwiseAND(col("varying")).alias("open")
        members = candidates.where(is_oversized).select(
            "node", remaining_bits, "blanked"
        )
    return reduce(DataFrame.unionByName, pair_dfs)


def _classes(
    documents, shingle_words, max_distance, bucket_size, id_column, text_column
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"Shingles need at least one word, and the distance must be 0 to {MAX_HAMMING_DISTANCE} bits"
        )

    def compute_fingerprints(texts: pa.Array):
        return [[compute_simhash(text, shingle_words) for text in texts.to_pylist()]]

    texts = documents.select(
        row_key(id_column, text_column).alias("key"),
        as_utf8_bytes(text_column).alias("text"),
    )
    fingerprints = materialize(
        map_rows(
            texts,
            ["key"],
            [col("text")],
            {"node": "long"},
            lambda: compute_fingerprints,
        )
    )
    nodes = fingerprints.groupBy("node").agg(F.min("key.id").alias("first_id"))
    edges = find_fingerprint_pairs(nodes.select("node"), max_distance, bucket_size)
    return salted_lookup_join(
        fingerprints,
        materialize(assign_component_ids(nodes, edges)),
        "node",
        spread_by="key",
    )


def _generate_signatures(members: DataFrame, max_distance: int) -> DataFrame:
    """Generate a ``bucket`` for each segment of a member's ``open`` bits, unmasked and with each bit masked in turn.

    A bucket covers the pairs that differ in all its ``blanked`` bits, so each masked bit uses one bit of the distance
    budget. A pair only needs to be found through its first segment that differs in at most one bit, so a segment
    gets no wildcards if two differences in each earlier segment would exhaust the budget.
    """
    remaining_distance = max_distance - bit_count("blanked")
    segment = col("segment")
    last_segment = shiftright(remaining_distance, 1)
    open_bits = F.filter(lit(_BIT_MASKS), lambda bit: bit.bitwiseAND(col("open")) != 0)
    segments = members.withColumn("bits", open_bits).withColumn(
        "segment", explode(sequence(lit(0), last_segment))
    )
    start, end = (
        (boundary * size("bits") / (last_segment + 1)).cast("int")
        for boundary in (segment, segment + 1)
    )
    segments = segments.withColumn("bits", F.slice("bits", start + 1, end - start))
    segments = segments.withColumn(
        "open", aggregate("bits", col("open"), lambda acc, bit: acc.bitwiseXOR(bit))
    )

    wildcards = when(remaining_distance > 2 * segment, col("bits")).otherwise(array())
    variants = segments.withColumn(
        "wildcard", explode(concat(array(lit(0).cast("long")), wildcards))
    )
    variants = variants.select(
        "node", "open", col("blanked").bitwiseOR(col("wildcard")).alias("blanked")
    )
    fixed_bits = col("node").bitwiseAND(
        bitwise_not(col("open").bitwiseOR(col("blanked")))
    )
    return variants.withColumn("bucket", xxhash64("open", "blanked", fixed_bits))


def _find_candidate_buckets(signatures: DataFrame) -> DataFrame:
    """Return the buckets that may contain a pair, with their ``size`` and the bits ``varying`` among their members."""
    varying_bits = bit_or("node").bitwiseXOR(bit_and("node"))
    constant_masked_bits = bit_and("blanked").bitwiseAND(bitwise_not(varying_bits))
    buckets = (
        signatures.groupBy("bucket")
        .agg(count("*"), varying_bits, constant_masked_bits)
        .toDF("bucket", "size", "varying", "unmet")
    )
    return buckets.where((col("varying") != 0) & (col("unmet") == 0)).drop("unmet")


def _verify_pairs(members: DataFrame, max_distance: int) -> DataFrame:
    left = members.select("bucket", "blanked", col("node").alias("a"))
    pairs = left.join(members.select("bucket", col("node").alias("b")), "bucket").where(
        col("a") < col("b")
    )
    differing_bits = col("a").bitwiseXOR(col("b"))
    all_masked_bits_differ = differing_bits.bitwiseAND(col("blanked")) == col("blanked")
    return pairs.where(
        all_masked_bits_differ & (bit_count(differing_bits) <= max_distance)
    ).select("a", "b")
