"""Near-duplicate vector detection using random-hyperplane LSH, exact cosine similarity and connected components.

Two vectors fall on the same side of a random hyperplane with a probability that depends only on their angle
(Charikar, "Similarity estimation techniques from rounding algorithms", 2002). Each hash table buckets the
vectors by a few such sign bits, and similarities within a bucket are computed exactly, as matrix products.

Identical vectors are deduplicated first and weighted by their count. Large buckets are split into slices, and each
pair of slices forms a tile of bounded size. Only a 32-byte sketch is shuffled to every table, regardless of the
vector's dimension; the full vector is joined only to tiles where its sketch is close to another. Each tile skips
pairs that also collide in an earlier table, and returns edge counts and a spanning forest instead of the pairs.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from barweave.llm.arrays import to_list_array
from barweave.llm.components import find_local_roots, assign_component_ids
from barweave.llm.frames import salted_lookup_join, map_rows, materialize
from barweave.llm.vectors import to_matrix, normalize_rows, select_vectors

SKETCH_BITS = 256

_BUCKET_KEY = ["dimension", "table", "code"]
_TILE_KEY = [*_BUCKET_KEY, "low", "high"]

# Fraction of the false-negative budget allocated to the sketch filter; the rest goes to the hash tables.
_SKETCH_MISS_FRACTION = 0.01

# Target number of unrelated vectors per bucket. Hash codes get longer as the corpus grows to maintain it.
_BUCKET_SIZE = 256
_MIN_BITS = 8


@dataclass(frozen=True)
class SignHash:
    """Random-hyperplane locality-sensitive hashing (LSH) with multiple hash tables."""

    tables: int
    bits: int
    seed: int = 0

    @classmethod
    def sized_for(
        cls, num_vectors: int, threshold: float, miss_probability: float, seed: int = 0
    ) -> "SignHash":
        """Create a hasher with enough tables to miss a pair at the threshold with at most ``miss_probability``."""
        bits = max(math.ceil(math.log2(max(num_vectors, 1) / _BUCKET_SIZE)), _MIN_BITS)
        collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            math.ceil(math.log(miss_probability) / math.log1p(-collision_prob)),
            bits,
            seed,
        )

    def planes(self, dimension: int) -> np.ndarray:
        """Return the hyperplane normals as integer-valued columns, ordered by table."""
        return np.rint(
            np.random.default_rng(self.seed)
            .normal(size=(self.tables * self.bits, dimension))
            .T
            * 2**12
        )

    def codes(self, unit_vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        """Return each unit vector's hash code per table. Integer sums are exact, so signs match across machines."""
        signs = np.rint(unit_vectors * 2**24) @ planes > 0
        return signs.reshape(len(unit_vectors), -1, self.bits) @ (
            1 << np.arange(self.bits)
        )


def compute_hamming_radius(threshold: float, miss_probability: float) -> int:
    """Return the sketch Hamming distance that a pair at the threshold exceeds with at most ``miss_probability``."""
    flip_prob = math.acos(threshold) / math.pi
    radius = SKETCH_BITS + 1
    tail_prob = 0.0
    while tail_prob <= miss_probability:
        radius -= 1
        tail_prob += (
            math.comb(SKETCH_BITS, radius)
            * flip_prob**radius
            * (1 - flip_prob) ** (SKETCH_BITS - radius)
        )
    return radius


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    miss_probability: float = 1e-4,
    slice_size: int = 1024,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicates, returning one row per vector with its id, ``n_links``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` marks the rows with that id.
    Vectors are linked if their double-precision cosine similarity is at least ``threshold``. There are no false
    positives; a pair at the threshold is missed with at most ``miss_probability``, and closer pairs far less often.

    Null, empty and zero vectors, and those with null or non-finite elements, are never linked, nor are vectors of
    different dimensions. Identical vectors are linked, and each duplicate row counts as a link and gets a result.
    A null id never identifies a component and is never kept. Other columns are ignored. Empty input returns no rows.
    """
    if not (0 < threshold < 1 and 0 < miss_probability < 1):
        raise ValueError(
            "The threshold and the miss probability must lie strictly between 0 and 1"
        )
    vectors_df = select_vectors(embeddings, id_column, vector_column)
    digest = struct(
        *(xxhash64(lit(half), "vector").alias(half) for half in ("upper", "lower"))
    )
    valid_df = vectors_df.where(col("vector").isNotNull()).withColumn("digest", digest)
    distinct_df = valid_df.groupBy("digest", "vector").agg(
        F.min("id").alias("first_id"), count("*").alias("copies")
    )
    distinct_df = materialize(
        distinct_df.withColumn("node", monotonically_increasing_id())
    )

    hasher = SignHash.sized_for(
        distinct_df.count(),
        threshold,
        miss_probability * (1 - _SKETCH_MISS_FRACTION),
        seed,
    )
    radius = compute_hamming_radius(threshold, miss_probability * _SKETCH_MISS_FRACTION)
    candidates_df = materialize(
        _filter_tile_candidates(_assign_tiles(distinct_df, hasher, slice_size), radius)
    )
    matches_df = materialize(
        _verify_tiles(
            candidates_df.join(distinct_df.select("node", "copies", "vector"), "node"),
            hasher,
            threshold,
        )
    )
    components_df = assign_component_ids(
        distinct_df, matches_df.select(col("node").alias("a"), col("root").alias("b"))
    )
    components_df = components_df.join(
        matches_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )

    n_links = coalesce("links", lit(0)) + col("copies") - 1
    clustered_df = salted_lookup_join(
        valid_df.drop("vector"), components_df, "digest", spread_by="id"
    )
    clustered_df = clustered_df.select("id", n_links.alias("n_links"), "component_id")
    invalid_df = vectors_df.where(col("vector").isNull()).select(
        "id", lit(0), col("id").alias("component_id")
    )
    is_representative = coalesce(col("id") == col("component_id"), lit(False))
    return (
        clustered_df.union(invalid_df)
        .withColumn("kept", is_representative)
        .withColumnRenamed("id", id_column)
    )


def _assign_tiles(
    distinct_df: DataFrame, hasher: SignHash, slice_size: int
) -> DataFrame:
    """Replicate each vector's sketch to its tiles: per table, its own slice paired with every slice of its bucket."""
    sketch_hasher = SignHash(SKETCH_BITS // 8, 8, hasher.seed + 1)

    def hash_vectors(vectors: pa.Array):
        dimensions = vectors.value_lengths().to_numpy()
        codes = np.zeros((len(vectors), hasher.tables), np.int64)
        sketches = np.zeros((len(vectors), sketch_hasher.tables), np.uint8)
        for dimension in np.unique(dimensions):
            mask = dimensions == dimension
            unit_vectors = normalize_rows(to_matrix(vectors.filter(mask)))
            codes[mask] = hasher.codes(unit_vectors, hasher.planes(dimension))
            sketches[mask] = sketch_hasher.codes(
                unit_vectors, sketch_hasher.planes(dimension)
            )
        offsets = np.arange(len(codes) + 1) * hasher.tables
        return (
            dimensions,
            list(map(bytes, sketches)),
            to_list_array(codes.ravel(), offsets),
        )

    outputs = {"dimension": "int", "sketch": "binary", "codes": "array<long>"}
    hashed_df = map_rows(
        distinct_df,
        ["node"],
        [col("vector")],
        outputs,
        lambda: hash_vectors,
        slice_size=1 << 17,
    )
    bucketed_df = hashed_df.select(
        "node", "sketch", "dimension", posexplode("codes").alias("table", "code")
    )

    oversized_df = (
        bucketed_df.groupBy(*_BUCKET_KEY).count().where(col("count") > slice_size)
    )
    slice_counts_df = materialize(
        oversized_df.select(
            *_BUCKET_KEY, ceil(col("count") / slice_size).alias("slices")
        )
    )
    sliced_df = bucketed_df.join(slice_counts_df, _BUCKET_KEY, "left").fillna(
        1, "slices"
    )
    sliced_df = sliced_df.withColumn("slice", pmod(xxhash64("node"), "slices"))
    sliced_df = sliced_df.withColumn(
        "other", explode(sequence(lit(0), col("slices") - 1))
    )
    tile_columns = {"low": least("slice", "other"), "high": greatest("slice", "other")}
    return sliced_df.withColumns(tile_columns).drop("slices", "other")


def _filter_tile_candidates(tiles_df: DataFrame, radius: int) -> DataFrame:
    """Keep the rows whose sketch is within the Hamming radius of another sketch they are paired with in the tile."""

    def filter_tile(key: tuple, tile: pa.Table) -> pa.Table:
        low, high = (part.as_py() for part in key[-2:])
        bits = np.unpackbits(
            np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint8)
        )
        signs = bits.reshape(-1, SKETCH_BITS) * np.float32(2) - 1
        slices = tile["slice"].to_numpy()
        rows = np.flatnonzero(slices == low)
        columns = np.flatnonzero(slices == high)
        is_close = (signs[rows] @ signs[columns].T >= SKETCH_BITS - 2 * radius) & (
            rows[:, None] != columns
        )
        return tile.drop_columns("sketch").take(
            np.union1d(rows[is_close.any(axis=1)], columns[is_close.any(axis=0)])
        )

    return tiles_df.groupBy(*_TILE_KEY).applyInArrow(
        filter_tile, tiles_df.drop("sketch").schema.toNullable()
    )


def _verify_tiles(tiles_df: DataFrame, hasher: SignHash, threshold: float) -> DataFrame:
    """Return each matched ``node`` per tile, with its duplicate-weighted degree (``links``) and local ``root``."""
    planes_cache = {}

    def verify_tile(key: tuple, tile: pa.Table) -> pa.Table:
        dimension, table_idx, _, low, high = (part.as_py() for part in key)
        nodes, weights, slices = (
            tile[name].to_numpy() for name in ("node", "copies", "slice")
        )
        unit_vectors = normalize_rows(to_matrix(tile["vector"]))
        rows = np.flatnonzero(slices == low)
        columns = np.flatnonzero(slices == high)
        if dimension not in planes_cache:
            planes_cache[dimension] = hasher.planes(dimension)
        earlier_codes = (
            hasher.codes(
                unit_vectors, planes_cache[dimension][:, : table_idx * hasher.bits]
            ).T
            if table_idx
            else ()
        )
        rows, columns, is_new = _drop_seen_pairs(
            rows, columns, (rows[:, None] < columns) | (low != high), earlier_codes
        )
        src, dst = np.nonzero(
            is_new & (unit_vectors[rows] @ unit_vectors[columns].T >= threshold)
        )
        src, dst = rows[src], columns[dst]
        degrees = (
            np.bincount(src, weights[dst], len(nodes))
            + np.bincount(dst, weights[src], len(nodes))
        ).astype(np.int64)
        roots = nodes[find_local_roots(len(nodes), src, dst)]
        return pa.table(
            {
                "node": nodes[degrees > 0],
                "links": degrees[degrees > 0],
                "root": roots[degrees > 0],
            }
        )

    return tiles_df.groupBy(*_TILE_KEY).applyInArrow(
        verify_tile, "node long, links long, root long"
    )


def _drop_seen_pairs(
    rows: np.ndarray,
    columns: np.ndarray,
    is_new: np.ndarray,
    earlier_codes: Iterable[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mask out pairs that collide in an earlier hash table, and drop the rows and columns left with no pairs.

    Near-duplicates collide in almost every table, so after the first few tables they need no matrix product.
    """
    for codes in earlier_codes:
        is_new = is_new & (codes[rows, None] != codes[columns])
        row_mask = is_new.any(axis=1)
        column_mask = is_new.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        is_new = is_new[row_mask].compress(column_mask, axis=1)
    return rows, columns, is_new
