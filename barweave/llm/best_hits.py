"""Top-k inner product search: scan the vectors within each task, then merge the partial results per query."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, posexplode

from barweave.llm.arrays import (
    flag_run_starts,
    flatten_list_array,
    lengths_to_offsets,
    expand_counts,
    to_list_array,
)

HITS_SCHEMA = "query_id long, ids array<long>, scores array<double>"

_VECTOR_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 8192

# Rounding in matrix products varies by position, so they only select candidates, using this relative tolerance.
_ROUNDING_TOLERANCE = 1e-12


class TopKScanner:
    """Accumulates the top-k vectors for each query, block by block, in bounded memory."""

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
    ):
        self._query_ids = query_ids
        self._queries = queries
        self._ids = ids
        self._vectors = vectors
        self._k = k
        self._margins = (
            _ROUNDING_TOLERANCE
            * np.abs(queries).sum(axis=1)
            * np.abs(vectors).max(initial=0)
        )
        self._floors = np.full(len(queries), -np.inf)
        self._shortlist, self._listed = [], 0
        self._best = _select_top_hits(ids[:0], ids[:0], np.empty(0), k)

    def compare(self, query_rows: np.ndarray, vector_rows: np.ndarray) -> None:
        """Score the queries against the vectors at the given row indices and buffer the top-k candidates."""
        # Over-fetch to allow for self-matches and duplicate ids, which are dropped later.
        num_candidates = (
            self._k + 1 + len(vector_rows) - len(np.unique(self._ids[vector_rows]))
        )
        for block in np.array_split(
            query_rows, len(query_rows) // _VECTOR_BATCH_SIZE + 1
        ):
            scores = self._queries[block] @ self._vectors[vector_rows].T
            if num_candidates < len(vector_rows):
                thresholds = (
                    np.partition(scores, -num_candidates)[:, -num_candidates]
                    - self._margins[block]
                )
                self._floors[block] = np.fmax(self._floors[block], thresholds)
            rows, columns = np.nonzero(scores >= self._floors[block, None])
            self._shortlist.append(
                (block[rows], vector_rows[columns], scores[rows, columns])
            )
            self._listed += len(rows)
            if self._listed > 128 * _PAIR_BATCH_SIZE:
                self.hits()

    def hits(self) -> pa.RecordBatch:
        """Rescore buffered candidates with a fixed summation order and return each query's current top-k hits."""
        if self._shortlist:
            query_rows, vector_rows, scores = map(np.concatenate, zip(*self._shortlist))
            is_eligible = (scores >= self._floors[query_rows]) & (
                self._query_ids[query_rows] != self._ids[vector_rows]
            )
            query_rows, vector_rows = query_rows[is_eligible], vector_rows[is_eligible]
            blocks = np.array_split(
                np.arange(len(query_rows)), len(query_rows) // _PAIR_BATCH_SIZE + 1
            )
            scores = [
                (
                    self._queries[query_rows[block]] * self._vectors[vector_rows[block]]
                ).sum(axis=1)
                for block in blocks
            ]
            new_hits = _select_top_hits(
                self._query_ids[query_rows],
                self._ids[vector_rows],
                np.concatenate(scores),
                self._k,
            )
            self._best = merge_hits(
                pa.Table.from_batches([self._best, new_hits]), self._k
            )
            self._shortlist, self._listed = [], 0
        return self._best


def _select_top_hits(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return one row per query, sorted by query id, with its ``k`` highest-scoring distinct ids."""
    order = np.lexsort((-scores, ids, query_ids))
    order = order[flag_run_starts(query_ids[order], ids[order])]
    order = order[np.lexsort((-scores[order], query_ids[order]))]
    counts = np.diff(
        np.flatnonzero(flag_run_starts(query_ids[order])), append=len(order)
    )
    order = order[expand_counts(counts)[1] < k]
    offsets = lengths_to_offsets(np.minimum(counts, k))
    list_columns = {
        "ids": to_list_array(ids[order], offsets),
        "scores": to_list_array(scores[order], offsets),
    }
    return pa.record_batch({"query_id": query_ids[order[offsets[:-1]]]} | list_columns)


def merge_hits(hits: pa.Table, k: int) -> pa.RecordBatch:
    """Merge partial results into a single top-k row per query."""
    ids, counts = flatten_list_array(hits["ids"])
    return _select_top_hits(
        np.repeat(hits["query_id"].to_numpy(), counts),
        ids,
        flatten_list_array(hits["scores"])[0],
        k,
    )


def merged(hits_df: DataFrame, k: int) -> DataFrame:
    """Merge each query's partial results batch by batch, so memory use does not grow with their number."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            merged_hits = merge_hits(
                pa.concat_tables(
                    map(pa.table, [*pending, batch]), promote_options="default"
                ),
                k,
            )
            yield merged_hits.slice(0, len(merged_hits) - 1)
            pending = [merged_hits.slice(len(merged_hits) - 1)]
        yield from pending

    return (
        hits_df.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge_partition, HITS_SCHEMA)
    )


def explode_ranked_hits(hits_df: DataFrame) -> DataFrame:
    """Explode results into one row per hit with ``query_id``, one-based ``rank``, ``id`` and ``score``."""
    exploded_df = hits_df.select(
        "query_id", posexplode(arrays_zip("ids", "scores")).alias("place", "hit")
    )
    hit_columns = col("hit.ids").alias("id"), col("hit.scores").alias("score")
    return exploded_df.select(
        "query_id", (col("place") + 1).alias("rank"), *hit_columns
    )
