"""Exact substring deduplication across documents, using run-length Burrows-Wheeler indexes.

A corpus is too large to index in one task, so it is partitioned such that identical windows share a shard:

1. Documents are hash-partitioned into blocks, and each block reports its distinct anchors. Identical windows have
   identical anchors, so a window whose anchor occurs in only one document cannot be a duplicate.
2. Each shared anchor is assigned one of its documents as owner. Consecutive windows with the same owner form a
   passage, and passages are grouped by owner. This keeps near-duplicates intact and co-located, minimizing index size.
3. Groups too large for a shard are split further, first by anchor and then by the hash of the full window.
4. Each shard builds its index, computes matching statistics and flags the long matches.

Hashes only determine partitioning; matching compares the actual bytes. Identical passages are deduplicated to their
earliest occurrence before each shuffle, so a set of duplicates adds one passage per task instead of one per document.
"""

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from barweave.llm.anchors import Stretches, compute_anchor_spans
from barweave.llm.arrays import (
    flag_run_starts,
    flatten_list_array,
    lengths_to_offsets,
    to_list_array,
)
from barweave.llm.frames import (
    join_results,
    as_utf8_bytes,
    map_rows,
    named,
    row_key,
    slice_batches,
    unique_column_name,
    materialize,
)
from barweave.llm.run_length_index import find_repeated_spans

_RANGES_SCHEMA = "id long, digest long, start long, end long"
_PASSAGES_SCHEMA = f"{_RANGES_SCHEMA}, group long, passage binary"
_RESULT_COLUMNS = {
    "n_bytes": "long",
    "removed": "array<struct<start: long, end: long>>",
    "kept": "binary",
}

# Cap passage length: a shard's longest passage determines the number of sorting and matching steps.
_WINDOWS_PER_PASSAGE = 400


def find_repeated_passages(
    documents: DataFrame,
    min_length: int = 50,
    block_bytes: int = 4 << 20,
    group_bytes: int = 1 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_bytes``, ``removed`` byte ranges and ``kept`` bytes.

    A byte is removed if it lies in a substring of ``min_length`` bytes that also occurs in a document with a smaller
    id. Ranges are maximal, sorted and end-exclusive. Matches are found in the original input and never span documents.
    ``block_bytes`` and ``group_bytes`` control task size and do not affect the result.

    Null text is treated as empty, and text is never truncated. Rows with the same id are not deduplicated against
    each other, and each gets a result. Rows with a null id are excluded from matching. Other columns are ignored,
    and empty input produces empty output.
    """
    duplicates = _find_duplicate_ranges(
        documents, min_length, block_bytes, group_bytes, id_column, text_column
    )
    joined, spans = join_results(documents, row_key(id_column, text_column), duplicates)

    def deduplicate_batch(texts: pa.Array, range_lists: pa.Array):
        texts, removed = texts.to_pylist(), _merge_ranges_per_row(range_lists)
        return (
            [len(text) for text in texts],
            removed,
            list(map(_remove_ranges, texts, removed)),
        )

    return map_rows(
        joined,
        [id_column],
        [as_utf8_bytes(text_column), spans],
        _RESULT_COLUMNS,
        lambda: deduplicate_batch,
    )


def remove_repeated_passages(
    documents: DataFrame,
    min_length: int = 50,
    block_bytes: int = 4 << 20,
    group_bytes: int = 1 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
    indivisible: Sequence[str] = (),
) -> DataFrame:
    """Remove the ranges found by :func:`find_repeated_passages` from each document, preserving all columns.

    Any match of an ``indivisible`` pattern that overlaps a removed range is removed in full, so that no undetectable
    fragment of a secret remains. Partial characters are also removed, so modified texts are valid UTF-8. A document
    is dropped if all its text is removed. Texts with nothing to remove are unchanged, even if null or malformed.
    """
    duplicates = _find_duplicate_ranges(
        documents, min_length, block_bytes, group_bytes, id_column, text_column
    )
    joined, spans = join_results(documents, row_key(id_column, text_column), duplicates)

    def deduplicate_batch(texts: pa.Array, range_lists: pa.Array):
        texts, removed = texts.to_pylist(), _merge_ranges_per_row(range_lists)
        trimmed = [
            _trim_text(text, ranges, indivisible) if ranges else text
            for text, ranges in zip(texts, removed)
        ]
        return [
            [(text, bool(text) or not ranges) for text, ranges in zip(trimmed, removed)]
        ]

    other_cols = [name for name in documents.columns if name != text_column]
    result_col = unique_column_name(documents, "result")
    inputs = [named(text_column).cast("binary"), spans]
    df = map_rows(
        joined,
        other_cols,
        inputs,
        {result_col: "struct<text: binary, stays: boolean>"},
        lambda: deduplicate_batch,
    )
    df = df.where(col(result_col)["stays"]).withColumn(
        text_column, col(result_col)["text"].cast("string")
    )
    return df.select(*map(named, documents.columns))


def _find_duplicate_ranges(
    documents, min_length, block_bytes, group_bytes, id_column, text_column
) -> DataFrame:
    """Return each affected document's ``key`` and its sorted, possibly overlapping duplicate ranges as ``value``."""
    if min_length < 1:
        raise ValueError("A repeat is at least one byte long")
    texts = documents.select(
        row_key(id_column, text_column).alias("key"),
        as_utf8_bytes(text_column).alias("text"),
    )
    texts = texts.select("key.*", "text").where(
        col("id").isNotNull() & (length("text") >= min_length)
    )
    anchor_length = (min_length + 1) // 2

    passages = materialize(
        _find_shared_passages(texts, min_length, anchor_length, block_bytes)
    )
    finalized = []
    for split_length in (anchor_length, min_length):
        group_sizes = passages.groupBy("group").agg(
            F.sum(col("end") - col("start")).alias("bytes")
        )
        oversized = group_sizes.where(
            col("group").isNotNull() & (col("bytes") > group_bytes)
        ).select("group")
        oversized = materialize(oversized)
        if oversized.isEmpty():
            break
        candidates = passages.where(col("group").isNotNull())
        finalized += [
            passages.where(col("group").isNull()),
            candidates.join(oversized, "group", "left_anti"),
        ]
        passages = materialize(
            _split_by_anchor(
                candidates.join(oversized, "group", "left_semi"),
                min_length,
                split_length,
            )
        )
    passages = reduce(DataFrame.unionByName, finalized, passages)

    duplicates = passages.where(col("group").isNull()).drop("group", "passage")
    matches = _match_in_shards(
        passages.where(col("group").isNotNull()), min_length, max(group_bytes // 4, 1)
    )
    ranges = sort_array(collect_set(struct("start", "end")))
    return materialize(
        duplicates.unionByName(matches)
        .groupBy(struct("id", "digest").alias("key"))
        .agg(ranges.alias("value"))
    )


def _find_shared_passages(
    texts: DataFrame, window: int, anchor_length: int, block_bytes: int
) -> DataFrame:
    """Return passages whose anchors occur in more than one document, grouped by anchor owner."""
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    n_blocks = max(
        -(-total_bytes // block_bytes),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    blocks = texts.withColumns(
        {"block": pmod(xxhash64("id", "digest"), lit(n_blocks)), "holder": F.hash("id")}
    )

    def compute_bucketed_spans(texts: Sequence[bytes]) -> Stretches:
        """Label each anchor span with its bucket in the high bits and its hash within the bucket in the low 32 bits."""
        spans = compute_anchor_spans(texts, window, anchor_length)
        return spans._replace(
            label=(spans.label % np.uint64(n_blocks << 32)).view(np.int64)
        )

    def report_anchors(block: pa.Table) -> pa.Table:
        spans = compute_bucketed_spans(block["text"].to_pylist())
        order = np.argsort(spans.label)
        anchors = spans.label[order]
        text_indices = spans.text[order]
        # Report at most two documents per anchor and block, which is enough to show that the anchor is shared.
        distinct = np.flatnonzero(flag_run_starts(anchors, text_indices))
        is_first = flag_run_starts(anchors[distinct])
        reported = distinct[is_first | np.roll(is_first, 1)]
        anchors = anchors[reported]
        id_hashes = block["holder"].to_numpy()[text_indices[reported]]
        bucket_starts = np.flatnonzero(flag_run_starts(anchors >> 32))
        offsets = np.append(bucket_starts, len(anchors))
        keys = {
            "block": np.full(len(bucket_starts), block["block"][0].as_py()),
            "bucket": anchors[bucket_starts] >> 32,
        }
        values = {
            "anchors": to_list_array(anchors.astype(np.int32), offsets),
            "holders": to_list_array(id_hashes, offsets),
        }
        return pa.table(keys | values)

    def extract_passages(block: pa.Table, assignments: pa.Table) -> pa.Table:
        anchors, counts = flatten_list_array(assignments["anchors"])
        shared_anchors = np.repeat(
            assignments["bucket"].to_numpy(), counts
        ) << 32 | anchors.view(np.uint32)
        order = np.argsort(shared_anchors)
        shared_anchors = shared_anchors[order]
        owners = flatten_list_array(assignments["holders"])[0][order]
        texts = block["text"].to_pylist() if len(shared_anchors) else []
        spans = compute_bucketed_spans(texts)
        indices = np.minimum(
            np.searchsorted(shared_anchors, spans.label), len(shared_anchors) - 1
        )
        shared_spans = spans._replace(label=owners[indices]).where(
            shared_anchors[indices] == spans.label
        )
        return pa.table(
            _build_passage_columns(
                block,
                texts,
                np.zeros(len(texts), np.int64),
                shared_spans.merged(),
                window,
            )
        )

    schema = "block long, bucket long, anchors array<int>, holders array<int>"
    reports = blocks.groupBy("block").applyInArrow(report_anchors, schema)
    assignments = reports.groupBy("bucket").applyInArrow(_assign_anchor_owners, schema)
    return (
        blocks.groupBy("block")
        .cogroup(assignments.groupBy("block"))
        .applyInArrow(extract_passages, _PASSAGES_SCHEMA)
    )


def _assign_anchor_owners(reports: pa.Table) -> pa.Table:
    """Keep a bucket's anchors reported more than once, assigning each its smallest document id hash as owner."""
    (anchors, counts), (id_hashes, _) = flatten_list_array(
        reports["anchors"]
    ), flatten_list_array(reports["holders"])
    sorted_keys = np.sort(anchors.astype(np.int64) << 32 | np.arange(len(anchors)))
    is_first = flag_run_starts(sorted_keys >> 32)
    is_shared = ~(is_first & np.roll(is_first, -1))
    indices = sorted_keys[is_shared] & 0xFFFFFFFF
    is_first = is_first[is_shared]
    owners = np.minimum.reduceat(id_hashes[indices], np.flatnonzero(is_first))[
        np.cumsum(is_first) - 1
    ]
    order = np.argsort(indices)
    offsets = np.searchsorted(indices[order], lengths_to_offsets(counts))
    values = {
        "anchors": to_list_array(anchors[indices[order]], offsets),
        "holders": to_list_array(owners[order], offsets),
    }
    return pa.table(
        {"block": reports["block"], "bucket": reports["bucket"]} | values
    ).filter(np.diff(offsets) > 0)


def _split_by_anchor(passages: DataFrame, window: int, anchor_length: int) -> DataFrame:
    """Split passages wherever the anchor changes, using the anchor as the new group key."""

    def split_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 0, (window - anchor_length + 2) << 16):
            texts = batch["passage"].to_pylist()
            spans = compute_anchor_spans(texts, window, anchor_length)
            yield pa.record_batch(
                _build_passage_columns(
                    batch, texts, batch["start"].to_numpy(), spans, window
                )
            )

    return passages.select("passage", "id", "digest", "start").mapInArrow(
        split_passages, _PASSAGES_SCHEMA
    )


def _build_passage_columns(
    rows,
    texts: Sequence[bytes],
    base_offsets: np.ndarray,
    spans: Stretches,
    window: int,
) -> dict:
    """Build passage columns from spans. Duplicates of an earlier document's passage get a null group and passage."""
    spans = spans.at_most(_WINDOWS_PER_PASSAGE)
    bounds = zip(
        spans.text.tolist(), spans.first.tolist(), (spans.stop + window - 1).tolist()
    )
    passages = pa.array(
        [texts[text_index][start:end] for text_index, start, end in bounds], pa.binary()
    )
    ids = rows["id"].to_numpy()
    _, indices, min_ids = _find_first_occurrences(passages, ids[spans.text])
    is_duplicate = min_ids[indices] < ids[spans.text]

    merged = spans._replace(
        label=np.where(is_duplicate, -1, np.arange(len(is_duplicate)))
    ).merged()
    original_indices = pa.array(merged.label, mask=merged.label < 0)
    return {
        "id": ids[merged.text],
        "digest": rows["digest"].to_numpy()[merged.text],
        "start": base_offsets[merged.text] + merged.first,
        "end": base_offsets[merged.text] + merged.stop + window - 1,
        "group": pa.array(spans.label.astype(np.int64)).take(original_indices),
        "passage": passages.take(original_indices),
    }


def _find_first_occurrences(
    passages: pa.Array, ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct passages, each row's dictionary index, and the smallest document id per passage."""
    encoded = passages.dictionary_encode()
    indices = encoded.indices.to_numpy()
    min_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, indices, ids)
    return encoded.dictionary, indices, min_ids


def _match_in_shards(passages: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    total_bytes = passages.agg(F.sum(col("end") - col("start"))).first()[0] or 0

    def match_shard(shard: pa.Table) -> pa.Table:
        ids = shard["id"].to_numpy()
        starts = shard["start"].to_numpy()
        distinct, indices, min_ids = _find_first_occurrences(
            shard["passage"].combine_chunks(), ids
        )
        distinct = distinct.to_pylist()
        repeated_spans = find_repeated_spans(distinct, min_ids, window)
        matches = [
            (row, *span)
            for row, (index, is_duplicate) in enumerate(
                zip(indices.tolist(), (min_ids[indices] < ids).tolist())
            )
            for span in (
                [(0, len(distinct[index]))] if is_duplicate else repeated_spans[index]
            )
        ]
        row, start, end = np.array(matches, np.int64).reshape(-1, 3).T
        keys = {"id": ids[row], "digest": shard["digest"].to_numpy()[row]}
        return pa.table(keys | {"start": starts[row] + start, "end": starts[row] + end})

    shards = passages.withColumn(
        "group", pmod(xxhash64("group"), lit(total_bytes // shard_bytes + 1))
    )
    return shards.groupBy("group").applyInArrow(match_shard, _RANGES_SCHEMA)


def _merge_ranges_per_row(range_lists: pa.Array) -> list[list[tuple[int, int]]]:
    offsets = lengths_to_offsets(
        range_lists.value_lengths().fill_null(0).to_numpy()
    ).tolist()
    ranges = list(
        zip(*(column.to_numpy().tolist() for column in range_lists.flatten().flatten()))
    )
    return [
        _merge_ranges(ranges[start:stop]) for start, stop in zip(offsets, offsets[1:])
    ]


def _trim_text(
    text: bytes, ranges: Sequence[tuple[int, int]], indivisible: Sequence[str]
) -> bytes:
    def overlaps_removed_range(start: int, end: int) -> bool:
        index = bisect_right(ranges, start, key=lambda span: span[1])
        return index < len(ranges) and ranges[index][0] < end

    matches = _merge_ranges(
        match.span()
        for pattern in indivisible
        for match in re.finditer(pattern.encode(), text)
    )
    expanded_ranges = _merge_ranges(
        [*ranges, *(match for match in matches if overlaps_removed_range(*match))]
    )
    return _remove_ranges(text, expanded_ranges).decode(errors="ignore").encode()


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort ranges and merge those that are adjacent or overlapping."""
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _remove_ranges(text: bytes, ranges: Sequence[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in ranges for offset in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
