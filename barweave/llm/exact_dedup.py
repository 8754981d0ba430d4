"""Exact document deduplication, ignoring whitespace, using an extendible hash index in shared storage.

1. A first pass sums text sizes by hash key, and the directory is doubled until no bucket exceeds its capacity.
2. Each text is shuffled to the task that handles its bucket's key range. The task compares the bytes of texts
   that share a key, resolves hash collisions by chaining, and writes its buckets to shared storage.
3. A duplicate group larger than a bucket is distributed across overflow pages. Each page emits one representative
   per distinct text, and these are compared in the same way, a few dozen pages at a time.

Hashes are used only for partitioning; equality is always checked on the bytes. The implementation uses only Spark
SQL functions, and a text is shuffled once.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    dense_rank,
    first,
    floor,
    isnull,
    length,
    lit,
    replace,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    when,
)

from barweave.llm.frames import named, row_key, unique_column_name, materialize
from barweave.llm.hash_directory import KEY_BITS, Directory, hash_key

WHITESPACE = " \t\n\v\f\r"

# Per-record overhead, so that empty texts also count toward page size.
_RECORD_BYTES = 100

_PAGE_KEY = ("bucket", "page")
_PAGE_BATCH_SIZE = 64


@dataclass(frozen=True)
class TextIndex:
    """The materialized hash directory and buckets of a corpus.

    ``entries`` has one row per document: its ``row`` key, ``bucket``, hash ``key``, chain position (``link``) and
    ``text_sha256``, plus the ``keep_id``, ``group_size`` and ``kept`` columns of :func:`find_exact_duplicates`.
    """

    directory: Directory
    entries: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        ignored: str = WHITESPACE,
        bucket_bytes: int = 8 << 20,
        key_bits: int = KEY_BITS,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> "TextIndex":
        """Index all documents. ``bucket_bytes`` and ``key_bits`` affect only the layout, not which texts match."""
        if bucket_bytes < 1 or not 1 <= key_bits <= KEY_BITS:
            raise ValueError(f"A bucket needs room, and a key has 1 to {KEY_BITS} bits")
        text = coalesce(named(text_column).cast("string"), lit(""))
        records_df = documents.select(
            row_key(id_column, text_column).alias("row"),
            length(text).alias("characters"),
            _remove_characters(text, ignored).cast("binary").alias("text"),
        ).withColumn("key", hash_key(col("text"), key_bits))
        sizes_df = records_df.select(
            "key", (length("text").cast("long") + _RECORD_BYTES).alias("bytes")
        )
        directory = Directory.build(sizes_df, bucket_bytes, key_bits)
        entries_df = _merged(
            materialize(_build_pages(records_df, directory)),
            directory.most_pages,
            directory.owners,
        )
        result_columns = col("claim.id").alias("keep_id"), "group_size", "kept"
        return cls(
            directory,
            entries_df.select(
                "row", "bucket", "key", "link", "text_sha256", *result_columns
            ),
        )


def find_exact_duplicates(
    documents: DataFrame,
    ignored: str = WHITESPACE,
    bucket_bytes: int = 8 << 20,
    key_bits: int = KEY_BITS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they match after removing the ``ignored`` characters; the digest is of this normalized
    form. Each duplicate group keeps the text with the most code points, breaking ties by smallest id.

    Null text is treated as empty, texts are never truncated, and invalid UTF-8 is compared byte for byte. Duplicate
    rows all count, and exactly one row per group is kept even if several share its id. Null ids rank last in ties.
    Other columns are ignored. Empty input returns no rows.
    """
    entries_df = TextIndex.build(
        documents, ignored, bucket_bytes, key_bits, id_column, text_column
    ).entries
    return entries_df.select(
        col("row.id").alias(id_column), "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    documents: DataFrame,
    ignored: str = WHITESPACE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that :func:`find_exact_duplicates` keeps, one per group, with all their columns."""
    entries_df = TextIndex.build(
        documents, ignored, id_column=id_column, text_column=text_column
    ).entries
    join_key = unique_column_name(documents, "row")
    keyed_df = documents.withColumn(
        join_key, row_key(id_column, text_column)
    ).dropDuplicates([join_key])
    deduplicated_df = keyed_df.join(
        entries_df.where("kept").select(col("row").alias(join_key)), join_key, "semi"
    )
    return deduplicated_df.select(*map(named, documents.columns))


def _remove_characters(text: Column, characters: str) -> Column:
    """Remove characters by literal replacement, which unlike a regex works on the raw bytes without decoding."""
    return reduce(lambda acc, character: replace(acc, lit(character)), characters, text)


def _build_pages(records_df: DataFrame, directory: Directory) -> DataFrame:
    """Assign records to pages and flag the duplicates within each page."""
    # Salt with the source partition id so that even identical rows with the same id are spread across pages.
    located_df = directory.locate(
        records_df.withColumn("origin", spark_partition_id()), ["row", "origin"]
    )
    sort_key = struct(
        (-col("characters")).alias("shortness"),
        isnull("row.id").alias("nameless"),
        "row.id",
    )
    candidates_df = located_df.withColumns(
        {"claim": sort_key, "group_size": lit(1)}
    ).drop("characters", "origin")
    return _prune_texts(
        _resolve_hash_chains(candidates_df, directory.owners).withColumn(
            "text_sha256", sha2("text", 256)
        )
    )


def _resolve_hash_chains(records_df: DataFrame, num_partitions: int) -> DataFrame:
    """Within each page, number each key's distinct texts as ``link`` and flag one row per text to keep.

    Every row gets its group's total ``group_size`` and lowest sort key (``claim``). All windows share one sort.
    """
    chain_window = Window.partitionBy(*_PAGE_KEY, "key").orderBy("text")
    group_window = Window.partitionBy(*_PAGE_KEY, "key", "text").orderBy("claim")
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    dedup_columns = {
        "kept": row_number().over(group_window) == 1,
        "claim": first("claim").over(unbounded_window),
        "group_size": F.sum("group_size").over(unbounded_window),
    }
    return (
        records_df.repartition(num_partitions, *_PAGE_KEY)
        .withColumns(dedup_columns)
        .withColumn("link", dense_rank().over(chain_window))
    )


def _prune_texts(pages_df: DataFrame) -> DataFrame:
    """Null out the text, except on representatives that may have a duplicate in another page."""
    return pages_df.withColumn(
        "text", when(col("kept") & (col("pages") > 1), col("text"))
    )


def _merged(pages_df: DataFrame, max_pages: int, num_partitions: int) -> DataFrame:
    """Merge per-page deduplication results into the results that a single page per bucket would produce.

    Each page's representatives are recursively deduplicated in fewer pages, until each bucket has one. The join back
    is not skewed, because page capacity bounds the number of rows per text in a page.
    """
    if max_pages <= 1:
        return pages_df
    has_overflow = col("pages") > 1
    result_columns = ["link", "claim", "group_size"]
    overflow_df = pages_df.where(has_overflow).withColumn(
        "head", struct("key", "page", "link")
    )
    parent_page_columns = {
        "page": floor(col("page") / _PAGE_BATCH_SIZE),
        "pages": ceil(col("pages") / _PAGE_BATCH_SIZE),
    }
    representatives_df = (
        overflow_df.where("kept")
        .withColumns({**parent_page_columns, "row": col("head")})
        .drop("head", "text_sha256")
    )
    merged_df = _merged(
        materialize(
            _prune_texts(_resolve_hash_chains(representatives_df, num_partitions))
        ),
        math.ceil(max_pages / _PAGE_BATCH_SIZE),
        num_partitions,
    )
    results_df = merged_df.select(
        col("row").alias("head"), col("kept").alias("head_kept"), *result_columns
    )
    updated_df = (
        overflow_df.drop(*result_columns)
        .join(results_df, "head")
        .withColumn("kept", col("kept") & col("head_kept"))
    )
    return pages_df.where(~has_overflow).unionByName(
        updated_df.select(*pages_df.columns)
    )
