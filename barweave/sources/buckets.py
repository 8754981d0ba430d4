"""Bucketed Parquet tables that store each series in one file, sorted by date, for shuffle-free reads.

Spark keeps bucketing metadata only in its catalog, which may not outlive the application. The bucket spec is therefore
saved in a marker file next to the data, and a temporary catalog entry is created to plan each read or write.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from barweave import storage
from barweave.sources.tables import Table

_LAYOUT_PREFIX = "_BUCKETS-"
_MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"

# About 200 MB of feature panel data.
_ROWS_PER_BUCKET = 1_000_000


class Buckets(NamedTuple):
    """A table's bucket spec: the bucket count and the columns that identify a series."""

    count: int
    by: Sequence[str]

    @classmethod
    def for_rows(
        cls, spark: SparkSession, row_count: int, by: Sequence[str]
    ) -> "Buckets":
        """Choose a bucket count for ``row_count`` rows: at least one per core, capped at Spark's limit."""
        target_buckets = max(
            math.ceil(row_count / _ROWS_PER_BUCKET),
            spark.sparkContext.defaultParallelism,
        )
        return cls(min(target_buckets, int(spark.conf.get(_MAX_BUCKETS_SETTING))), by)

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Buckets | None":
        """Return the bucket spec that :func:`write_bucketed` saved at ``path``, or ``None`` if there is none."""
        for marker in storage.find(spark, path, f"{_LAYOUT_PREFIX}*"):
            count, *bucket_columns = marker.rpartition(_LAYOUT_PREFIX)[2].split("-")
            return cls(int(count), bucket_columns)
        return None


def write_bucketed(
    df: DataFrame, path: str, buckets: Buckets, in_place: bool = False
) -> None:
    """Overwrite the table at ``path`` with one file per bucket. Input with matching partitioning is not shuffled.

    Spark loses partitioning information after a Python stage or a scratch table. Set ``in_place`` to assume the input
    is already partitioned by bucket; if it is not, the table is still correct but has multiple files per bucket.
    """
    spark = df.sparkSession
    writer = storage.parquet_writer(
        df if in_place else df.repartition(buckets.count, *buckets.by)
    )
    with _temp_table_name(spark) as table_name:
        bucketed_writer = writer.bucketBy(buckets.count, *buckets.by).sortBy(
            *buckets.by, "date"
        )
        bucketed_writer.saveAsTable(
            table_name, "parquet", "overwrite", path=storage.qualify_path(spark, path)
        )
    if storage.first_data_file(spark, path):
        storage.touch(
            spark,
            storage.join(
                path, _LAYOUT_PREFIX + "-".join([str(buckets.count), *buckets.by])
            ),
        )
    else:
        # Empty input produces no bucket files, so write an empty Parquet file to preserve the schema.
        df.limit(0).write.parquet(path, mode="overwrite")


def materialize_bucketed(
    df: DataFrame, buckets: Buckets, in_place: bool = False
) -> DataFrame:
    """Materialize ``df`` as a bucketed scratch table for repeated per-series reads without a shuffle."""
    scratch_dir = storage.fill_scratch(
        df.sparkSession, lambda path: write_bucketed(df, path, buckets, in_place)
    )
    return read_parquet(df.sparkSession, Table("scratch", dict(df.dtypes)), scratch_dir)


def read_parquet(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read a Parquet table's declared columns, using its bucketing if they include the bucket columns and ``date``."""
    buckets = Buckets.at(spark, path)
    if buckets is None or not {*buckets.by, "date"} <= table.columns.keys():
        return table.read_unchecked(spark, path)
    bucket_columns = ", ".join(buckets.by)
    location = (
        storage.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temp_table_name(spark) as table_name:
        bucket_clause = f"CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}, date) INTO {buckets.count} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({table.schema}) USING parquet {bucket_clause} LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop its catalog entry on exit, leaving the data files intact."""
    table_name = f"barweave_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
