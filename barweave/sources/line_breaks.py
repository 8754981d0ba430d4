"""Detect CSV files with line breaks inside quoted fields. Only these files cannot be split across read tasks."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    lit,
    regexp_count,
    regexp_extract,
    spark_partition_id,
    when,
)

from barweave import storage

# Spark part file names contain the writing task's partition ID and the write job's UUID.
_PART_FILE_PATTERN = r"part-(\d+)-([0-9a-f-]{36})"

_WATCHED_PREFIX = "_WATCHED-"
_MULTILINE_PREFIX = "_MULTILINE-"

# Above this number of multiline files, treat every file in the table as multiline.
_MAX_LISTED_FILES = 10_000


@contextmanager
def noting_line_breaks(rows: DataFrame, path: str) -> Iterator[DataFrame]:
    """Yield an observed DataFrame to write to ``path``, then add marker files for the partitions with line breaks."""
    spark = rows.sparkSession
    observation = Observation()
    combined_text = concat_ws(
        "",
        *(
            rows[index]
            for index, (_, dtype) in enumerate(rows.dtypes)
            if dtype == "string"
        ),
    )
    flagged_df = rows.withColumn(
        "_task",
        when(
            combined_text.contains("\n") | combined_text.contains("\r"),
            spark_partition_id(),
        ),
    )
    yield flagged_df.observe(observation, collect_set("_task").alias("tasks")).drop(
        "_task"
    )

    data_file = storage.first_data_file(spark, path)
    # Spark may optimize away the observation if the plan produces no rows.
    if (
        data_file
        and not spark.read.csv(path, "first_cell string", header=True).isEmpty()
    ):
        write_id = re.search(_PART_FILE_PATTERN, data_file.rpartition("/")[2])[2]
        for marker in [
            *(
                f"{_MULTILINE_PREFIX}{partition_id}"
                for partition_id in observation.get["tasks"]
            ),
            f"{_WATCHED_PREFIX}{write_id}",
        ]:
            storage.touch(spark, storage.join(path, marker))


def multiline_files(spark: SparkSession, path: str) -> Column | None:
    """Return a file metadata predicate matching files with multiline fields, or ``None`` if there are none.

    Files written under :func:`noting_line_breaks` are classified from their markers without being opened. All other
    files are scanned for lines with unbalanced quotes.
    """
    file_name = col("_metadata.file_name")
    file_path = col("_metadata.file_path")
    is_observed = regexp_extract(file_name, _PART_FILE_PATTERN, 2).isin(
        _list_marker_suffixes(spark, path, _WATCHED_PREFIX)
    )
    quoted_lines = spark.read.text(path).where(
        ~is_observed & col("value").contains('"')
    )
    unbalanced_files = (
        quoted_lines.where(regexp_count("value", lit('"')) % 2 == 1)
        .select(file_path)
        .distinct()
    )
    multiline_paths = [row[0] for row in unbalanced_files.take(_MAX_LISTED_FILES + 1)]
    if len(multiline_paths) > _MAX_LISTED_FILES:
        return lit(True)
    partition_ids = list(
        map(int, _list_marker_suffixes(spark, path, _MULTILINE_PREFIX))
    )
    has_multiline_marker = is_observed & regexp_extract(
        file_name, _PART_FILE_PATTERN, 1
    ).try_cast("int").isin(partition_ids)
    return (
        file_path.isin(multiline_paths) | has_multiline_marker
        if multiline_paths or partition_ids
        else None
    )


def _list_marker_suffixes(spark: SparkSession, path: str, prefix: str) -> list[str]:
    return [
        marker.rpartition(prefix)[2]
        for marker in storage.find(spark, path, f"{prefix}*")
    ]
