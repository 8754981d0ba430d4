"""Read and write partitioned folders of wide-format price CSV files.

The layout is ``<root>/folder_id=<number>/file_kind=<ohlcv or close>/<any name>.csv``. Each file has
its own schema, so files are read and written as text lines, which lets one job process any number of them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
)
from pyspark.sql.types import DateType, DoubleType, StructField, StructType

from barweave import storage
from barweave.operators.ordering import OrderedGroups
from barweave.operators.wide_prices import FULL_FILE
from barweave.session import SHUFFLE_PARTITIONS
from barweave.sources.tables import PRICE_FILE_LINES

_FILE_KEY = ("folder_id", "file_kind")
_FILE_KEY_SCHEMA = PRICE_FILE_LINES.only(*_FILE_KEY).schema
_TEXT_SCHEMA = f"value string, {_FILE_KEY_SCHEMA}"
_LISTING_SCHEMA = f"path string, modificationTime timestamp, length long, content binary, {_FILE_KEY_SCHEMA}"

# The files are unquoted, so characters that would break a header line are percent-encoded.
_HEADER_ESCAPES = {"%": "%25", ",": "%2C", '"': "%22", "\r": "%0D", "\n": "%0A"}

# Marker file in the root indicating percent-encoded headers. Without it, column names are read literally.
_ESCAPED_MARKER = "_ESCAPED_NAMES"

# These options make the CSV writer emit a single text column verbatim.
_VERBATIM_CSV_OPTIONS = {
    "sep": "\r",
    "escapeQuotes": False,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def escape_name(name: Column) -> Column:
    """Percent-encode a column name for an unquoted header whose fields are trimmed on read."""
    for character, encoded in _HEADER_ESCAPES.items():
        name = replace(name, lit(character), lit(encoded))
    return regexp_replace(name, r"\A | \z", "%20")


def unescape_name(name: Column) -> Column:
    """Decode a column name encoded by :func:`escape_name`."""
    for character, encoded in reversed((_HEADER_ESCAPES | {" ": "%20"}).items()):
        name = replace(name, lit(encoded), lit(character))
    return name


def mark_escaped(spark: SparkSession, root: str) -> None:
    """Write a marker indicating that the headers under ``root`` were encoded with :func:`escape_name`."""
    storage.touch(spark, storage.join(root, _ESCAPED_MARKER))


def is_escaped(spark: SparkSession, root: str) -> bool:
    """Return whether ``root`` contains the marker written by :func:`mark_escaped`."""
    return storage.exists(spark, storage.join(root, _ESCAPED_MARKER))


def write_price_folders(lines: DataFrame, root: str) -> None:
    """Write each file in ``lines`` ordered by ``line_no``, overwriting only the affected partitions.

    Each file has one line per date, and files are distributed across tasks. Spark stages them and commits
    them only when complete, so partial files are never visible.
    """
    spark = lines.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, int(spark.conf.get(SHUFFLE_PARTITIONS))
    )
    sorted_lines = (
        lines.repartition(num_partitions, *_FILE_KEY)
        .sortWithinPartitions(*_FILE_KEY, "line_no")
        .select(*_FILE_KEY, "line")
    )
    writer = sorted_lines.write.mode("overwrite").partitionBy(*_FILE_KEY)
    writer.options(
        partitionOverwriteMode="dynamic", maxRecordsPerFile=0, **_VERBATIM_CSV_OPTIONS
    ).csv(root)


def _has_partition_folders(spark: SparkSession, root: str) -> bool:
    return not root.endswith(".csv") and "/folder_id=" in (
        storage.first_data_file(spark, root) or ""
    )


def list_price_files(spark: SparkSession, root: str) -> DataFrame:
    """List the ``folder_id`` and ``file_kind`` of existing files without opening them."""
    if not _has_partition_folders(spark, root):
        return PRICE_FILE_LINES.only(*_FILE_KEY).create(spark)
    return (
        spark.read.schema(_LISTING_SCHEMA)
        .load(root, "binaryFile")
        .select(*_FILE_KEY)
        .distinct()
    )


def _read_text(spark: SparkSession, root: str) -> DataFrame:
    return (
        spark.read.schema(_TEXT_SCHEMA)
        .text(root, lineSep="\n")
        .withColumnRenamed("value", "line")
    )


def read_unnumbered_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read all files, if any, as unordered rows of ``folder_id``, ``file_kind`` and ``line``."""
    return (
        _read_text(spark, root)
        if _has_partition_folders(spark, root)
        else PRICE_FILE_LINES.create(spark).drop("line_no")
    )


def read_price_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read all files as ``price_file_lines`` rows. Large files are split and read in parallel.

    ``root`` may also be a single CSV file, which is treated as folder 0.
    """
    if _has_partition_folders(spark, root):
        lines = _read_text(spark, root)
    elif root.endswith(".csv") and storage.exists(spark, root):
        lines = spark.read.text(root, lineSep="\n").withColumns(
            {
                "line": col("value"),
                "folder_id": lit(0).cast("long"),
                "file_kind": lit(FULL_FILE),
            }
        )
    else:
        raise FileNotFoundError(
            f"There is no price file at {root}; run the load job first"
        )
    sort_columns = {
        "path": col("_metadata.file_path"),
        "piece": col("_metadata.file_block_start"),
        "place": monotonically_increasing_id(),
    }
    lines_by_file = OrderedGroups.of(
        lines.withColumns(sort_columns), _FILE_KEY, list(sort_columns)
    )
    numbered_lines = lines_by_file.running_sum("line_no", lit(1)).rows
    return numbered_lines.withColumn("line_no", col("line_no") - 1).select(
        *PRICE_FILE_LINES.columns
    )


def read_wide_csv(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the first existing wide CSV in ``paths``, parsing its first column as ``date`` and the rest as doubles.

    Intended for one universe at a time. Use :func:`barweave.operators.reshape.to_long` to unpivot it into bars.
    """
    path = next((path for path in paths if storage.exists(spark, path)), None)
    if path is None:
        raise FileNotFoundError(f"No price file found at {' or '.join(paths)}")
    value_columns = spark.read.csv(path, header=True).columns[1:]
    schema = StructType(
        [
            StructField("date", DateType()),
            *[StructField(name, DoubleType()) for name in value_columns],
        ]
    )
    return spark.read.schema(schema).csv(path, header=True)
