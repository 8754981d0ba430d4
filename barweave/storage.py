"""Utilities for Hadoop-compatible file systems and for scratch space on shared storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Spark writes this file last, once everything else in an output folder is complete.
SUCCESS_MARKER = "_SUCCESS"

_GLOB_CHARACTERS = "\\*?[]{}"

# The thread-local property that holds the folder of the innermost scratch scope.
_SCOPE_PROPERTY = "barweave.scratchScope"


def join(folder: str, *parts: str) -> str:
    """Join path components onto a folder, which may be a URI."""
    return "/".join([folder.rstrip("/"), *parts])


def glob_escape(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return "".join(
        f"\\{character}" if character in _GLOB_CHARACTERS else character
        for character in path
    )


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, join(folder, SUCCESS_MARKER))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def remove_owned_folder(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller wrote in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, own_folder)
    fs.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Like :func:`qualify_path`, but with special characters percent-encoded."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def output_folder(spark: SparkSession, output: str, name: str, *inputs: str) -> str:
    """Return a job's output path, raising :class:`FileExistsError` if writing it would overwrite an input."""
    folder = join(output, name)
    for path in inputs:
        if f"{qualify_path(spark, path)}/".startswith(
            f"{qualify_path(spark, folder)}/"
        ):
            raise FileExistsError(
                f"Writing {folder} would replace the input {path}; choose another output location"
            )
    return folder


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under the folder that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, join(glob_escape(folder), pattern))
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the first non-hidden file found at or under the path, or ``None``. Avoids a full listing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        name = entry.getPath().getName()
        child_path = entry.getPath().toString()
        if not name.startswith(("_", ".")) and (
            data_file := (
                child_path if entry.isFile() else first_data_file(spark, child_path)
            )
        ):
            return data_file
    return None


def _remove_at_exit(spark: SparkSession, own_folder: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, own_folder)
    fs.deleteOnExit(hadoop_path)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the shared folder, which is accessible to all executors and survives executor loss.

    It must be configured on a cluster. In local mode, where all tasks share one disk, it defaults to a
    temporary folder that is deleted when the application exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        temp_folder = Path(tempfile.mkdtemp(prefix="barweave-")).as_uri()
        _remove_at_exit(spark, temp_folder)
        sc.setCheckpointDir(temp_folder)
    return folder or sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, with a name prefixed by ``purpose``."""
    return join(shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Zstandard writer without dictionary encoding for doubles: they rarely repeat, so it only slows writes."""
    encoding_options = {
        f"parquet.enable.dictionary#{name}": False
        for name, dtype in rows.dtypes
        if dtype == "double"
    }
    return rows.write.options(compression="zstd", **encoding_options)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize the DataFrame to a scratch table that survives executor loss.

    Downstream reads benefit from column and partition pruning. The table is deleted when the enclosing
    :func:`scratch_scope` exits, or at application exit if there is none.
    """
    return _write_scratch(rows, _new_scratch_folder(rows.sparkSession), partition_by)


def fill_scratch(spark: SparkSession, write: Callable[[str], object]) -> str:
    """Call ``write`` on a new scratch folder and return its path. Cleanup works as in :func:`materialize`."""
    own_folder = _new_scratch_folder(spark)
    write(own_folder)
    _remove_at_exit(spark, own_folder)
    return own_folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in this context on exit. Results must be written before then."""
    sc = spark.sparkContext
    folder = new_folder(spark, "scope")
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    sc.setLocalProperty(_SCOPE_PROPERTY, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
        remove_owned_folder(spark, folder)


def materialize_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, materializing the result of each.

    As soon as a result is written, the previous result and the step's own scratch tables are deleted, so storage
    use does not grow with the number of steps.
    """
    spark, previous_folder = rows.sparkSession, None
    for step in steps:
        folder = _new_scratch_folder(spark)
        with scratch_scope(spark):
            rows = _write_scratch(step(rows), folder)
        if previous_folder:
            remove_owned_folder(spark, previous_folder)
        previous_folder = folder
    return rows


def _new_scratch_folder(spark: SparkSession) -> str:
    scope = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    return join(scope, uuid.uuid4().hex) if scope else new_folder(spark, "scratch")


def _write_scratch(
    rows: DataFrame, own_folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    spark = rows.sparkSession
    parquet_writer(rows).partitionBy(*partition_by).parquet(own_folder)
    _remove_at_exit(spark, own_folder)
    return spark.read.schema(rows.schema).parquet(own_folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame. Unlike :func:`materialize`, this preserves partitioning and ordering."""
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()
