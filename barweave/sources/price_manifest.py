"""Price folders with a manifest of committed files, which are written, listed and read directly on executors.

Spark's built-in reader and writer list and rename every folder on the driver, which takes hours for a million
watchlists. This module moves that work to executors. Each task writes a hidden temporary file and renames it, so partial
files are never visible and an interruption loses only in-progress files. Readers locate files through the manifest.

Tasks access files through Arrow file systems. If Arrow cannot open the root, Spark's built-in I/O is the fallback.
"""

import io
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, pmod, xxhash64

from barweave import storage
from barweave.session import SHUFFLE_PARTITIONS
from barweave.sources import price_folders
from barweave.sources.editions import Editions
from barweave.sources.tables import PRICE_FILE_LINES, Table

FILE_KEY = ("folder_id", "file_kind")
MANIFEST = Table(
    "_manifest",
    {**PRICE_FILE_LINES.only(*FILE_KEY).columns, "name": "string", "bytes": "bigint"},
)

_BUFFER_BYTES = 4 << 20


@dataclass(frozen=True)
class ManagedFolders:
    """Manifest-backed price folders under a root that executors can access through Arrow."""

    spark: SparkSession
    root: str

    def manifest(self) -> DataFrame | None:
        """Return the latest manifest, or ``None`` if none has been written."""
        version_count = self._editions.count()
        return self._editions.read(version_count - 1) if version_count else None

    def in_place(self, folders: DataFrame) -> DataFrame:
        """List the committed files for each ``folder_id`` in the manifest or in ``folders``.

        Tasks list each folder, so the result reflects manual deletions and files committed by an interrupted run.
        """
        manifest = self.manifest()
        all_folders = (
            folders if manifest is None else folders.union(manifest.select("folder_id"))
        )
        distinct_folders = self._spread(all_folders, "folder_id").distinct()
        return distinct_folders.mapInArrow(
            partial(_list_files, self._uri), MANIFEST.schema
        )

    def record(self, folders: DataFrame) -> DataFrame:
        """Write the :meth:`in_place` listing as a new manifest version and return it."""
        return self._editions.write(
            self._editions.count(), self.in_place(folders).hint("rebalance")
        )

    def write(self, lines: DataFrame) -> None:
        """Write all files in ``lines`` in a single job, each ordered by ``line_no``."""
        sorted_lines = self._spread(lines, *FILE_KEY).sortWithinPartitions(
            *FILE_KEY, "line_no"
        )
        encoded_lines = sorted_lines.select(
            *FILE_KEY, concat("line", lit("\n")).cast("binary").alias("line")
        )
        encoded_lines.mapInArrow(
            partial(_write_files, self._uri), "folder_id bigint"
        ).count()

    def read(self, files: DataFrame) -> DataFrame:
        """Read the given files from the manifest as ``price_file_lines`` rows."""
        schema = Table("lines", {**PRICE_FILE_LINES.columns, "line": "binary"}).schema
        lines = self._spread(files, *FILE_KEY).mapInArrow(
            partial(_read_files, self._uri), schema
        )
        return lines.withColumn("line", col("line").cast("string"))

    @property
    def _editions(self) -> Editions:
        return Editions(self.spark, storage.join(self.root, MANIFEST.name))

    @property
    def _uri(self) -> str:
        return _arrow_uri(self.spark, self.root)

    def _spread(self, df: DataFrame, *by: str) -> DataFrame:
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            int(self.spark.conf.get(SHUFFLE_PARTITIONS)),
        )
        return df.repartition(num_partitions, *by)


@dataclass(frozen=True)
class ListedFolders:
    """Fallback for :class:`ManagedFolders` when only Spark can open the root. Uses file listings instead of a manifest."""

    spark: SparkSession
    root: str
    folders_per_commit: int

    def in_place(self, folders: DataFrame) -> DataFrame:
        """List all committed files under the root, ignoring ``folders``."""
        return price_folders.list_price_files(self.spark, self.root)

    record = in_place

    def write(self, lines: DataFrame) -> None:
        """Materialize ``lines``, then write and commit the files in batches of folders."""
        lines = storage.materialize(lines)
        num_commits = math.ceil(
            lines.select("folder_id").distinct().count() / self.folders_per_commit
        )
        lines = lines.withColumn(
            "commit", pmod(xxhash64("folder_id"), lit(num_commits))
        )
        if num_commits > 1:
            lines = storage.materialize(
                lines.hint("rebalance", "commit"), partition_by=["commit"]
            )
        for commit_id in range(num_commits):
            price_folders.write_price_folders(
                lines.where(col("commit") == commit_id), self.root
            )

    def read(self, files: DataFrame) -> DataFrame:
        """Read the lines of the given files, without line numbers."""
        return price_folders.read_unnumbered_lines(self.spark, self.root).join(
            files, list(FILE_KEY), "semi"
        )


def tasks_can_open(spark: SparkSession, root: str) -> bool:
    """Return whether ``root`` is an existing directory on a file system that Arrow can access."""
    try:
        file_system, base_path = fs.FileSystem.from_uri(_arrow_uri(spark, root))
        return file_system.get_file_info(base_path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def read_manifest_files(spark: SparkSession, root: str) -> DataFrame | None:
    """Read the lines of all files in the manifest. Return ``None`` if it is missing or Arrow cannot open ``root``."""
    folders = ManagedFolders(spark, root)
    manifest = folders.manifest()
    return (
        folders.read(manifest)
        if manifest is not None and tasks_can_open(spark, root)
        else None
    )


def _arrow_uri(spark: SparkSession, root: str) -> str:
    scheme, _, location = storage.to_uri(spark, root).partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{location}"


def _rows(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[name].to_pylist() for name in columns))


def _list_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = fs.FileSystem.from_uri(uri)
    for batch in batches:
        manifest_rows = []
        for folder_id in batch["folder_id"].to_pylist():
            selector = fs.FileSelector(
                f"{base_path}/folder_id={folder_id}",
                allow_not_found=True,
                recursive=True,
            )
            for entry in file_system.get_file_info(selector):
                partition_column, _, file_kind = entry.path.split("/")[-2].partition(
                    "="
                )
                if (
                    entry.is_file
                    and partition_column == "file_kind"
                    and not entry.base_name.startswith((".", "_"))
                ):
                    manifest_rows.append(
                        dict(
                            zip(
                                MANIFEST.columns,
                                (folder_id, file_kind, entry.base_name, entry.size),
                            )
                        )
                    )
        if manifest_rows:
            yield pa.RecordBatch.from_pylist(manifest_rows)


def _write_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = fs.FileSystem.from_uri(uri)
    for (folder_id, file_kind), rows in groupby(
        _rows(batches, *FILE_KEY, "line"), key=lambda row: row[:2]
    ):
        partition_dir = f"{base_path}/folder_id={folder_id}/file_kind={file_kind}"
        temp_path = f"{partition_dir}/.{uuid.uuid4().hex}"
        file_system.create_dir(partition_dir)
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            stream.writelines(line for *_, line in rows)
        # Every task attempt uses the same final path, so retries cannot create duplicate files.
        file_system.move(temp_path, f"{partition_dir}/part-00000.csv")
        yield pa.record_batch({"folder_id": [folder_id]})


def _read_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = fs.FileSystem.from_uri(uri)
    for folder_id, file_kind, file_name in _rows(batches, *FILE_KEY, "name"):
        with file_system.open_input_stream(
            f"{base_path}/folder_id={folder_id}/file_kind={file_kind}/{file_name}"
        ) as stream:
            reader, lines_read = io.BufferedReader(stream, 1 << 20), 0
            while lines := [
                line.removesuffix(b"\n") for line in reader.readlines(_BUFFER_BYTES)
            ]:
                line_numbers = range(lines_read, lines_read := lines_read + len(lines))
                columns = (
                    [folder_id] * len(lines),
                    [file_kind] * len(lines),
                    line_numbers,
                    lines,
                )
                yield pa.record_batch(dict(zip(PRICE_FILE_LINES.columns, columns)))
