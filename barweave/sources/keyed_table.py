"""A partitioned Parquet table that supports upserts and remains readable after an interrupted write."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    map_from_arrays,
    pmod,
    try_element_at,
    year,
)

from barweave import storage
from barweave.operators.reshape import select_period
from barweave.operators.versions import deduplicate_latest
from barweave.sources.tables import Table

_LAYER_PATH_PATTERN = re.compile(r"/(\d+)/layer=(\d+)-from-(\d+)$")

# Rewrite a partition's base layer only when its delta layers total at least this fraction of its size.
_COMPACTION_THRESHOLD = 0.25

# Disable the automatic success marker because the table writes its own on commit.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}


class _Layer(NamedTuple):
    """The data from one write to one partition. Supersedes that partition's layers from write ``first`` onward."""

    write: int
    part: int
    first: int
    path: str


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the row with the highest ``version`` for each ``key``.

    The table is partitioned by year if the key includes ``date``; otherwise the first key column is hashed into
    ``buckets`` partitions. An upsert adds a layer only to the affected partitions, and compacts any partition that
    already has more than ``max_changes`` delta layers. Write cost therefore scales with change size, not table size.

    Writes are visible only once committed, so interrupted writes are ignored and retries are idempotent.
    Only one writer may run at a time. It deletes its own layers after they have been compacted, but leaves
    those from earlier runs; use :meth:`superseded` to list them.
    """

    spark: SparkSession
    location: str
    table: Table
    key: Sequence[str]
    version: str
    max_changes: int = 24
    buckets: int = 8
    _own_writes: set[int] = field(default_factory=set, init=False, compare=False)

    @property
    def path(self) -> str:
        """The table's directory under ``location``."""
        return storage.join(self.location, self.table.name)

    def exists(self) -> bool:
        """Return whether the table has any committed writes."""
        return self.write_count() > 0

    def write_count(self) -> int:
        """Return the number of committed upserts."""
        return max(self._finished_writes(), default=-1) + 1

    def read(
        self, matching: DataFrame | None = None, start: date | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered to key values in ``matching`` and dates on or after ``start``.

        Partitions are pruned where possible, and only those with uncompacted changes are shuffled.
        """
        partitions = _get_active_layers(self._layers())
        if start:
            partitions = {
                partition: layers
                for partition, layers in partitions.items()
                if partition >= start.year
            }
        if (
            partitions
            and matching is not None
            and self._part_column in matching.columns
        ):
            matched_partitions = {
                partition
                for (partition,) in matching.select(self._part()).distinct().collect()
            }
            partitions = {
                partition: layers
                for partition, layers in partitions.items()
                if partition in matched_partitions
            }

        def read_partitions(has_deltas: bool) -> DataFrame:
            df = self._scan(
                layer
                for layers in partitions.values()
                if (len(layers) > 1) == has_deltas
                for layer in layers
            )
            df = (
                df
                if matching is None
                else df.join(matching.distinct(), matching.columns, "semi")
            )
            return select_period(df, start).select(*self.table.columns)

        if all(len(layers) == 1 for layers in partitions.values()):
            return read_partitions(has_deltas=False)
        return read_partitions(has_deltas=False).unionByName(
            self._resolve(read_partitions(has_deltas=True))
        )

    def read_first(self) -> DataFrame:
        """Read the rows from the table's initial write."""
        return self._scan(layer for layer in self._layers() if layer.write == 0)

    def superseded(self) -> list[str]:
        """List the superseded layer directories, which are no longer needed for reads."""
        return [layer.path for layer in _get_superseded_layers(self._layers())]

    def upsert(self, df: DataFrame, in_place: bool = False) -> None:
        """Insert new keys and replace rows that have a lower version. Keys in ``df`` must be unique.

        By default, rows are rebalanced by table partition to avoid small files. Set ``in_place`` to skip that shuffle
        when the input partitions are already well sized; each task then writes one file per table partition.
        """
        with self.upserting(df, in_place):
            pass

    @contextmanager
    def upserting(
        self, df: DataFrame, in_place: bool = False
    ) -> Iterator[Callable[[], DataFrame]]:
        """Stage an :meth:`upsert`, yield a function that reads the new layers, and commit if the block succeeds."""
        write_id = self.write_count()
        layers = self._layers()
        self._retire(layers)
        to_compact = {
            partition: self._to_fold(active)
            for partition, active in _get_active_layers(layers).items()
            if len(active) > self.max_changes
        }
        df = df.select(*self.table.columns)
        first_write = lit(write_id)
        if to_compact:
            df = self._resolve(
                self._scan(
                    layer for group in to_compact.values() for layer in group
                ).unionByName(df)
            )
            first_write_map = map_from_arrays(
                lit(list(to_compact)),
                lit([group[0].write for group in to_compact.values()]),
            )
            first_write = coalesce(
                try_element_at(first_write_map, self._part()), first_write
            )
        output_df = df.withColumn(
            "layer", concat_ws("-from-", self._part(), first_write)
        )
        writer = storage.parquet_writer(
            output_df if in_place else output_df.hint("rebalance", "layer")
        )
        write_dir = self._folder(write_id)
        writer.options(**_WRITE_OPTIONS).parquet(
            write_dir, mode="overwrite", partitionBy="layer"
        )
        yield lambda: self.table.read_unchecked(
            self.spark, storage.glob_escape(write_dir)
        )
        storage.touch(self.spark, storage.join(write_dir, storage.SUCCESS_MARKER))
        self._own_writes.add(write_id)

    def _to_fold(self, active_layers: Sequence[_Layer]) -> Sequence[_Layer]:
        base_size, *delta_sizes = (
            storage.size(self.spark, layer.path) for layer in active_layers
        )
        return (
            active_layers
            if sum(delta_sizes) >= _COMPACTION_THRESHOLD * base_size
            else active_layers[1:]
        )

    def _retire(self, layers: Sequence[_Layer]) -> None:
        """Delete this writer's superseded layers. Deferred until the next write so in-flight reads have time to finish."""
        superseded = _get_superseded_layers(layers)
        obsolete_writes = self._own_writes - {
            0,
            *(layer.write for layer in set(layers) - set(superseded)),
        }
        for path in [
            *(layer.path for layer in superseded if layer.write in self._own_writes),
            *map(self._folder, obsolete_writes),
        ]:
            storage.remove_owned_folder(self.spark, path)
        self._own_writes.difference_update(obsolete_writes)

    @property
    def _part_column(self) -> str:
        return "date" if "date" in self.key else self.key[0]

    def _part(self) -> Column:
        return (
            year("date")
            if self._part_column == "date"
            else pmod(F.hash(self.key[0]), lit(self.buckets))
        )

    def _finished_writes(self) -> set[int]:
        markers = storage.find(
            self.spark, self.path, f"[0-9]*/{storage.SUCCESS_MARKER}"
        )
        return {int(marker.split("/")[-2]) for marker in markers}

    def _layers(self) -> list[_Layer]:
        committed = self._finished_writes()
        matches = filter(
            None,
            map(
                _LAYER_PATH_PATTERN.search,
                storage.find(self.spark, self.path, "*/layer=*"),
            ),
        )
        return sorted(
            _Layer(*map(int, match.groups()), match.string)
            for match in matches
            if int(match[1]) in committed
        )

    def _folder(self, write_id: int) -> str:
        return storage.join(self.path, f"{write_id:08d}")

    def _scan(self, layers: Iterable[_Layer]) -> DataFrame:
        paths = [storage.glob_escape(layer.path) for layer in layers]
        return (
            self.table.read_unchecked(self.spark, *paths)
            if paths
            else self.table.create(self.spark)
        )

    def _resolve(self, df: DataFrame) -> DataFrame:
        return deduplicate_latest(df, self.version, self.key).select(
            *self.table.columns
        )


def _get_active_layers(layers: Sequence[_Layer]) -> dict[int, list[_Layer]]:
    """Return each partition's layers that have not been superseded, oldest first."""
    partitions = defaultdict(list)
    for layer in layers:
        partitions[layer.part] = [
            *(older for older in partitions[layer.part] if older.write < layer.first),
            layer,
        ]
    return partitions


def _get_superseded_layers(layers: Sequence[_Layer]) -> list[_Layer]:
    active_layers = _get_active_layers(layers)
    return [
        layer
        for layer in layers
        if layer.write > 0 and layer not in active_layers[layer.part]
    ]
