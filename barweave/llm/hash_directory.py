"""The directory of an extendible hash index (Fagin, Nievergelt, Pippenger and Strong, "Extendible hashing", 1979).

A bucket holds the keys that share a bit prefix, so it covers a key range. The directory has one slot per prefix of
``depth`` bits, and several adjacent slots point to a bucket with a smaller local depth. A bucket that exceeds its
capacity is split on its next bit, which doubles the directory. Splitting cannot separate rows with the same key, so
a bucket that remains too large gets overflow pages instead.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    explode,
    least,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from barweave.llm.frames import ROWS_PER_SHARD, materialize
from barweave.operators.joins import salted_join
from barweave.session import SHUFFLE_PARTITIONS

KEY_BITS = 62

# Assign several buckets to each partition, so that full and half-full buckets balance out.
_BUCKETS_PER_OWNER = 4

# Count each key as at most this fraction of a bucket's capacity, so that a hot key cannot deepen the directory.
_MAX_KEY_FRACTION = 0.25

# Broadcast the directory up to this depth, where it has about a million slots of a few numbers each.
_BROADCAST_DEPTH = 20


def hash_key(value: Column, key_bits: int = KEY_BITS) -> Column:
    """Return the leading ``key_bits`` bits of the value's hash."""
    return shiftrightunsigned(xxhash64(value), 64 - key_bits)


@dataclass(frozen=True)
class Directory:
    """A materialized mapping from ``slot`` to ``bucket``, with each bucket's ``local_depth`` and number of ``pages``.

    A bucket id is a 1 bit followed by the bucket's key prefix. Slots without keys are omitted.
    """

    slots: DataFrame
    depth: int
    key_bits: int
    owners: int

    @classmethod
    def build(
        cls, records_df: DataFrame, bucket_bytes: int, key_bits: int = KEY_BITS
    ) -> "Directory":
        """Build the directory from ``key`` and ``bytes`` records, limiting pages to roughly ``bucket_bytes``.

        The initial depth is the smallest at which the average bucket fits. Small tables use smaller buckets to
        maintain full parallelism.
        """
        key_sizes_df = materialize(
            records_df.groupBy("key").agg(F.sum("bytes").alias("bytes"))
        )
        total_bytes = key_sizes_df.agg(F.sum("bytes")).first()[0] or 1
        shuffle_partitions = int(records_df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
        num_partitions = max(
            math.ceil(total_bytes / bucket_bytes / _BUCKETS_PER_OWNER),
            shuffle_partitions,
        )
        capacity = math.ceil(total_bytes / num_partitions / _BUCKETS_PER_OWNER)
        depth = min((num_partitions * _BUCKETS_PER_OWNER - 1).bit_length(), key_bits)
        slots_df = None
        while True:
            key_sizes_df = key_sizes_df.withColumn(
                "slot", shiftright("key", key_bits - depth)
            )
            capped_bytes = F.sum(
                least("bytes", lit(math.ceil(capacity * _MAX_KEY_FRACTION)))
            )
            aggregations = ((capped_bytes > capacity) & (depth < key_bits)).alias(
                "overfull"
            ), F.sum("bytes").alias("bytes")
            buckets_df = materialize(key_sizes_df.groupBy("slot").agg(*aggregations))
            new_slots_df = buckets_df.where(~col("overfull")).select(
                "slot",
                (col("slot") + (1 << depth)).alias("bucket"),
                lit(depth).alias("local_depth"),
                ceil(col("bytes") / capacity).alias("pages"),
            )
            slots_df = (
                new_slots_df
                if slots_df is None
                else _double_slots(slots_df).unionByName(new_slots_df)
            )
            if buckets_df.where("overfull").isEmpty():
                return cls(materialize(slots_df), depth, key_bits, num_partitions)
            key_sizes_df = key_sizes_df.join(
                buckets_df.where("overfull"), "slot", "semi"
            )
            depth = depth + 1

    @property
    def most_pages(self) -> int:
        """The number of pages in the largest bucket."""
        return self.slots.agg(F.max("pages")).first()[0] or 0

    def locate(self, records_df: DataFrame, salt_columns: Sequence[str]) -> DataFrame:
        """Add each record's ``bucket``, that bucket's ``pages``, and a ``page`` chosen by hashing ``salt_columns``."""
        records_df = records_df.withColumn(
            "slot", shiftright("key", self.key_bits - self.depth)
        )
        slots_df = self.slots.drop("local_depth")
        if self.depth <= _BROADCAST_DEPTH:
            located_df = records_df.join(broadcast(slots_df), "slot")
        else:
            located_df = salted_join(
                records_df, slots_df, ["slot"], salt_columns, ROWS_PER_SHARD
            )
        return located_df.withColumn(
            "page", pmod(xxhash64(*salt_columns), "pages")
        ).drop("slot")


def _double_slots(slots_df: DataFrame) -> DataFrame:
    return slots_df.withColumn(
        "slot", explode(array(2 * col("slot"), 2 * col("slot") + 1))
    )
