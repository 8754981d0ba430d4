"""DataFrame helpers for the corpus operators: Arrow batch processing, materialization and result joins."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from barweave import storage
from barweave.llm.arrays import chunk_ranges_by_size
from barweave.operators.joins import salted_join
from barweave.session import set_if_unset

Kernel = Callable[..., Sequence]

ROWS_PER_SHARD = 10_000

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Both the executor and its Python worker hold each batch off-heap, and text quickly fills the default 64 MB.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8_000_000)}


def named(name: str) -> Column:
    """Return the column with exactly this name, escaping any special characters."""
    return col(f"`{name.replace('`', '``')}`")


def text_of(name: str) -> Column:
    """Return a text column with nulls treated as empty and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(named(name).cast("string"), lit("")))


def as_utf8_bytes(name: str) -> Column:
    """Return a text column as UTF-8 bytes, with nulls treated as empty."""
    return coalesce(named(name).cast("binary"), lit(b""))


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage and clean up its upstream shuffle files."""
    with _enable_shuffle_cleanup(df.sparkSession):
        return storage.materialize(df)


def materialize_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order and :func:`materialize` each result, keeping only the latest in shared storage."""
    with _enable_shuffle_cleanup(df.sparkSession):
        return storage.materialize_steps(df, steps)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    changed_keys = set_if_unset(spark, _SHUFFLE_CLEANUP_CONF)
    try:
        yield
    finally:
        for key in changed_keys:
            spark.conf.unset(key)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size along with its code, so executors do not need the package installed."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(model)))


class _PickledPayload(bytes):
    def __reduce_ex__(self, protocol: int):
        return pickle.loads, (bytes(self),)


def bounded_sample(df: DataFrame, key: str, total_rows: int, limit: int) -> DataFrame:
    """Deterministically sample at most ``limit`` of ``total_rows`` rows by hashing the key."""
    if total_rows <= limit:
        return df
    sample_hash = pmod(xxhash64(key, lit(limit)), lit(total_rows))
    candidates_df = df.where(sample_hash < 2 * limit)
    # With a low-cardinality key, the prefilter may drop every row, so fall back to the full input.
    return (
        (df if candidates_df.isEmpty() else candidates_df)
        .orderBy(sample_hash, key)
        .limit(limit)
    )


def row_key(id_column: str, text_column: str) -> Column:
    """Build a composite key of id and text hash, which distinguishes documents with duplicate or null ids."""
    return struct(
        named(id_column).cast("long").alias("id"),
        xxhash64(as_utf8_bytes(text_column)).alias("digest"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    while name in map(str.lower, df.columns):
        name = f"_{name}"
    return name


def join_results(
    documents: DataFrame, join_key: Column, results_df: DataFrame
) -> tuple[DataFrame, Column]:
    """Left-join ``key`` and ``value`` results to the documents, renaming both columns to avoid collisions.

    Returns the joined DataFrame and the value column.
    """
    key_name = unique_column_name(documents, "key")
    value_name = unique_column_name(documents, "value")
    results_df = results_df.select("key", "value").toDF(key_name, value_name)
    return documents.withColumn(key_name, join_key).join(
        results_df, key_name, "left"
    ), col(value_name)


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join a lookup table with one row per value of ``on`` to a DataFrame that may be skewed on that key.

    Hot keys are salted by ``spread_by``, so that no single task receives all of a key's rows.
    """
    return salted_join(df, lookup_df, [on], [spread_by], ROWS_PER_SHARD, how)


def exclude_names(
    names: Sequence[str], excluded: Sequence[str] | Mapping[str, str]
) -> list[str]:
    """Return the distinct names whose lowercase form is not in ``excluded``."""
    return [name for name in dict.fromkeys(names) if name.lower() not in excluded]


def slice_batches(
    batches: Iterator[pa.RecordBatch], column_idx: int, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_size`` bytes, or list elements, in the given column."""
    for batch in batches:
        values = batch.column(column_idx)
        sizes = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        for start, stop in chunk_ranges_by_size(
            sizes.fill_null(0).to_numpy(), target_size
        ):
            yield batch.slice(start, stop - start)


def map_rows(
    df: DataFrame,
    passthrough_columns: Sequence[str],
    inputs: Sequence[Column],
    outputs: Mapping[str, str],
    kernel_factory: Callable[[], Kernel],
    slice_size: int = 2 << 20,
) -> DataFrame:
    """Compute columns row by row in Arrow batches, without a shuffle.

    Each task calls ``kernel_factory`` once to create its kernel. The kernel takes one Arrow array per input, sliced
    so that the first holds about ``slice_size`` bytes, and returns one sequence per output. The result has the
    passthrough columns followed by the outputs, which replace passthrough columns of the same name. If the session
    has no Arrow batch size configured, a small one is set.
    """
    set_if_unset(df.sparkSession, _SMALL_BATCH_CONF)
    passthrough = exclude_names(passthrough_columns, outputs)
    columns = [*map(named, passthrough), *inputs]
    input_df = df.select(*(column.alias(f"_{i}") for i, column in enumerate(columns)))
    output_schema = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in outputs.items())
    )
    schema = StructType(
        input_df.schema.fields[: len(passthrough)] + output_schema.fields
    )
    names = schema.names
    arrow_types = [to_arrow_type(field.dataType) for field in output_schema]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = None
        for batch in slice_batches(batches, len(passthrough), slice_size):
            kernel = kernel or kernel_factory()
            results = [
                (
                    values.cast(dtype)
                    if isinstance(values, pa.Array)
                    else pa.array(values, dtype)
                )
                for values, dtype in zip(
                    kernel(*batch.columns[len(passthrough) :]), arrow_types, strict=True
                )
            ]
            yield pa.RecordBatch.from_arrays(
                batch.columns[: len(passthrough)] + results, names
            )
        pa.default_memory_pool().release_unused()

    return input_df.mapInArrow(process_batches, schema).toDF(*passthrough, *outputs)
