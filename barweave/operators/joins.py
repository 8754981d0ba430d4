"""Joins that handle data skew, where one ticker or universe has far more rows than the rest."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from barweave.defaults import BAR_KEY, TICKER_KEY
from barweave.storage import materialize

_REQUESTS_PER_SHARD = 64

# Limits the size of the shard count broadcast. Any key outside the most frequent 50,000 holds less than
# 1/50,000 of the rows, and is joined in a single shard like a non-skewed key.
_MAX_SHARDED_KEYS = 50_000

# About 50 MB of a feature panel's winsorization bounds.
_MAX_BROADCAST_GROUPS = 50_000


def lookup_by_key(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join ``lookup_df``, which has one row per ticker and date. Unmatched rows get nulls."""
    return df.join(lookup_df, list(BAR_KEY), "left")


def salted_join(
    skewed_df: DataFrame,
    other_df: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
    rows_per_shard: int,
    how: str = "inner",
) -> DataFrame:
    """Join with salting, so no key sends much more than ``rows_per_shard`` rows of ``skewed_df`` to one task.

    A hot key's rows are sharded by the hash of ``salt_columns``, and its rows in ``other_df`` are
    replicated to every shard. This supports inner, left, semi and anti joins, but not right or full joins.
    """
    join_keys = list(join_keys)
    hot_keys_df = (
        skewed_df.groupBy(*join_keys).count().where(col("count") > rows_per_shard)
    )
    top_keys_df = hot_keys_df.orderBy(desc("count"), *join_keys).limit(
        _MAX_SHARDED_KEYS
    )
    shard_counts_df = broadcast(
        top_keys_df.select(
            *join_keys, ceil(col("count") / rows_per_shard).alias("_shards")
        )
    )
    num_shards = coalesce("_shards", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(shard_counts_df, join_keys, "left")
            .withColumn("_shard", salt)
            .drop("_shards")
        )

    salted_df = add_salt(skewed_df, pmod(xxhash64(*salt_columns), num_shards))
    replicated_df = add_salt(other_df, explode(sequence(lit(0), num_shards - 1)))
    return salted_df.join(replicated_df, [*join_keys, "_shard"], how).drop("_shard")


def join_ticker_history(
    requests_df: DataFrame,
    history_df: DataFrame,
    requester_column: str,
    how: str = "inner",
) -> DataFrame:
    """Join each request to its ticker's history using a salted join.

    Nearly every watchlist and strategy requests the same index fund. Each request fans out to
    thousands of rows, which adaptive query execution cannot predict from the size of the join's inputs.
    """
    return salted_join(
        requests_df,
        history_df,
        TICKER_KEY,
        [requester_column],
        _REQUESTS_PER_SHARD,
        how,
    )


def join_summary(df: DataFrame, summary_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the columns of ``summary_df``, an aggregate grouped by ``by``, to every row.

    The summary is computed once, eagerly, so a retried task sees the same values even if they are
    approximate. Without grouping columns it is a single row and is inlined in the plan as literals. ``df``
    is not shuffled if the summary :func:`is_broadcastable`.
    """
    if not by:
        return with_constants(df, summary_df)
    summary_df = materialize(summary_df)
    return df.join(
        broadcast(summary_df) if is_broadcastable(summary_df) else summary_df,
        list(by),
        "left",
    )


def is_broadcastable(groups_df: DataFrame) -> bool:
    """Return whether there are few enough groups to broadcast one summary row per group."""
    return groups_df.count() <= _MAX_BROADCAST_GROUPS


def with_constants(df: DataFrame, single_row_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame as literals, or as nulls if it is empty."""
    values = single_row_df.first() or dict.fromkeys(single_row_df.columns)
    return df.withColumns(
        {name: lit(values[name]).cast(dtype) for name, dtype in single_row_df.dtypes}
    )
