"""Exact running sums and ranks within groups of any size.

A window function processes a whole group in one task. That works for a ticker's history, but not for a date's
cross-section or an account's fills, which grow with the data. These operators check group sizes
first and range-partition oversized groups into consecutive slices that are processed in parallel.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    rank,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from barweave.storage import materialize

MAX_GROUP_ROWS_SETTING = "spark.barweave.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 500_000

# Caps the slice count to limit the broadcast of per-slice offsets. Past the cap, slices grow evenly in size instead.
_MAX_SLICES = 100_000

TOTAL_SUFFIX = "_total"
_SLICE = "_slice"


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(_DEFAULT_MAX_GROUP_ROWS)))


def count_largest_group(df: DataFrame, by: Sequence[str]) -> int:
    """Return the row count of the largest group. Triggers a job that reads only the grouping columns."""
    return df.groupBy(*by).count().agg(F.max("count")).first()[0] or 0


@dataclass(frozen=True)
class OrderedGroups:
    """Rows prepared for running sums in a fixed order within each group."""

    _rows: DataFrame
    _by: Sequence[str]
    _order: Sequence[str]
    _sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order_by: Sequence[str],
        group_size_bound: int | None = None,
    ) -> "OrderedGroups":
        """Order each group by columns that uniquely identify its rows. Group keys must not be null.

        Pass a known upper bound as ``group_size_bound`` to skip the job that counts group sizes. Without
        grouping columns the whole table is one group, and is always range-partitioned.
        """
        max_group_rows = get_max_group_rows(df.sparkSession)
        if (
            by
            and (
                count_largest_group(df, by)
                if group_size_bound is None
                else group_size_bound
            )
            <= max_group_rows
        ):
            return cls(df, by, order_by, False)
        num_slices = max(
            df.count() // max_group_rows + 1,
            df.sparkSession.sparkContext.defaultParallelism,
        )
        partitioned_df = df.repartitionByRange(
            min(num_slices, _MAX_SLICES), *by, *order_by
        )
        # Range boundaries are sampled, so materialize the partition IDs to keep them stable.
        return cls(
            materialize(partitioned_df.withColumn(_SLICE, spark_partition_id())),
            by,
            order_by,
            True,
        )

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame, including any sums added so far."""
        return self._rows.drop(_SLICE)

    def runs_of(self, column: str) -> "OrderedGroups":
        """Add ``column``, which must be the first sort column, to the group keys so each run of ties is its own group."""
        return replace(self, _by=[*self._by, column])

    def running_sum(
        self, name: str, amount: Column, total: str | None = None
    ) -> "OrderedGroups":
        """Add the sum of ``amount`` up to and including each row, and optionally its group's total."""
        summed_df = self.running_sums({name: amount})._rows
        total_column = f"{name}{TOTAL_SUFFIX}"
        return replace(
            self,
            _rows=(
                summed_df.withColumnRenamed(total_column, total)
                if total
                else summed_df.drop(total_column)
            ),
        )

    def running_sums(self, amounts: Mapping[str, Column]) -> "OrderedGroups":
        """Add each amount's running sum under its name, and its group's total as ``<name>_total``."""
        base_window = Window.partitionBy(
            *self._by, *([_SLICE] if self._sliced else [])
        ).orderBy(*self._order)
        running_window = base_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = base_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        df, sums = self._rows, {}
        if self._sliced:
            df = df.join(
                broadcast(self._carried_over(amounts)), [*self._by, _SLICE], "left"
            )
        for name, amount in amounts.items():
            running_sum = F.sum(amount).over(running_window)
            total = F.sum(amount).over(full_window)
            if self._sliced:
                running_sum += coalesce(col("_before")[name], lit(0))
                total = coalesce(col("_overall")[name], total)
            sums |= {name: running_sum, f"{name}{TOTAL_SUFFIX}": total}
        return replace(self, _rows=df.withColumns(sums).drop("_before", "_overall"))

    def _carried_over(self, amounts: Mapping[str, Column]) -> DataFrame:
        """Compute offsets (sums over preceding slices) and totals for groups that span multiple slices.

        Only a slice's first and last groups can cross its boundaries, so there are at most two rows per slice.
        """
        group_window = Window.partitionBy(*self._by)
        preceding_window = group_window.orderBy(_SLICE).rowsBetween(
            Window.unboundedPreceding, -1
        )
        slice_sums_df = self._rows.groupBy(*self._by, _SLICE).agg(
            *[F.sum(amount).alias(name) for name, amount in amounts.items()]
        )
        offsets_df = slice_sums_df.select(
            *self._by,
            _SLICE,
            struct(
                *[F.sum(name).over(preceding_window).alias(name) for name in amounts]
            ).alias("_before"),
            struct(
                *[F.sum(name).over(group_window).alias(name) for name in amounts]
            ).alias("_overall"),
            count("*").over(group_window).alias("_pieces"),
        )
        return offsets_df.where(col("_pieces") > 1).drop("_pieces")


def with_rank_stats(
    df: DataFrame,
    value_column: str,
    by: Sequence[str],
    output_column: str,
    group_size_bound: int | None = None,
) -> DataFrame:
    """Add a struct of rank statistics for each row's value among its group's non-null values.

    ``rank`` ascends from 1 and ties get their average rank; ``at_or_below`` counts the values less than or
    equal to the row's value. Both are null for a null value. ``peers`` counts all non-null values.
    """
    if group_size_bound is None:
        group_size_bound = count_largest_group(df, by)
    if group_size_bound > get_max_group_rows(df.sparkSession):
        return _with_sliced_rank_stats(
            materialize(df), value_column, by, output_column, group_size_bound
        )

    rank_window = Window.partitionBy(*by).orderBy(asc_nulls_last(value_column))
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    non_null_count = count(value_column)
    rank_stats = _build_rank_stats(
        value_column,
        rank().over(rank_window),
        non_null_count.over(rank_window),
        non_null_count.over(full_window),
    )
    return df.withColumn(output_column, rank_stats)


def _with_sliced_rank_stats(
    df: DataFrame,
    value_column: str,
    by: Sequence[str],
    output_column: str,
    group_size_bound: int,
) -> DataFrame:
    """Add rank statistics for large groups, using each row's position within its group and among its ties.

    A row hash breaks ties, so large runs of equal or null values can be split across slices.
    """
    hashed_df = df.withColumn("_draw", xxhash64(*df.columns))
    non_null_flag = isnotnull(value_column).cast("int")
    ordered_groups = OrderedGroups.of(
        hashed_df, by, [value_column, "_draw"], group_size_bound
    ).running_sum("_place", non_null_flag, "_peers")
    tie_counts_df = (
        ordered_groups.runs_of(value_column)
        .running_sum("_tie", non_null_flag, "_ties")
        .rows
    )
    count_below = col("_place") - col("_tie")
    rank_stats = _build_rank_stats(
        value_column, count_below + 1, count_below + col("_ties"), col("_peers")
    )
    return tie_counts_df.select(*df.columns, rank_stats.alias(output_column))


def _build_rank_stats(
    value_column: str, min_rank: Column, max_rank: Column, non_null_count: Column
) -> Column:
    has_value = isnotnull(value_column)
    return struct(
        when(has_value, (min_rank + max_rank) / 2).alias("rank"),
        when(has_value, max_rank).alias("at_or_below"),
        non_null_count.alias("peers"),
    )
