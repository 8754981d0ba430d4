"""Single-pass approximate quantiles using mergeable KLL sketches (Karnin, Lang and Liberty, 2016)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
)

from barweave.functions.numeric import ColumnOrName

# The rank error of a sketch of size k has a standard deviation of about 1 / k. Sketches are sized so
# that the allowed error equals this many standard deviations.
_SAFETY_FACTOR = 16

# Per-partition sketches are first merged into this many buckets, so no single task has to merge them all.
_NUM_MERGE_BUCKETS = 128


def sketch_quantiles(
    df: DataFrame,
    columns: Sequence[ColumnOrName],
    probabilities: Sequence[float],
    rank_error: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Estimate quantiles per group, returning ``counts`` and ``estimates`` arrays with one entry per input column.

    Each estimate is a non-null input value whose rank is off by at most ``rank_error`` times the non-null
    count. Estimates may vary between runs. The ``estimates`` entry is null for a column with no non-null values.
    """
    k = round(_SAFETY_FACTOR / rank_error)
    sketch_names = [f"sketch_{index}" for index in range(len(columns))]
    bucketed = df.withColumn(
        "_bundle", spark_partition_id() % _NUM_MERGE_BUCKETS
    ).groupBy(*by, "_bundle")
    partial = bucketed.agg(
        *[
            kll_sketch_agg_double(col, k).alias(name)
            for col, name in zip(columns, sketch_names)
        ]
    )
    merged = partial.groupBy(*by).agg(
        *[kll_merge_agg_double(name, k).alias(name) for name in sketch_names]
    )
    ranks = lit(list(probabilities))

    def get_count(name: str) -> Column:
        return coalesce(kll_sketch_get_n_double(name), lit(0))

    estimates = [
        when(get_count(name) > 0, kll_sketch_get_quantile_double(name, ranks))
        for name in sketch_names
    ]
    return merged.select(
        *by,
        array(*map(get_count, sketch_names)).alias("counts"),
        array(*estimates).alias("estimates"),
    )
