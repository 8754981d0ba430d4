"""Find features that correlate with the label, whether through predictive signal or target leakage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    isnotnull,
    lit,
    posexplode,
    sqrt,
    try_divide,
)

from barweave.defaults import FEATURE_COLUMNS, LABEL_COLUMN
from barweave.functions.numeric import finite
from barweave.functions.statistics import correlation
from barweave.operators.joins import salted_join
from barweave.operators.ordering import TOTAL_SUFFIX, OrderedGroups, get_max_group_rows
from barweave.operators.reshape import add_missing_rows
from barweave.storage import materialize


def audit_leakage(
    features_df: DataFrame,
    feature_columns: Sequence[str] = FEATURE_COLUMNS,
    label_column: str = LABEL_COLUMN,
) -> DataFrame:
    """Compute each feature's Pearson (``ic``) and Spearman (``rank_ic``) correlation with the label.

    Each feature uses the rows where both it and the label are finite. No legitimate predictor of returns comes
    close to 1, so a high correlation suggests target leakage.
    """
    row_hash = F.hash(*features_df.columns).alias("draw")
    vectors_df = features_df.select(
        array(*map(finite, feature_columns)).alias("inputs"),
        finite(label_column).alias("label"),
        row_hash,
    )
    sample_df = materialize(vectors_df.where(isnotnull("label")))
    pearson_df = (
        _pairs(sample_df)
        .groupBy("input")
        .agg(count("*").alias("sample_size"), correlation("value", "label").alias("ic"))
    )
    correlations_df = pearson_df.join(
        _compute_rank_correlations(sample_df, len(feature_columns)), "input"
    )
    report_df = correlations_df.withColumn(
        "feature", lit(list(feature_columns))[col("input")]
    ).drop("input")
    return add_missing_rows(report_df, "feature", feature_columns).fillna(
        {"sample_size": 0}
    )


def _pairs(sample_df: DataFrame) -> DataFrame:
    return sample_df.select("*", posexplode("inputs").alias("input", "value")).where(
        isnotnull("value")
    )


def _centered_rank(running_count_column: str, tie_count_column: str) -> Column:
    """Compute the average rank of tied values minus the overall mean rank, using the running count of values."""
    return (
        col(running_count_column)
        - (col(tie_count_column) + col(f"{running_count_column}{TOTAL_SUFFIX}")) / 2
    )


def _compute_rank_correlations(sample_df: DataFrame, num_features: int) -> DataFrame:
    """Compute Spearman correlations, sorting only distinct values and shuffling rows once rather than per feature."""
    label_rank = col("label_ranks")[col("input")]
    label_ranks_df = _compute_label_ranks(sample_df, num_features)
    max_group_rows = get_max_group_rows(sample_df.sparkSession)
    value_stats_df = (
        _pairs(
            salted_join(sample_df, label_ranks_df, ["label"], ["draw"], max_group_rows)
        )
        .groupBy("input", "value")
        .agg(
            count("*").alias("ties"),
            F.sum(label_rank).alias("sum"),
            F.sum(label_rank * label_rank).alias("squares"),
        )
    )
    ranked_groups = OrderedGroups.of(
        materialize(value_stats_df), ["input"], ["value"]
    ).running_sums({"reached": col("ties")})
    feature_rank = _centered_rank("reached", "ties")
    denominator = sqrt(
        F.sum(col("ties") * feature_rank * feature_rank) * F.sum("squares")
    )
    return ranked_groups.rows.groupBy("input").agg(
        try_divide(F.sum(feature_rank * col("sum")), denominator).alias("rank_ic")
    )


def _compute_label_ranks(sample_df: DataFrame, num_features: int) -> DataFrame:
    """Compute each distinct label's centered rank per feature, since features have nulls in different rows."""
    feature_indices = range(num_features)
    label_counts_df = sample_df.groupBy("label").agg(
        *[count(get("inputs", i)).alias(f"ties_{i}") for i in feature_indices]
    )
    tie_counts = {
        f"reached_{i}": col(f"ties_{i}").cast("double") for i in feature_indices
    }
    running_counts_df = (
        OrderedGroups.of(label_counts_df, (), ["label"]).running_sums(tie_counts).rows
    )
    ranks = [_centered_rank(f"reached_{i}", f"ties_{i}") for i in feature_indices]
    return running_counts_df.select("label", array(*ranks).alias("label_ranks"))
