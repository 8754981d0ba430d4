"""Split each ticker's history into rolling training and scoring windows."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    var_pop,
    when,
)

from barweave.defaults import BAR_KEY, HORIZON, FEATURE_COLUMNS, LABEL_COLUMN
from barweave.functions.numeric import count_non_null, finite
from barweave.functions.statistics import standardization_scale
from barweave.functions.windows import lag_value, row_index, full_series_window
from barweave.operators.joins import join_summary

FOLD_KEY = ("ticker", "fold")


@dataclass(frozen=True)
class FoldPlan:
    """A walk-forward schedule, measured in rows per ticker.

    Fold k trains on ``window`` rows starting at row ``k * step``, skips ``gap`` rows and scores the
    next ``step``. A fold exists only if it has a row to score. For tuning, its window is divided into
    ``splits`` expanding training sets, each validated on the rows that follow it.
    """

    window: int = 504
    step: int = 63
    gap: int = 0
    splits: int = 3

    def __post_init__(self) -> None:
        if not (0 < self.splits < self.window and self.step > 0 and self.gap >= 0):
            raise ValueError(f"Not a usable fold plan: {self}")

    @property
    def first_scored(self) -> int:
        """Index of the first row scored by any fold."""
        return self.window + self.gap

    @property
    def validation_rows(self) -> int:
        """Number of validation rows per split."""
        return self.window // (self.splits + 1)

    @property
    def training_sizes(self) -> list[int]:
        """Number of training rows in each split, counted from the start of the window."""
        return [
            self.window - remaining * self.validation_rows
            for remaining in range(self.splits, 0, -1)
        ]

    def fold_count(self, row_count: Column) -> Column:
        """Return the number of folds in a history of ``row_count`` rows."""
        return greatest(ceil((row_count - self.first_scored) / self.step), lit(0))

    def scoring_fold(self, row_idx: Column) -> Column:
        """Return the fold that scores a row, or null for rows before ``first_scored``."""
        return when(
            row_idx >= self.first_scored,
            floor((row_idx - self.first_scored) / self.step),
        ).cast("int")


# Avoids look-ahead bias with the smallest gap for which every training label is known on the first scored day.
CAUSAL_PLAN = FoldPlan(gap=HORIZON - 1)


def input_vector(inputs: Sequence[str]) -> Column:
    """Assemble the input columns into an array, filling nulls with 0."""
    return array(*[coalesce(name, lit(0.0)) for name in inputs])


def design_matrix(
    features: DataFrame,
    inputs: Sequence[str] = FEATURE_COLUMNS,
    label: str = LABEL_COLUMN,
) -> DataFrame:
    """Return each row's ``row_index``, ``features`` vector and ``label``, filling nulls with 0.

    ``filled_cells`` counts the nulls that were replaced.
    """
    return features.select(
        *BAR_KEY,
        row_index().alias("row_index"),
        input_vector(inputs).alias("features"),
        coalesce(label, lit(0.0)).alias("label"),
        (len(inputs) + 1 - count_non_null([*inputs, label])).alias("filled_cells"),
    )


def history_coverage(
    features: DataFrame,
    plan: FoldPlan = FoldPlan(),
    columns: Sequence[str] = (*FEATURE_COLUMNS, LABEL_COLUMN),
) -> DataFrame:
    """Summarize each ticker's date range, fold count, and total, complete and scorable row counts."""
    coverage = features.groupBy("ticker").agg(
        count("*").alias("row_count"),
        count_if(count_non_null(columns) == len(columns)).alias("complete_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        greatest(count("*") - plan.first_scored, lit(0)).alias("scorable_rows"),
        plan.fold_count(count("*")).alias("folds"),
    )
    return coverage.withColumn(
        "total_scorable", coverage.agg(F.sum("scorable_rows")).scalar()
    )


def fold_calendar(features: DataFrame, plan: FoldPlan = FoldPlan()) -> DataFrame:
    """Return the training and scoring date ranges for each ticker and fold."""
    rows = features.select(
        *BAR_KEY,
        plan.scoring_fold(row_index()).alias("fold"),
        lag_value("date", plan.first_scored).alias("window_start"),
        lag_value("date", plan.gap + 1).alias("window_end"),
    )
    return (
        rows.where(isnotnull("fold"))
        .groupBy(*FOLD_KEY)
        .agg(
            F.min("window_start").alias("train_start"),
            F.min("window_end").alias("train_end"),
            F.min("date").alias("score_start"),
            F.max("date").alias("score_end"),
            count("*").cast("int").alias("score_rows"),
        )
    )


def training_rows(features: DataFrame, plan: FoldPlan = FoldPlan()) -> DataFrame:
    """Explode each row into one row per ``fold`` that trains on it, with its ``offset`` in that window.

    Folds are derived from the row index, which avoids a range join and a second shuffle.
    """
    row_idx = col("_row")
    first_fold = greatest(ceil((row_idx - plan.window + 1) / plan.step), lit(0))
    last_fold = least(floor(row_idx / plan.step), plan.fold_count(col("_rows")) - 1)
    indexed = features.withColumns(
        {"_row": row_index(), "_rows": count("*").over(full_series_window())}
    )
    exploded = indexed.where(first_fold <= last_fold).withColumn(
        "fold", explode(sequence(first_fold.cast("int"), last_fold.cast("int")))
    )
    return exploded.select(
        *features.columns, "fold", (row_idx - col("fold") * plan.step).alias("offset")
    )


def validation_splits(
    features: DataFrame, plan: FoldPlan = FoldPlan(), label: str = LABEL_COLUMN
) -> DataFrame:
    """Return the date ranges and ``baseline_mse`` for each ticker, fold and split.

    The baseline always predicts the mean training label. A model is only useful if it beats this baseline.
    """
    labels = features.select(*BAR_KEY, coalesce(label, lit(0.0)).alias("label"))
    sizes = posexplode(lit(plan.training_sizes)).alias("place", "train_rows")
    rows = training_rows(labels, plan).select("*", sizes)
    rows = rows.where(col("offset") < col("train_rows") + plan.validation_rows)

    def train_values(name: str) -> Column:
        return when(col("offset") < col("train_rows"), col(name))

    def validation_values(name: str) -> Column:
        return when(col("offset") >= col("train_rows"), col(name))

    bias = avg(validation_values("label")) - avg(train_values("label"))
    return rows.groupBy(*FOLD_KEY, (col("place") + 1).alias("split"), "train_rows").agg(
        F.min(train_values("date")).alias("train_start"),
        F.max(train_values("date")).alias("train_end"),
        F.min(validation_values("date")).alias("valid_start"),
        F.max(validation_values("date")).alias("valid_end"),
        finite(var_pop(validation_values("label")) + bias * bias).alias("baseline_mse"),
    )


def fold_scalers(
    features: DataFrame,
    plan: FoldPlan = FoldPlan(),
    inputs: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Compute the training mean (``center``) and population standard deviation (``scale``) per ticker, fold and feature.

    Nulls are treated as 0. A constant feature has scale 1. Both statistics are null if a feature contains infinity.
    """

    def build_scaler(name: str) -> Column:
        center = finite(avg(name))
        scale = when(center.isNotNull(), standardization_scale(name))
        return struct(
            lit(name).alias("feature"), center.alias("center"), scale.alias("scale")
        )

    windows = training_rows(features.select(*BAR_KEY, *inputs).fillna(0.0), plan)
    scalers = windows.groupBy(*FOLD_KEY).agg(
        array(*map(build_scaler, inputs)).alias("scalers")
    )
    return scalers.select(*FOLD_KEY, inline("scalers"))


def standardize(
    df: DataFrame, inputs: Sequence[str], by: Sequence[str] = FOLD_KEY
) -> DataFrame:
    """Center and scale the input columns within each group, by default the folds from :func:`training_rows`."""
    scalers = df.groupBy(*by).agg(
        *[
            array(avg(name), standardization_scale(name)).alias(f"_{name}")
            for name in inputs
        ]
    )
    scaled = {
        name: (col(name) - get(f"_{name}", 0)) / get(f"_{name}", 1) for name in inputs
    }
    return join_summary(df, scalers, by).withColumns(scaled).select(*df.columns)


def fold_samples(design: DataFrame, plan: FoldPlan = FoldPlan()) -> DataFrame:
    """Pack a design matrix into one self-contained row per ticker and fold, so each can be trained independently.

    ``cells`` holds the flattened features and label of every row from the window start to the last scored row,
    and ``dates`` holds the scored dates. Row size is bounded by the plan, regardless of history length.
    Rows are first grouped into blocks of ``step`` rows, so overlapping windows copy whole blocks.
    """
    row = struct("date", array_append("features", col("label")).alias("cells"))
    blocks = design.groupBy(
        "ticker", floor(col("row_index") / plan.step).cast("int").alias("fold")
    ).agg(sort_array(collect_list(row)).alias("rows"))
    blocks = blocks.select(
        *FOLD_KEY, col("rows.date").alias("dates"), flatten("rows.cells").alias("cells")
    )
    fold_window = (
        Window.partitionBy("ticker")
        .orderBy("fold")
        .rowsBetween(0, math.ceil(plan.first_scored / plan.step))
    )
    samples = blocks.withColumns(
        {
            name: flatten(collect_list(name).over(fold_window))
            for name in ("dates", "cells")
        }
    )
    with_score_dates = samples.withColumn(
        "dates", F.slice("dates", plan.first_scored + 1, plan.step)
    )
    return with_score_dates.where(size("dates") > 0).withColumn(
        "score_start", get("dates", 0)
    )
