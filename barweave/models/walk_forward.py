"""Walk-forward training: each (ticker, fold) pair is tuned, refitted and scored as one row of a Spark job.

Folds are independent and fixed-size, so Spark distributes them across all executors and a long history is
no slower than many short ones. Learners that reuse computation across windows receive a ticker's full
history instead, which avoids duplicating each row in every overlapping window.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from barweave.defaults import BAR_KEY, FEATURE_COLUMNS, LABEL_COLUMN, prediction_column
from barweave.functions.windows import row_index, full_series_window
from barweave.models.compiled import with_grid_search_results
from barweave.models.folds import (
    FOLD_KEY,
    FoldPlan,
    design_matrix,
    fold_calendar,
    fold_samples,
)
from barweave.models.search import (
    SEARCHED,
    FoldSelections,
    FoldBatch,
    History,
    HistoryLearner,
    Learner,
    SearchResult,
    search,
)
from barweave.operators.evaluation import with_ensemble
from barweave.operators.reshape import union_panels

# Caps a task at a minute or two of tree fitting, which bounds the work lost per core if an executor fails.
_FOLDS_PER_TASK = 200

# Longer runs of consecutive folds reduce shuffle volume, but fewer runs per task than this would cause skew.
_RUNS_PER_TASK = 24

_DOUBLE_ARRAY_TYPE = pa.list_(pa.float64())
_PARAMS_TYPE = pa.map_(pa.string(), pa.string())
_FOLD_COLUMNS = {
    "ticker": pa.string(),
    "fold": pa.int32(),
    "dates": pa.list_(pa.date32()),
    "score_start": pa.date32(),
}


def to_list_array(matrix: np.ndarray, null_mask: np.ndarray | None = None) -> pa.Array:
    """Convert matrix rows to Arrow lists. Non-finite values and rows flagged in ``null_mask`` become null."""
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    values = pa.array(matrix.ravel(), mask=~np.isfinite(matrix.ravel()))
    return pa.ListArray.from_arrays(
        offsets, values, mask=None if null_mask is None else pa.array(null_mask)
    )


def build_fit_type(name: str, kind: pa.DataType) -> pa.StructType:
    """Build a fold's result type: ``status``, selected ``params``, per-candidate ``cv_mse`` and one extra field."""
    return pa.struct(
        {
            "status": pa.string(),
            "params": _PARAMS_TYPE,
            "cv_mse": _DOUBLE_ARRAY_TYPE,
            name: kind,
        }
    )


def to_fit_array(choices: FoldSelections, name: str, values: pa.Array) -> pa.Array:
    """Convert fold selections and one extra value per fold to a struct array typed by :func:`build_fit_type`."""
    params = [
        (
            None
            if fold_params is None
            else [(key, str(value)) for key, value in fold_params.items()]
        )
        for fold_params in choices.settings
    ]
    arrays = [
        pa.array(choices.status, pa.string()),
        pa.array(params, _PARAMS_TYPE),
        to_list_array(choices.errors),
        values,
    ]
    return pa.StructArray.from_arrays(
        arrays, fields=list(build_fit_type(name, values.type))
    )


def _to_arrow(result: SearchResult) -> pa.Array:
    return to_fit_array(result, "predictions", to_list_array(result.predictions))


def _fields(columns: Mapping[str, pa.DataType]) -> list[StructField]:
    return [
        StructField(name, from_arrow_type(arrow_type))
        for name, arrow_type in columns.items()
    ]


@dataclass(frozen=True, eq=False)
class WalkForward:
    """Walk-forward trainer that applies a fold plan to a feature table with one row per ticker and date."""

    features: DataFrame
    plan: FoldPlan = FoldPlan()
    inputs: Sequence[str] = FEATURE_COLUMNS
    label: str = LABEL_COLUMN

    def samples(self, folds: DataFrame | None = None) -> DataFrame:
        """Return one row of training and scoring data per ticker and fold, optionally restricted to ``folds``."""
        return self._unpacked(self.runs(1, folds))

    def samples_for(
        self, learners: Sequence[Learner], folds: DataFrame | None = None
    ) -> DataFrame:
        """Return :meth:`samples`, rebalanced by shuffling runs of folds if any learner is expensive to fit."""
        if not any(learner.is_costly for learner in learners):
            return self.samples(folds)
        n_folds = (
            fold_calendar(self.features, self.plan) if folds is None else folds
        ).count()
        n_cores = self.features.sparkSession.sparkContext.defaultParallelism
        n_tasks = n_cores * max(1, math.ceil(n_folds / _FOLDS_PER_TASK / n_cores))
        length = max(1, n_folds // (n_tasks * _RUNS_PER_TASK))
        return self._unpacked(self.runs(length, folds).repartition(n_tasks))

    def runs(self, length: int, folds: DataFrame | None = None) -> DataFrame:
        """Pack each run of ``length`` consecutive folds into one row, storing their overlapping data only once.

        The ``first`` column is the run's starting fold and the ``folds`` column lists the folds to process. If the
        ``folds`` argument is given, only those are listed, and other tickers and rows before a ticker's first
        requested fold are skipped.
        """
        plan = replace(self.plan, step=self.plan.step * length)
        step = self.plan.step
        first_fold = col("fold") * length
        fold_ids = sequence(
            "first", col("first") + ((size("dates") - 1) / step).cast("int")
        )
        if folds is None:
            runs = fold_samples(
                design_matrix(self.features, self.inputs, self.label), plan
            )
        else:
            requested = folds.groupBy("ticker").agg(
                collect_list("fold").alias("wanted")
            )
            design = design_matrix(
                self.features.join(requested, "ticker", "semi"), self.inputs, self.label
            )
            starts = requested.select(
                "ticker", (array_min("wanted") * step).alias("first_row")
            )
            design = design.join(starts, "ticker").withColumn(
                "row_index", col("row_index") - col("first_row")
            )
            runs = fold_samples(design.where(col("row_index") >= 0), plan).join(
                requested, "ticker"
            )
            first_fold += array_min("wanted").cast("int")
            fold_ids = F.filter(fold_ids, lambda fold: array_contains("wanted", fold))
        runs = runs.withColumn("first", first_fold).withColumns(
            {"folds": fold_ids, "cells": self._cells(lit(0), plan)}
        )
        return runs.where(size("folds") > 0).select(
            "ticker", "first", "folds", "dates", "cells"
        )

    def _unpacked(self, runs: DataFrame) -> DataFrame:
        row_offset = (col("fold") - col("first")) * self.plan.step
        return runs.withColumn("fold", explode("folds")).select(
            *FOLD_KEY,
            F.slice("dates", row_offset + 1, self.plan.step).alias("dates"),
            self._cells(row_offset, self.plan).alias("cells"),
            get("dates", row_offset).alias("score_start"),
        )

    def _cells(self, row_offset: Column, plan: FoldPlan) -> Column:
        width = len(self.inputs) + 1
        return F.slice(
            "cells", row_offset * width + 1, (plan.first_scored + plan.step) * width
        )

    def fit(
        self, learners: Sequence[Learner], folds: DataFrame | None = None
    ) -> DataFrame:
        """Fit the learners on every fold, or only on ``folds`` if given.

        Return one row per ticker and fold with its scored ``dates`` and one struct per learner, containing
        ``status``, the selected ``params``, per-candidate ``cv_mse`` and ``predictions``.
        """
        if len({learner.name for learner in learners}) < len(learners):
            raise ValueError("Every learner needs a name of its own")
        plan = self.plan
        columns = {
            learner.name: build_fit_type("predictions", _DOUBLE_ARRAY_TYPE)
            for learner in learners
        }

        def fit_history(history: History) -> list[pa.Array]:
            return [
                _to_arrow(learner.search_history(history, plan)) for learner in learners
            ]

        def fit_batch(batch: FoldBatch) -> list[pa.Array]:
            return [_to_arrow(search(learner, batch, plan)) for learner in learners]

        if all(isinstance(learner, HistoryLearner) for learner in learners):
            return self.map_histories(fit_history, columns, folds)
        samples = with_grid_search_results(
            self.samples_for(learners, folds), learners, plan, len(self.inputs)
        )
        return self.map_folds(samples, fit_batch, columns)

    def map_histories(
        self,
        func: Callable[[History], Sequence[pa.Array]],
        columns: dict[str, pa.DataType],
        folds: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each ticker's history and return one row per fold, optionally restricted to ``folds``.

        For tickers with a matching fold, each row is transferred to the Python worker exactly once.
        """
        plan = self.plan
        value_columns = [*self.inputs, self.label]
        row = col("_row")
        df = (
            self.features
            if folds is None
            else self.features.join(folds, "ticker", "semi")
        )
        df = df.withColumns(
            {"_row": row_index(), "_rows": count("*").over(full_series_window())}
        )
        is_fold_start = (row % plan.step == 0) & (
            row + plan.first_scored < col("_rows")
        )
        if folds is not None:
            df = df.join(
                folds.groupBy("ticker").agg(collect_list("fold").alias("_wanted")),
                "ticker",
            )
            is_fold_start &= array_contains(
                "_wanted", floor(row / plan.step).cast("int")
            )
        cells = [
            coalesce(name, lit(0.0)).alias(f"_{index}")
            for index, name in enumerate(value_columns)
        ]

        def process_history(history: pa.Table) -> pa.Table:
            tickers, dates, is_start, *values = history.sort_by("date").columns
            starts = np.flatnonzero(is_start)
            matrix = np.full((len(history) + plan.step, len(values)), np.nan)
            matrix[: len(history)] = np.column_stack(values)
            score_starts = starts + plan.first_scored
            days = dates.cast(pa.int32()).to_numpy()
            score_dates = pa.array(
                [days[start : start + plan.step] for start in score_starts],
                pa.list_(pa.int32()),
            )
            keys = [
                tickers.take(starts),
                starts // plan.step,
                score_dates,
                dates.take(score_starts),
            ]
            with np.errstate(invalid="ignore", over="ignore"):
                return pa.table(
                    [*keys, *func(History(matrix, starts))],
                    schema=pa.schema(_FOLD_COLUMNS | columns),
                )

        histories = df.where(col("_rows") > plan.first_scored).select(
            *BAR_KEY, is_fold_start.alias("opens"), *cells
        )
        return histories.groupBy("ticker").applyInArrow(
            process_history, StructType(_fields(_FOLD_COLUMNS | columns))
        )

    def map_folds(
        self,
        samples: DataFrame,
        func: Callable[[FoldBatch], Sequence[pa.Array]],
        columns: Mapping[str, pa.DataType],
    ) -> DataFrame:
        """Apply ``func`` to each batch of folds, replacing the sample data with the columns it returns."""
        plan, input_count = self.plan, len(self.inputs)

        def process_batches(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for record_batch in record_batches:
                for batch in FoldBatch.split(record_batch, plan, input_count):
                    yield pa.record_batch(
                        [*batch.keys.columns, *func(batch)],
                        [*batch.keys.column_names, *columns],
                    )

        key_schema = samples.drop("cells", SEARCHED).schema
        return samples.mapInArrow(
            process_batches, StructType([*key_schema, *_fields(columns)]).toNullable()
        )

    def forecasts(self, fits: DataFrame, model: str) -> DataFrame:
        """Return each row's ``fold`` and the model's ``params`` and ``prediction``, or null where unavailable."""
        indexed = self.features.select(*BAR_KEY, row_index().alias("row"))
        unscored = indexed.where(col("row") < self.plan.first_scored).drop("row")
        return union_panels(unscored, get_scored_rows(fits, model))

    def prediction_panel(
        self, fits: DataFrame, models: Sequence[str], n_partitions: int | None = None
    ) -> DataFrame:
        """Return the feature table with a prediction column for each model and for their ensemble.

        Each ticker's predictions are joined as one array, so the result stays partitioned by ticker. If the features
        are already partitioned by ticker into ``n_partitions`` partitions, only the predictions are shuffled.
        """
        fits = fits.repartition(n_partitions, "ticker") if n_partitions else fits
        predictions = [
            col(model)["predictions"].alias(prediction_column(model))
            for model in models
        ]
        folds = sort_array(
            collect_list(struct("fold", arrays_zip(*predictions).alias("rows")))
        )
        series = fits.groupBy("ticker").agg(flatten(folds["rows"]).alias("_scored"))
        df = self.features.withColumn(
            "_row", row_index() - self.plan.first_scored
        ).join(series, "ticker", "left")
        df = df.withColumn("_own", get("_scored", col("_row").cast("int")))
        return with_ensemble(df.select(*self.features.columns, "_own.*"), models)


def get_scored_rows(fits: DataFrame, model: str) -> DataFrame:
    """Return one row per ticker and scored date, with its ``fold`` and the model's ``params`` and ``prediction``."""
    fit = col(model)
    return fits.select(
        *FOLD_KEY,
        fit["params"].alias("params"),
        _explode_predictions(fit["predictions"].alias("prediction")),
    )


def _explode_predictions(*predictions: Column) -> Column:
    """Explode predictions to one row per scored date, dropping the padding in each ticker's last fold."""
    return inline(
        F.slice(arrays_zip(col("dates").alias("date"), *predictions), 1, size("dates"))
    )


def build_fit_log(fits: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return the ``status``, selected ``params`` and minimum ``cv_mse`` for each ticker, fold and model."""
    unpivoted = fits.unpivot([*FOLD_KEY, "score_start"], list(models), "model", "fit")
    return unpivoted.select(
        *FOLD_KEY,
        "score_start",
        "model",
        "fit.status",
        "fit.params",
        array_min("fit.cv_mse").alias("cv_mse"),
    )
