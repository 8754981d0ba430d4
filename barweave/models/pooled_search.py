"""Market-wide hyperparameter tuning for any MLlib regressor, using time-series cross-validation.

MLlib's cross-validator assigns rows to folds at random, which leaks future data into training. Every fit here is a
distributed job, and several run concurrently to keep the cluster busy between their short stages.
Standard random forests and gradient-boosted trees also share their jobs across all candidates and splits.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from barweave.functions.statistics import mean_squared_error
from barweave.models import pooled_trees
from barweave.models.pooled import prepare_for_mllib
from barweave.models.search import DEFAULT, FAILED, TUNED, Hyperparams, expand_grid

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MarketRegressor:
    """An estimator that reads ``features`` and ``label``, together with its hyperparameter grid.

    The estimator's own params are the defaults. ``aliases`` maps grid keys to estimator param names where
    they differ. Ties between candidates are broken by the smallest values of the hyperparameters in
    ``simplest_first``, then by grid order.
    """

    name: str
    estimator: Estimator
    grid: Mapping[str, Sequence] = field(default_factory=dict)
    aliases: Mapping[str, str] = field(default_factory=dict)
    simplest_first: Sequence[str] = ()

    @property
    def candidates(self) -> list[Hyperparams]:
        """The grid's hyperparameter combinations in tie-breaking order."""
        return sorted(
            expand_grid(self.grid),
            key=lambda hyperparams: [hyperparams[name] for name in self.simplest_first],
        )

    def params(self, hyperparams: Hyperparams) -> dict:
        """Convert hyperparameters to a param map for the estimator."""
        return {
            self.estimator.getParam(self.aliases.get(name, name)): value
            for name, value in hyperparams.items()
        }


@dataclass(frozen=True)
class TuningResult:
    """Result of tuning a regressor. ``errors`` is set only if the search succeeded, and ``model`` only if a fit did."""

    regressor: MarketRegressor
    errors: list[float] | None
    status: str
    settings: Hyperparams | None = None
    model: Model | None = None


@dataclass(frozen=True, eq=False)
class TimeSplits:
    """Training data prepared for MLlib, with its expanding-window (train, validation) pairs."""

    rows: DataFrame | None
    pairs: Sequence[tuple[DataFrame, DataFrame]]

    @classmethod
    def of(cls, train_df: DataFrame, splits: int = 3) -> "TimeSplits":
        """Split the dates into ``splits + 1`` equal blocks, the remainder in the first. Too few dates give no pairs."""
        date_counts = sorted(train_df.groupBy("date").count().collect())
        if not date_counts:
            return cls(None, [])
        df = prepare_for_mllib(train_df, sum(count for _, count in date_counts))
        block_days = len(date_counts) // (splits + 1)
        end_dates = (
            [
                date_counts[-1 - offset * block_days].date
                for offset in range(splits, -1, -1)
            ]
            if block_days
            else []
        )
        date_filters = [col("date") <= end_date for end_date in end_dates]
        return cls(
            df,
            [
                (df.where(in_train), df.where(~in_train & in_split))
                for in_train, in_split in zip(date_filters, date_filters[1:])
            ],
        )

    def baseline_error(self) -> float | None:
        """Return the average validation MSE of a baseline that always predicts the mean training label."""
        errors = [
            _error(
                validation_df.withColumn(
                    "prediction", train_df.agg(avg("label")).scalar()
                )
            )
            for train_df, validation_df in self.pairs
        ]
        return float(np.mean(errors)) if errors else None


def tune_regressors(
    splits: TimeSplits, regressors: Sequence[MarketRegressor], parallelism: int = 6
) -> list[TuningResult]:
    """Refit each regressor on all rows with its lowest-validation-error candidate, ``parallelism`` fits at a time.

    A regressor falls back to its defaults if its grid is empty or its search or refit fails. If that also fails,
    or there are no rows, its result has no model. Failures are isolated per regressor.
    """
    if len({regressor.name for regressor in regressors}) < len(regressors):
        raise ValueError("Every regressor needs a name of its own")
    if splits.rows is None:
        return [TuningResult(regressor, None, FAILED) for regressor in regressors]
    tuning_calls = [
        partial(_tune_regressor, splits, regressor, parallelism)
        for regressor in regressors
    ]
    return _run_in_parallel(splits.rows.sparkSession, tuning_calls, parallelism)


def _tune_regressor(
    splits: TimeSplits, regressor: MarketRegressor, parallelism: int
) -> TuningResult:
    errors, attempts = None, [(DEFAULT, {})]
    if regressor.candidates and splits.pairs:
        errors = _try_or_none(
            regressor,
            "search",
            partial(_compute_validation_errors, splits, regressor, parallelism),
        )
    if errors:
        attempts.insert(0, (TUNED, regressor.candidates[errors.index(min(errors))]))
    for status, hyperparams in attempts:
        model = _try_or_none(
            regressor,
            "fit",
            partial(
                _fit, regressor.estimator, splits.rows, regressor.params(hyperparams)
            ),
        )
        if model is not None:
            return TuningResult(regressor, errors, status, hyperparams, model)
    return TuningResult(regressor, errors, FAILED)


def _fit(estimator: Estimator, rows: DataFrame, params: dict) -> Model:
    if pooled_trees.can_fit_jointly(rows.sparkSession, estimator, [params]):
        return pooled_trees.fit_jointly(estimator, [rows], [params])[0][0]
    return estimator.fit(rows, params)


def _compute_validation_errors(
    splits: TimeSplits, regressor: MarketRegressor, parallelism: int
) -> list[float]:
    estimator = regressor.estimator
    param_maps = list(map(regressor.params, regressor.candidates))
    if pooled_trees.can_fit_jointly(splits.rows.sparkSession, estimator, param_maps):
        errors = _validate_jointly(splits, estimator, param_maps, parallelism)
    else:
        errors = _validate_separately(splits, estimator, param_maps, parallelism)
    if not np.isfinite(errors).all():
        raise ArithmeticError("A candidate's forecasts are not all finite")
    return errors.mean(axis=1).tolist()


def _validate_jointly(
    splits: TimeSplits, estimator: Estimator, param_maps: list[dict], parallelism: int
) -> np.ndarray:
    def evaluate(models: Sequence[Model], validation_df: DataFrame) -> Sequence[float]:
        predictions = {f"_{i}": model.prediction() for i, model in enumerate(models)}
        return (
            validation_df.withColumns(predictions)
            .agg(*(mean_squared_error(name, "label") for name in predictions))
            .first()
        )

    train_dfs, validation_dfs = zip(*splits.pairs)
    trials = [
        partial(evaluate, *pair)
        for pair in zip(
            pooled_trees.fit_jointly(estimator, train_dfs, param_maps), validation_dfs
        )
    ]
    return np.array(
        _run_in_parallel(splits.rows.sparkSession, trials, parallelism), float
    ).T


def _validate_separately(
    splits: TimeSplits, estimator: Estimator, param_maps: list[dict], parallelism: int
) -> np.ndarray:
    groups = _group_candidates_by_shared_fit(estimator, param_maps)

    def evaluate(
        models: Iterator[tuple[int, Model]], validation_df: DataFrame
    ) -> dict[int, float]:
        group_index, model = next(models)
        if len(groups[group_index]) == 1:
            return {groups[group_index][0]: _error(model.transform(validation_df))}
        iteration_errors = model.evaluateEachIteration(validation_df, "squared")
        return {
            i: iteration_errors[param_maps[i][estimator.maxIter] - 1]
            for i in groups[group_index]
        }

    trials = []
    for train_df, validation_df in splits.pairs:
        models = estimator.fitMultiple(
            train_df, [param_maps[indices[-1]] for indices in groups]
        )
        trials += [partial(evaluate, models, validation_df)] * len(groups)
    results = _run_in_parallel(splits.rows.sparkSession, trials, parallelism)
    return np.array(
        [
            [result[i] for result in results if i in result]
            for i in range(len(param_maps))
        ],
        float,
    )


def _group_candidates_by_shared_fit(
    estimator: Estimator, param_maps: Sequence[dict]
) -> list[list[int]]:
    """Group candidate indices so that only the last candidate in each group needs to be fitted.

    A boosted model with fewer iterations is a prefix of one with more.
    """
    if not (isinstance(estimator, GBTRegressor) and estimator.maxIter in param_maps[0]):
        return [[i] for i in range(len(param_maps))]
    groups = {}
    for i in sorted(
        range(len(param_maps)), key=lambda i: param_maps[i][estimator.maxIter]
    ):
        groups.setdefault(repr(param_maps[i] | {estimator.maxIter: None}), []).append(i)
    return list(groups.values())


def _error(predictions_df: DataFrame) -> float:
    return predictions_df.agg(mean_squared_error("prediction", "label")).first()[0]


def _try_or_none[T](
    regressor: MarketRegressor, step: str, func: Callable[[], T]
) -> T | None:
    try:
        return func()
    except MemoryError:
        raise
    except Exception:
        log.warning("The %s of %s failed", step, regressor.name, exc_info=True)
        return None


def _run_in_parallel[T](
    spark: SparkSession, calls: Iterable[Callable[[], T]], max_workers: int
) -> list[T]:
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(call)) for call in calls
        ]
        return [future.result() for future in futures]
