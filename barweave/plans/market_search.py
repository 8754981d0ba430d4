"""Grid search job that tunes market-wide regressors, saves the best models and forecasts the test period."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml import Model, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barweave import storage
from barweave.defaults import (
    BAR_KEY,
    FEATURE_COLUMNS,
    LABEL_COLUMN,
    MODELS,
    TEST_START,
    prediction_column,
)
from barweave.functions.numeric import finite
from barweave.functions.statistics import mean_squared_error
from barweave.models import pooled
from barweave.models.pooled_ridge import PooledRidge
from barweave.models.pooled_search import (
    TuningResult,
    MarketRegressor,
    TimeSplits,
    tune_regressors,
)
from barweave.models.search import FAILED, TUNED
from barweave.models.tuning import settings_title
from barweave.operators.evaluation import with_ensemble
from barweave.operators.reshape import select_period
from barweave.plans.inputs import read_features, read_unlabelled
from barweave.plans.train_models import LEARNERS
from barweave.sources import stages
from barweave.sources.editions import Editions
from barweave.sources.tables import Table, double_columns

MODELS_FOLDER = "tuned_models"
FORECASTS_FOLDER = "tuned_forecasts"

_FITS = Table(
    "fits",
    {
        "place": "int",
        "model": "string",
        "status": "string",
        "params": "map<string,string>",
    },
)
_REPORT = Table(
    "search_report",
    {
        "model": "string",
        "settings": "string",
        **double_columns("cv_mse", "baseline_mse"),
        "chosen": "boolean",
    }
    | double_columns("test_mse"),
)

# Maps the per-ticker learners' hyperparameter names to MLlib tree estimator params.
_TREE_PARAMS = {
    "trees": "numTrees",
    "rounds": "maxIter",
    "max_depth": "maxDepth",
    "min_leaf": "minInstancesPerNode",
}
_PARAM_COMPLEXITY_ORDER = ("alpha", "max_depth", "min_leaf", "trees", "rounds")

# The search trains thousands of trees, several forests in parallel, and shuffles every node's statistics. Use fewer
# bins than for a standalone forest, and limit each forest to a small share of executor memory.
_FOREST_LIMITS = {"maxBins": 64, "maxMemoryInMB": 32}


def standard_regressor(name: str) -> MarketRegressor:
    """Build the market-wide 'ridge', 'rf' or 'hgb' regressor with the matching per-ticker learner's parameter grid."""
    estimators = {
        "ridge": PooledRidge,
        "rf": lambda: pooled.random_forest().setParams(**_FOREST_LIMITS),
        "hgb": pooled.boosted_trees,
    }
    grid = LEARNERS[name].grid
    return MarketRegressor(
        name,
        estimators[name](),
        grid,
        _TREE_PARAMS,
        [*filter(grid.get, _PARAM_COMPLEXITY_ORDER)],
    )


def search_market_models(
    spark: SparkSession,
    features: str,
    output: str,
    models: Sequence[str | MarketRegressor] = MODELS,
    test_start: date = TEST_START,
) -> DataFrame:
    """Tune market-wide models on three time-series splits, refit the best, and report every candidate's MSE.

    Each entry in ``models`` is a built-in model name or a custom regressor. The refitted models and their ``fits``
    metadata are saved as a new version under ``<output>/tuned_models``. The test-period forecasts and the report
    overwrite ``tuned_forecasts`` and ``search_report``.
    """
    report_path = storage.output_folder(spark, output, _REPORT.name, features)
    forecasts_path = storage.output_folder(spark, output, FORECASTS_FOLDER, features)
    df = read_features(spark, features)
    splits = TimeSplits.of(pooled.build_training_set(df, FEATURE_COLUMNS, test_start))
    fits = tune_regressors(
        splits,
        [
            standard_regressor(model) if isinstance(model, str) else model
            for model in models
        ],
    )
    _save_fits(spark, output, fits)

    fitted = {fit.regressor.name: fit.model for fit in fits}
    scored = stages.write_stage(
        _score_features(fitted, select_period(df, test_start), [LABEL_COLUMN]),
        forecasts_path,
    )
    mse_exprs = [
        mean_squared_error(prediction_column(name), finite(LABEL_COLUMN))
        for name in fitted
    ]
    baseline_mse = splits.baseline_error()
    rows = [
        row
        for pair in zip(fits, scored.agg(*mse_exprs).first())
        for row in _build_report_rows(*pair, baseline_mse)
    ]
    return stages.write_stage(
        _REPORT.create(spark, rows if splits.pairs else []).coalesce(1), report_path
    )


def score_market_models(
    spark: SparkSession,
    features: str,
    trained: str,
    output: str,
    start: date = TEST_START,
) -> DataFrame:
    """Score feature rows with the latest tuned market-wide models and their ensemble."""
    version_path = _get_latest_version_path(spark, trained)
    models = {
        fit.model: (
            None
            if fit.status == FAILED
            else PipelineModel.load(storage.join(version_path, str(fit.place)))
        )
        for fit in read_tuned_fits(spark, trained).orderBy("place").collect()
    }
    forecasts = _score_features(
        models, select_period(read_unlabelled(spark, features), start)
    )
    return stages.write_stage(
        forecasts, storage.output_folder(spark, output, FORECASTS_FOLDER, features)
    )


def read_tuned_fits(spark: SparkSession, trained: str) -> DataFrame:
    """Read each model's ``status`` and explicitly set ``params`` from the latest search."""
    return stages.read_stage(
        spark, _FITS, storage.join(_get_latest_version_path(spark, trained), _FITS.name)
    )


def _editions(spark: SparkSession, output: str) -> Editions:
    return Editions(
        spark,
        storage.join(output, MODELS_FOLDER),
        marker=f"{_FITS.name}/{storage.SUCCESS_MARKER}",
    )


def _get_latest_version_path(spark: SparkSession, trained: str) -> str:
    versions = _editions(spark, trained)
    if not versions.count():
        raise FileNotFoundError(
            f"There are no tuned models at {versions.folder}; search for them first"
        )
    return versions.path(versions.count() - 1)


def _save_fits(spark: SparkSession, output: str, fits: Sequence[TuningResult]) -> None:
    """Save the models as a new version, writing the metadata last so scoring never loads an incomplete version."""
    versions, metadata = _editions(spark, output), []
    version_path = versions.path(versions.count())
    for index, fit in enumerate(fits):
        params = (
            None
            if fit.model is None
            else {name: str(value) for name, value in fit.settings.items()}
        )
        metadata.append(
            {
                "place": index,
                "model": fit.regressor.name,
                "status": fit.status,
                "params": params,
            }
        )
        if fit.model is not None:
            PipelineModel([fit.model]).write().overwrite().save(
                storage.join(version_path, str(index))
            )
    stages.write_stage(
        _FITS.create(spark, metadata).coalesce(1),
        storage.join(version_path, _FITS.name),
    )


def _score_features(
    models: Mapping[str, Model | None],
    features: DataFrame,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    df = features.select(
        *BAR_KEY,
        *extra_cols,
        array_to_vector(pooled.build_feature_vector(FEATURE_COLUMNS)).alias("features"),
    )
    for name, model in models.items():
        scored = (
            df.withColumn("prediction", lit(None).cast("double"))
            if model is None
            else model.transform(df)
        )
        df = scored.select(
            *df.columns, finite("prediction").alias(prediction_column(name))
        )
    return with_ensemble(df.drop("features"), list(models))


def _build_report_rows(
    fit: TuningResult, test_mse: float | None, baseline_mse: float | None
) -> list[dict]:
    candidates = fit.regressor.candidates
    return [
        {
            "model": fit.regressor.name,
            "settings": settings_title(params),
            "cv_mse": mse,
            "baseline_mse": baseline_mse,
        }
        | {"chosen": (is_chosen := fit.status == TUNED and params == fit.settings)}
        | {"test_mse": test_mse if is_chosen else None}
        for params, mse in zip(candidates, fit.errors or [None] * len(candidates))
    ]
