"""Jobs that train and save a single market-wide model and use it for scoring."""

from datetime import date

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from barweave import storage
from barweave.defaults import CAUSAL_FEATURES, FEATURE_COLUMNS, TEST_START
from barweave.models import pooled
from barweave.operators.reshape import select_period
from barweave.plans.inputs import read_features
from barweave.sources import stages

MODEL_FOLDER = "pooled_model"
FORECASTS_FOLDER = "pooled_forecasts"

ESTIMATORS = {"rf": pooled.random_forest, "hgb": pooled.boosted_trees}


def forecast_with_estimator(
    features: DataFrame,
    estimator: Estimator,
    output: str,
    test_start: date = TEST_START,
) -> DataFrame:
    """Fit any MLlib regressor on all tickers' history, save it, and forecast the test period."""
    model = pooled.fit_estimator(
        pooled.build_training_set(features, FEATURE_COLUMNS, test_start), estimator
    )
    if model is not None:
        # Wrap the model in a PipelineModel so it can be loaded without knowing its class.
        PipelineModel([model]).write().overwrite().save(
            storage.join(output, MODEL_FOLDER)
        )
    return pooled.forecast(model, select_period(features, test_start))


def train_pooled_trees(
    spark: SparkSession,
    features: str,
    output: str,
    estimator: str = "rf",
    test_start: date = TEST_START,
) -> DataFrame:
    """Train a market-wide random forest ('rf') or boosted model ('hgb') and save it with its test-period forecasts."""
    forecasts = forecast_with_estimator(
        read_features(spark, features), ESTIMATORS[estimator](), output, test_start
    )
    return stages.write_stage(
        forecasts, storage.output_folder(spark, output, FORECASTS_FOLDER, features)
    )


def score_pooled_trees(
    spark: SparkSession,
    features: str,
    trained: str,
    output: str,
    start: date = TEST_START,
) -> DataFrame:
    """Score feature rows with a saved market-wide random forest or boosted model."""
    path = storage.join(trained, MODEL_FOLDER)
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"There is no model at {path}; train it first")
    forecasts = pooled.forecast(
        PipelineModel.load(path), select_period(read_features(spark, features), start)
    )
    return stages.write_stage(
        forecasts, storage.output_folder(spark, output, FORECASTS_FOLDER, features)
    )


def train_pooled_ridge(
    spark: SparkSession, features: str, output: str, before: date = TEST_START
) -> DataFrame:
    """Train and save a market-wide ridge model for stream scoring, using only features without look-ahead."""
    model = pooled.fit_ridge(
        pooled.build_training_set(
            read_features(spark, features), CAUSAL_FEATURES, before
        )
    )
    return stages.write_stage(
        model,
        storage.output_folder(spark, output, pooled.POOLED_LINEAR_MODEL.name, features),
    )
