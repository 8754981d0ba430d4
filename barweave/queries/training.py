"""Queries for fold planning and for training per-ticker and market-wide models on the feature table."""

from datetime import date

from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barweave.defaults import (
    BAR_KEY,
    CAUSAL_FEATURES,
    FEATURE_COLUMNS,
    SEED,
    TEST_START,
)
from barweave.models import folds, logistic, pooled, ridge, tuning
from barweave.models.custom import CustomRegressor, SimilarDays
from barweave.models.pooled_search import MarketRegressor
from barweave.models.search import Learner
from barweave.models.trees import BoostedTrees, RandomForest
from barweave.models.walk_forward import WalkForward, build_fit_log
from barweave.operators.versions import get_latest_features
from barweave.plans import (
    market_models,
    market_search,
    model_store,
    ridge_store,
    train_models,
)
from barweave.sources.tables import FEATURE_ROWS
from barweave.storage import new_folder

# Persisted models are trained on rows before this date.
MODEL_CUTOFF_DATE = date(2025, 1, 1)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_features(FEATURE_ROWS.load(spark, data_dir))


def _with_hyperparameters(
    forecasts: DataFrame, learner: Learner, kind: str
) -> DataFrame:
    param_columns = [
        col("params")[name].cast(kind).alias(name) for name in learner.grid
    ]
    return forecasts.select(*BAR_KEY, "fold", *param_columns, "prediction")


def _ridge_forecasts(trainer: WalkForward) -> DataFrame:
    learner = ridge.Ridge()
    return _with_hyperparameters(
        trainer.forecasts(trainer.fit([learner]), learner.name), learner, "double"
    )


def _tree_forecasts(spark: SparkSession, data_dir: str, learner: Learner) -> DataFrame:
    trainer = WalkForward(_features(spark, data_dir))
    fits = train_models.fit_and_record(
        trainer, [learner], new_folder(spark, f"train-{learner.name}")
    )
    return _with_hyperparameters(trainer.forecasts(fits, learner.name), learner, "int")


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's indexed feature vectors and labels, with missing values filled with zero."""
    return folds.design_matrix(_features(spark, data_dir))


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ticker's available history and its number of scorable rows and folds."""
    return folds.history_coverage(_features(spark, data_dir))


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and scoring date ranges for each ticker and fold."""
    return folds.fold_calendar(_features(spark, data_dir))


def time_series_cv_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fold's three validation splits, with the MSE of a constant baseline forecast."""
    return folds.validation_splits(_features(spark, data_dir))


def fold_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and scale of each feature in each training window."""
    return folds.fold_scalers(_features(spark, data_dir))


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge coefficients for each training window, fitted with the default penalty."""
    untuned_ridge = ridge.Ridge(alphas=())
    return ridge.build_coefficient_table(
        ridge.ridge_models(WalkForward(_features(spark, data_dir)), untuned_ridge)
    )


def ridge_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ridge penalty's validation error and the best penalty for each training window."""
    return ridge.get_grid_scores(
        ridge.ridge_models(WalkForward(_features(spark, data_dir)))
    )


def tuning_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the selected ridge penalties, their stability and the number of failed retrains per ticker."""
    return ridge.summarize_tuning_history(
        ridge.ridge_models(WalkForward(_features(spark, data_dir)))
    )


def model_tuning_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the selected ridge, forest and boosting hyperparameters and their stability per ticker."""
    learners = list(train_models.LEARNERS.values())
    output_dir = new_folder(spark, "tune-models")
    fits = train_models.fit_and_record(
        WalkForward(_features(spark, data_dir)), learners, output_dir
    )
    return tuning.settings_history(
        build_fit_log(fits, list(train_models.LEARNERS)), learners
    )


def ridge_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-sample ridge forecasts, retuning every 63 rows on the preceding 504."""
    return _ridge_forecasts(WalkForward(_features(spark, data_dir)))


def causal_ridge_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ridge forecasts without the look-ahead feature, using a purge gap so all training labels are known."""
    return _ridge_forecasts(
        WalkForward(_features(spark, data_dir), folds.CAUSAL_PLAN, CAUSAL_FEATURES)
    )


def forest_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-sample random forest forecasts, retuning every 63 rows on the preceding 504."""
    return _tree_forecasts(spark, data_dir, RandomForest())


def boosting_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-sample boosted tree forecasts, retuning every 63 rows on the preceding 504."""
    return _tree_forecasts(spark, data_dir, BoostedTrees())


def custom_model_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and score a custom regressor (nearest neighbours) alongside ridge, and ensemble the two."""
    learners = [
        ridge.Ridge(),
        CustomRegressor("similar_days", SimilarDays, {"days": (10, 25, 50)}),
    ]
    trainer = WalkForward(_features(spark, data_dir))
    return train_models.predict_out_of_sample(
        trainer, learners, new_folder(spark, "train-custom")
    ).drop(*FEATURE_COLUMNS)


def train_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run walk-forward training for ridge, forest and boosting, and save the individual and ensemble predictions."""
    output_dir = new_folder(spark, "train-models")
    return train_models.train_models(
        spark, FEATURE_ROWS.path_in(data_dir), output_dir
    ).drop(*FEATURE_COLUMNS)


def retrain_due_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the ridge models due before the test period, then add the rest in an incremental run."""
    features_path = FEATURE_ROWS.path_in(data_dir)
    output_dir = new_folder(spark, "retrain")
    ridge_store.retrain_due_folds(spark, features_path, output_dir, before=TEST_START)
    models = ridge_store.retrain_due_folds(spark, features_path, output_dir).withColumn(
        "added", col("run") > 0
    )
    return models.select(
        *folds.FOLD_KEY,
        "score_start",
        "added",
        "status",
        "alpha",
        "intercept",
        "coefficients",
    )


def stored_ridge_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a ridge model store, then score every row using only the saved models."""
    features_path = FEATURE_ROWS.path_in(data_dir)
    output_dir = new_folder(spark, "ridge-store")
    ridge_store.retrain_due_folds(spark, features_path, output_dir)
    return ridge_store.score_with_store(
        spark, features_path, trained=output_dir, output=output_dir
    )


def score_new_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each fold's ridge, forest and boosted models as of 2025, then use them to score historical and new dates."""
    features_path = FEATURE_ROWS.path_in(data_dir)
    model_dir = new_folder(spark, "model-store")
    model_store.store_models(spark, features_path, model_dir, before=MODEL_CUTOFF_DATE)
    return model_store.score_days(
        spark, features_path, model_dir, new_folder(spark, "score-days")
    )


def pooled_ridge_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts from a market-wide ridge model, refitted every 63 dates."""
    return pooled.forecast_ridge_walk_forward(_features(spark, data_dir))


def pooled_forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a market-wide random forest, then forecast the test period."""
    output_dir = new_folder(spark, "pooled-forest")
    return market_models.forecast_with_estimator(
        _features(spark, data_dir), pooled.random_forest(), output_dir
    )


def pooled_boosting_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a market-wide boosted tree model, then forecast the test period."""
    output_dir = new_folder(spark, "pooled-boosting")
    return market_models.forecast_with_estimator(
        _features(spark, data_dir), pooled.boosted_trees(), output_dir
    )


def pooled_grid_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation errors for the market-wide ridge, forest and boosting grids, and the best models' test errors."""
    return market_search.search_market_models(
        spark, FEATURE_ROWS.path_in(data_dir), new_folder(spark, "market-search")
    )


def custom_pooled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the test period with saved custom MLlib models: a tuned elastic net and an untuned decision tree."""
    regressors = [
        MarketRegressor(
            "net",
            LinearRegression(),
            {"regParam": (0.0001, 0.001, 0.01), "elasticNetParam": (0.1, 0.9)},
        ),
        MarketRegressor(
            "tree", DecisionTreeRegressor(minInstancesPerNode=20, seed=SEED)
        ),
    ]
    features_path = FEATURE_ROWS.path_in(data_dir)
    model_dir = new_folder(spark, "custom-search")
    market_search.search_market_models(spark, features_path, model_dir, regressors)
    return market_search.score_market_models(
        spark, features_path, model_dir, new_folder(spark, "custom-scores")
    )


def pooled_lasso_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features a market-wide lasso model selects at three regularization strengths."""
    return pooled.compute_lasso_path(_features(spark, data_dir))


def direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a price increase for each test row with a market-wide logistic regression."""
    return logistic.predict_up_probabilities(_features(spark, data_dir))
