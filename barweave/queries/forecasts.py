"""Queries that evaluate, blend and export the forecast table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from barweave.defaults import ENSEMBLE, TEST_START, VALIDATION_START, prediction_column
from barweave.models.blending import blend_weights
from barweave.operators import evaluation, signals, watchlists
from barweave.operators.labels import count_max_rows_per_date, with_forward_return
from barweave.operators.reshape import select_period
from barweave.operators.versions import get_priced_forecasts
from barweave.plans import export_forecasts as export
from barweave.sources.tables import FORECAST_ROWS, WATCHLISTS
from barweave.storage import new_folder


def _load_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_priced_forecasts(FORECAST_ROWS.load(spark, data_dir))


def _load_labelled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_forward_return(_load_forecasts(spark, data_dir))


def _get_max_rows_per_date(spark: SparkSession, data_dir: str) -> int:
    return count_max_rows_per_date(FORECAST_ROWS.load(spark, data_dir))


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlation, directional accuracy and R squared for each model and the ensemble from 2012 to 2022."""
    return evaluation.build_validation_report(_load_labelled_forecasts(spark, data_dir))


def metrics_by_ticker_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast metrics by ticker, year and model."""
    labelled = _load_labelled_forecasts(spark, data_dir).withColumn(
        "year", year("date")
    )
    return evaluation.compute_forecast_metrics(labelled, by=["ticker", "year"])


def daily_information_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-sectional information coefficient (IC) and rank IC for each date and model."""
    return evaluation.compute_daily_ic(
        _load_labelled_forecasts(spark, data_dir),
        widest=_get_max_rows_per_date(spark, data_dir),
    )


def forecast_horizon_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's IC and directional accuracy at horizons from one day to one quarter."""
    decay = evaluation.compute_horizon_decay(_load_forecasts(spark, data_dir))
    return decay.select("model", "horizon", "sample_size", "ic", "dir_acc")


def forecast_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate forward returns by year and daily quintile of the ridge forecasts."""
    return evaluation.compute_bucket_returns(
        _load_labelled_forecasts(spark, data_dir),
        widest=_get_max_rows_per_date(spark, data_dir),
    )


def best_model_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model with the lowest validation error for each ticker and report its test error."""
    return evaluation.select_best_model_per_ticker(
        _load_labelled_forecasts(spark, data_dir)
    )


def ensemble_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weights for the three models that minimize each ticker's validation error."""
    return blend_weights(
        evaluation.filter_common_sample(
            select_period(
                _load_labelled_forecasts(spark, data_dir), VALIDATION_START, TEST_START
            )
        )
    )


def daily_top_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten ensemble forecasts above the entry threshold for each date."""
    return signals.select_top_picks(
        evaluation.with_ensemble(_load_forecasts(spark, data_dir)), ENSEMBLE
    )


def forecast_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each watchlist's date-by-ticker matrix of ridge forecasts, averaged over all runs."""
    forecasts = FORECAST_ROWS.load(spark, data_dir)
    return watchlists.mean_matrix(
        WATCHLISTS.load(spark, data_dir), forecasts, prediction_column("ridge")
    )


def export_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest forecasts and their ensemble as sorted CSV, and read them back."""
    return export.export_forecasts(
        spark, FORECAST_ROWS.path_in(data_dir), new_folder(spark, "export-forecasts")
    )
