"""Streaming jobs. Each processes all available data in its source table and returns its final output table."""

from pyspark.sql import DataFrame, SparkSession

from barweave.plans.market_models import train_pooled_ridge
from barweave.sources.tables import (
    BOOKED_FILLS,
    FEATURE_ROWS,
    FORECAST_ROWS,
    PRICE_BARS,
)
from barweave.storage import new_folder
from barweave.streaming import bars, fills, forecasts, macd


def stream_current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest version of each bar from the raw bar stream."""
    return bars.stream_current_bars(
        spark, PRICE_BARS.path_in(data_dir), new_folder(spark, "stream-bars")
    )


def stream_latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a snapshot of each ticker's latest indicators."""
    return bars.stream_latest_indicators(
        spark, PRICE_BARS.path_in(data_dir), new_folder(spark, "stream-board")
    )


def stream_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each ticker's EMAs in arrival order and track skipped rows."""
    return macd.stream_macd(
        spark, PRICE_BARS.path_in(data_dir), new_folder(spark, "stream-macd")
    )


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, duplicates and invalid closes per load date."""
    return bars.stream_load_monitor(
        spark, PRICE_BARS.path_in(data_dir), new_folder(spark, "stream-monitor")
    )


def stream_ridge_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a market-wide ridge model, then score the test period's feature rows as they arrive."""
    features_path = FEATURE_ROWS.path_in(data_dir)
    output_dir = new_folder(spark, "stream-scores")
    train_pooled_ridge(spark, features_path, output_dir)
    return forecasts.stream_ridge_scoring(
        spark, features_path, trained=output_dir, output=output_dir
    )


def stream_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current entry and exit signals after processing all scoring runs."""
    return forecasts.stream_signals(
        spark, FORECAST_ROWS.path_in(data_dir), new_folder(spark, "stream-signals")
    )


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly accuracy over all incoming forecasts."""
    return forecasts.stream_model_metrics(
        spark,
        FORECAST_ROWS.path_in(data_dir),
        PRICE_BARS.path_in(data_dir),
        new_folder(spark, "stream-metrics"),
    )


def stream_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each account's shares, fees and cash from the stream of fill messages."""
    return fills.stream_positions(
        spark, BOOKED_FILLS.path_in(data_dir), new_folder(spark, "stream-positions")
    )
