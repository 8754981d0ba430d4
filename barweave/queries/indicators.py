"""Indicator, rank and label queries on the latest bars. Each returns one row per bar unless noted."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barweave.defaults import BAR_KEY, LABEL_COLUMN
from barweave.operators import calendar, indicators, labels
from barweave.operators.versions import clean_bars
from barweave.plans import refresh_indicators as refresh
from barweave.sources.tables import PRICE_BARS
from barweave.storage import new_folder

# Records loaded before this date form the base table for the incremental refresh.
REFRESH_SINCE = date(2025, 10, 1)


def _load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_bars(PRICE_BARS.load(spark, data_dir))


def _get_max_rows_per_date(spark: SparkSession, data_dir: str) -> int:
    return labels.count_max_rows_per_date(PRICE_BARS.load(spark, data_dir))


def period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily price change and returns over 1, 2, 5 and 21 bars."""
    bars = indicators.with_returns(
        indicators.with_difference(_load_bars(spark, data_dir))
    )
    return bars.select(*BAR_KEY, "close_diff", "ret_1d", "ret_2d", "ret_5d", "ret_21d")


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5-, 21- and 63-bar moving averages of the close and the derived trend features."""
    bars = indicators.with_trend(
        indicators.with_moving_averages(_load_bars(spark, data_dir))
    )
    return bars.select(*BAR_KEY, "ma_5", "ma_21", "ma_63", "ma_ratio_5_21", "mom_21")


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's true range and the 14-bar average true range (ATR)."""
    return indicators.with_true_range(_load_bars(spark, data_dir)).select(
        *BAR_KEY, "true_range", "atr_14"
    )


def return_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volatility, skewness and excess kurtosis of the last 21 daily returns."""
    bars = indicators.with_return_moments(
        indicators.with_returns(_load_bars(spark, data_dir), [1])
    )
    return bars.select(*BAR_KEY, "vol_21", "ret_skew_21", "ret_kurt_21")


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI)."""
    return indicators.with_relative_strength(_load_bars(spark, data_dir)).select(
        *BAR_KEY, "rsi_14"
    )


def macd_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fast and slow EMAs of the close, the MACD line and its signal line."""
    return indicators.with_macd(
        _load_bars(spark, data_dir).select(*BAR_KEY, "close")
    ).drop("close")


def bollinger_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands (20 bars, two standard deviations) and their relative width."""
    bars = indicators.with_bollinger_bands(_load_bars(spark, data_dir))
    return bars.select(*BAR_KEY, "upper_band", "lower_band", "bb_width")


def volume_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily change, 21-bar mean and z-score of volume."""
    bars = indicators.with_volume_features(_load_bars(spark, data_dir))
    return bars.select(*BAR_KEY, "vol_1d", "vol_21_mean", "vol_21_z")


def gap_filled_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns for every date in the shared calendar, forward-filling missing closes."""
    raw_bars = PRICE_BARS.load(spark, data_dir)
    return calendar.compute_gap_filled_returns(
        clean_bars(raw_bars), calendar_of=raw_bars
    )


def momentum_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-sectional percentile rank of each ticker's trailing 21-bar return per date."""
    returns = indicators.with_returns(_load_bars(spark, data_dir), [21]).select(
        *BAR_KEY, "ret_21d"
    )
    return labels.with_cross_sectional_rank(
        returns, "ret_21d", "pct_rank", widest=_get_max_rows_per_date(spark, data_dir)
    )


def forward_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 21-bar forward return with its cross-sectional rank, direction and top-30% labels."""
    returns = labels.with_forward_return(_load_bars(spark, data_dir)).select(
        *BAR_KEY, LABEL_COLUMN
    )
    return labels.with_labels(returns, widest=_get_max_rows_per_date(spark, data_dir))


def approx_top_quantile_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top-30% label for bars with a forward return, using an approximate quantile per date."""
    return labels.estimate_top_labels(
        labels.with_forward_return(_load_bars(spark, data_dir)).select(
            *BAR_KEY, LABEL_COLUMN
        )
    )


def refresh_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an indicator table as of October 2025, then refresh it with all later loads."""
    output_dir = new_folder(spark, "refresh-indicators")
    return refresh.refresh_indicators(
        spark, PRICE_BARS.path_in(data_dir), output_dir, REFRESH_SINCE
    )
