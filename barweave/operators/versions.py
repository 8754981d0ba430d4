"""Deduplicate records to their latest load or run, and replace invalid numeric values with null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, max_by

from barweave.defaults import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    PRICE_COLUMNS,
    prediction_column,
)
from barweave.functions.numeric import (
    finite,
    is_valid_price,
    nan_to_null,
    valid_price,
    valid_volume,
)
from barweave.operators.ordering import get_max_group_rows


def deduplicate_latest(
    df: DataFrame, version_column: str, key: Sequence[str] = BAR_KEY
) -> DataFrame:
    """Return the record with the highest version for each key, preserving its null values.

    Rows with the same key and version must be identical. This uses an aggregate rather than a window, so
    duplicates are combined before the shuffle and a skewed ticker is distributed across tasks
    by date. The result has at most one row per ticker and date.
    """
    agg_exprs = [
        max_by(name, version_column).alias(name)
        for name in df.columns
        if name not in (*key, version_column)
    ]
    return df.groupBy(*key).agg(*agg_exprs, F.max(version_column).alias(version_column))


def repartition_by_ticker(raw_bars: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition by ticker so that :func:`deduplicate_latest` and all per-ticker operations share one shuffle.

    Skewed tickers that exceed the per-task row limit are first deduplicated to the latest record for each date.
    """
    counts = raw_bars.groupBy("ticker").count()
    skewed_tickers = [
        row.ticker
        for row in counts.where(
            col("count") > get_max_group_rows(raw_bars.sparkSession)
        ).collect()
    ]
    if skewed_tickers:
        is_skewed = coalesce(col("ticker").isin(skewed_tickers), isnull("ticker"))
        raw_bars = raw_bars.where(~is_skewed).unionByName(
            deduplicate_latest(raw_bars.where(is_skewed), "load_id")
        )
    return raw_bars.repartition(num_partitions, "ticker")


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return df.withColumns(
        {name: nan_to_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def nullify_invalid_quotes(bars: DataFrame) -> DataFrame:
    """Replace non-positive or non-finite prices, and negative or infinite volumes, with null."""
    validators = {**dict.fromkeys(PRICE_COLUMNS, valid_price), "volume": valid_volume}
    return bars.withColumns(
        {name: validators[name](name) for name in bars.columns if name in validators}
    )


def get_latest_bars(raw_bars: DataFrame) -> DataFrame:
    """Return the latest version of each bar with its ``load_id``. NaN becomes null; other values are unchanged."""
    return without_nan(
        deduplicate_latest(
            raw_bars.select(*BAR_KEY, *BAR_VALUE_COLUMNS, "load_id"), "load_id"
        )
    )


def clean_bars(raw_bars: DataFrame) -> DataFrame:
    """Return the latest version of each bar, replacing invalid prices and volumes with null."""
    return nullify_invalid_quotes(
        deduplicate_latest(raw_bars.drop("adj_close", "loaded_at"), "load_id")
    )


def get_latest_features(features: DataFrame) -> DataFrame:
    """Return the latest features for each ticker and date, replacing NaN with null."""
    return without_nan(deduplicate_latest(features, "run_id").drop("run_id"))


def get_latest_forecasts(predictions: DataFrame) -> DataFrame:
    """Return the latest forecasts and ``run_id`` per ticker and date. Non-finite closes and forecasts become null."""
    value_columns = [
        name
        for name in predictions.columns
        if name == "close" or name.startswith(prediction_column(""))
    ]
    return deduplicate_latest(predictions, "run_id").withColumns(
        {name: finite(name) for name in value_columns}
    )


def get_priced_forecasts(predictions: DataFrame) -> DataFrame:
    """Return the latest forecasts, dropping those without a valid close price."""
    return get_latest_forecasts(predictions).where(is_valid_price("close"))
