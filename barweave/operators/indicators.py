"""Technical indicators over clean bars. Every operator adds columns and keeps all rows.

``by`` names the columns that identify a series. All indicators share one window ordering, so any chain
of them needs a single shuffle and sort, as long as the exponential moving averages (EMAs) come last. A null
bar still counts as a row in every window frame that includes it.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sqrt, when
from pyspark.sql.types import DoubleType, StructField, StructType

from barweave.defaults import TICKER_KEY
from barweave.functions.numeric import relative_change
from barweave.functions.windows import lag_value, rolling_mean, with_rolling_moments

# Added to denominators to avoid division by zero.
EPSILON = 1e-9

# Below this variance, skew and kurtosis would be dominated by floating-point error.
MIN_VARIANCE = 1e-14


def past_return(bars: int, by: Sequence[str] = TICKER_KEY) -> Column:
    """Compute the close-to-close return over the last ``bars`` rows. Gaps are not filled."""
    return relative_change("close", lag_value("close", bars, by))


def with_returns(
    bars: DataFrame,
    periods: Sequence[int] = (1, 2, 5, 21),
    by: Sequence[str] = TICKER_KEY,
) -> DataFrame:
    """Add ``ret_<k>d``, the return over the last k bars, for each period."""
    return bars.withColumns(
        {f"ret_{period}d": past_return(period, by) for period in periods}
    )


def with_difference(
    bars: DataFrame, column: str = "close", by: Sequence[str] = TICKER_KEY
) -> DataFrame:
    """Add ``<column>_diff``, the change since the previous bar."""
    return bars.withColumn(f"{column}_diff", col(column) - lag_value(column, 1, by))


def with_moving_averages(
    bars: DataFrame,
    windows: Sequence[int] = (5, 21, 63),
    by: Sequence[str] = TICKER_KEY,
) -> DataFrame:
    """Add ``ma_<n>``, the simple moving average of the last n closes, for each window."""
    return bars.withColumns(
        {f"ma_{window}": rolling_mean("close", window, by) for window in windows}
    )


def with_trend(averages: DataFrame, fast: int = 5, slow: int = 21) -> DataFrame:
    """Add the relative difference of the fast average (``ma_ratio_*``) and the close (``mom_*``) from the slow average."""
    return averages.withColumns(
        {
            f"ma_ratio_{fast}_{slow}": relative_change(f"ma_{fast}", f"ma_{slow}"),
            f"mom_{slow}": relative_change("close", f"ma_{slow}"),
        }
    )


def with_true_range(
    bars: DataFrame, window: int = 14, by: Sequence[str] = TICKER_KEY
) -> DataFrame:
    """Add ``true_range``, a bar's range including the gap from the previous close, and its average ``atr_<n>``.

    Null terms are skipped, so the first bar gives high minus low. ATR uses a simple moving average, not Wilder smoothing.
    """
    high = col("high")
    low = col("low")
    prev_close = lag_value("close", 1, by)
    true_range_df = bars.withColumn(
        "true_range",
        greatest(high - low, F.abs(high - prev_close), F.abs(low - prev_close)),
    )
    return true_range_df.withColumn(
        f"atr_{window}", rolling_mean("true_range", window, by)
    )


def with_return_moments(
    returns: DataFrame, window: int = 21, by: Sequence[str] = TICKER_KEY
) -> DataFrame:
    """Add the rolling sample standard deviation (``vol_<n>``), skew and excess kurtosis of ``ret_1d``.

    Skew and kurtosis include small-sample bias corrections. Constant returns give skew 0 and kurtosis -3.
    """
    n = window
    m2, m3, m4 = (col(f"_returns.m{order}") for order in (2, 3, 4))
    skew = m3 / (m2 * sqrt(m2)) * (math.sqrt(n * (n - 1)) / (n - 2))
    kurtosis = ((n + 1) * (m4 / (m2 * m2) - 3) + 6) * ((n - 1) / ((n - 2) * (n - 3)))
    features = {
        f"vol_{n}": col("_returns.deviation"),
        f"ret_skew_{n}": when(m2 == 0, 0.0).when(m2 > MIN_VARIANCE, skew),
        f"ret_kurt_{n}": when(m2 == 0, -3.0).when(m2 > MIN_VARIANCE, kurtosis),
    }
    return (
        with_rolling_moments(returns, "ret_1d", n, "_returns", by)
        .withColumns(features)
        .drop("_returns")
    )


def with_relative_strength(
    bars: DataFrame, window: int = 14, by: Sequence[str] = TICKER_KEY
) -> DataFrame:
    """Add ``rsi_<n>``, computed from simple moving averages of gains and losses.

    A null change is treated as zero, so flat or missing prices give 0 rather than 50 or null.
    """
    change = col("_change")
    avg_gain = rolling_mean(greatest(change, lit(0.0)), window, by)
    avg_loss = rolling_mean(greatest(-change, lit(0.0)), window, by)
    changes_df = bars.withColumn("_change", col("close") - lag_value("close", 1, by))
    return changes_df.withColumn(
        f"rsi_{window}", 100 - 100 / (1 + avg_gain / (avg_loss + EPSILON))
    ).drop("_change")


def with_bollinger_bands(
    bars: DataFrame,
    window: int = 20,
    deviations: float = 2.0,
    by: Sequence[str] = TICKER_KEY,
) -> DataFrame:
    """Add ``upper_band`` and ``lower_band`` around the rolling mean close, and ``bb_width`` relative to that mean."""
    middle_band = col("_closes.mean")
    half_width = deviations * col("_closes.deviation")
    bands = {
        "upper_band": middle_band + half_width,
        "lower_band": middle_band - half_width,
        "bb_width": 2 * half_width / (middle_band + EPSILON),
    }
    return (
        with_rolling_moments(bars, "close", window, "_closes", by)
        .withColumns(bands)
        .drop("_closes")
    )


def with_volume_features(
    bars: DataFrame, window: int = 21, by: Sequence[str] = TICKER_KEY
) -> DataFrame:
    """Add the volume's daily relative change ``vol_1d``, rolling mean ``vol_<n>_mean`` and z-score ``vol_<n>_z``.

    Positive volume after a zero-volume day gives an infinite change, which winsorization later caps.
    """
    volume = col("volume")
    prev_volume = col("_previous")
    mean = col("_volumes.mean")
    stddev = col("_volumes.deviation")
    features = {
        "vol_1d": when((prev_volume == 0) & (volume > 0), math.inf).otherwise(
            relative_change(volume, prev_volume)
        ),
        f"vol_{window}_mean": mean,
        f"vol_{window}_z": (volume - mean) / (stddev + EPSILON),
    }
    lagged_df = bars.withColumn("_previous", lag_value(volume, 1, by))
    moments_df = with_rolling_moments(lagged_df, "volume", window, "_volumes", by)
    return moments_df.withColumns(features).drop("_previous", "_volumes")


def with_ema(
    bars: DataFrame, span: int, column: str = "close", by: Sequence[str] = TICKER_KEY
) -> DataFrame:
    """Add ``ema_<span>``, the exponential moving average of a column over the whole series.

    The EMA is seeded with the first value and carried forward over nulls, during which its weight keeps decaying.
    """
    return _with_recursive_indicators(
        bars, [column], [f"ema_{span}"], lambda values: [_ema(values, span)], by
    )


def with_macd(
    bars: DataFrame,
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    by: Sequence[str] = TICKER_KEY,
) -> DataFrame:
    """Add fast and slow EMAs as in :func:`with_ema`, their difference ``macd`` and its signal line ``macd_sig``."""

    def compute_macd(close: pd.Series) -> list[pd.Series]:
        fast_ema = _ema(close, fast)
        slow_ema = _ema(close, slow)
        return [
            fast_ema,
            slow_ema,
            fast_ema - slow_ema,
            _ema(fast_ema - slow_ema, signal),
        ]

    return _with_recursive_indicators(
        bars,
        ["close"],
        [f"ema_{fast}", f"ema_{slow}", "macd", "macd_sig"],
        compute_macd,
        by,
    )


def with_resumed_emas(
    bars: DataFrame, spans: Sequence[int], state: str, by: Sequence[str] = TICKER_KEY
) -> DataFrame:
    """Add ``ema_<span>`` of the close as in :func:`with_ema`, and ``idle``, the bar count since the last non-null close.

    For incremental updates, a series may be the tail of a longer one. Its leading rows then hold these values from an
    earlier call in the ``state`` array column, and the remaining rows resume from the last saved state.
    """

    def compute_emas(close: pd.Series, states: pd.Series) -> list[pd.Series]:
        return list(
            map(pd.Series, _resume_emas(close, _known(states, len(spans) + 1), spans).T)
        )

    return _with_recursive_indicators(
        bars,
        ["close", state],
        [*(f"ema_{span}" for span in spans), "idle"],
        compute_emas,
        by,
    )


def with_resumed_macd(
    bars: DataFrame,
    state: str,
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    by: Sequence[str] = TICKER_KEY,
) -> DataFrame:
    """Add the :func:`with_macd` columns and ``idle`` incrementally, as in :func:`with_resumed_emas`.

    Here ``state`` holds the fast EMA, the slow EMA, the signal line and ``idle``.
    """

    def compute_macd(close: pd.Series, states: pd.Series) -> list[pd.Series]:
        saved_states = _known(states, 4)
        fast_ema, slow_ema, gap_lengths = _resume_emas(
            close, saved_states[:, [0, 1, 3]], [fast, slow]
        ).T
        # MACD is non-null on every bar from a series' first close onward, so the signal line's idle count is zero.
        signal_line, _ = _resume_emas(
            pd.Series(fast_ema - slow_ema), saved_states[:, 2:] * [1, 0], [signal]
        ).T
        return list(
            map(
                pd.Series,
                [fast_ema, slow_ema, fast_ema - slow_ema, signal_line, gap_lengths],
            )
        )

    output_columns = [f"ema_{fast}", f"ema_{slow}", "macd", "macd_sig", "idle"]
    return _with_recursive_indicators(
        bars, ["close", state], output_columns, compute_macd, by
    )


def _known(states: pd.Series, state_size: int) -> np.ndarray:
    return np.array(states.dropna().tolist(), float).reshape(-1, state_size)


def _resume_emas(
    values: pd.Series, saved_states: np.ndarray, spans: Sequence[int]
) -> np.ndarray:
    """Return each row's EMAs and row count since the last non-null value. Leading rows come from ``saved_states``."""
    *last_emas, last_gap_length = (
        saved_states[-1] if len(saved_states) else [math.nan] * len(spans) + [0]
    )
    padded_values = np.concatenate(
        [np.full(int(last_gap_length), math.nan), values[len(saved_states) :]]
    )
    positions = np.arange(1, len(padded_values) + 1)
    gap_lengths = positions - np.maximum.accumulate(
        positions * ~np.isnan(padded_values)
    )
    emas = [
        _ema(pd.Series(np.append(last_ema, padded_values)), span)[1:]
        for last_ema, span in zip(last_emas, spans)
    ]
    return np.vstack(
        [saved_states, np.column_stack([*emas, gap_lengths])[int(last_gap_length) :]]
    )


def _ema(values: pd.Series, span: int) -> pd.Series:
    return values.ewm(span=span, adjust=False).mean()


def _with_recursive_indicators(
    bars: DataFrame,
    input_columns: Sequence[str],
    output_columns: Sequence[str],
    compute_fn: Callable[..., Sequence[pd.Series]],
    by: Sequence[str],
) -> DataFrame:
    """Add indicators that depend on their own previous values, which window functions cannot express.

    Each series is processed with ``applyInArrow``. This reuses the partitioning of earlier windows but does not
    preserve it downstream, so these indicators are best added last.
    """

    def append_indicators(table: pa.Table) -> pa.Table:
        table = table.sort_by("date")
        for name, values in zip(
            output_columns,
            compute_fn(*(table[column].to_pandas() for column in input_columns)),
        ):
            table = table.append_column(name, pa.array(values, pa.float64()))
        return table

    schema = StructType(
        [
            *bars.schema.toNullable(),
            *[StructField(name, DoubleType()) for name in output_columns],
        ]
    )
    return bars.groupBy(*by).applyInArrow(append_indicators, schema)
