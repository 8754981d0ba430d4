"""The indicator queries in DuckDB SQL.

Each indicator is a list of SELECT expressions over ``bars``, so that the feature panels can combine them.
"""

from barweave.queries.shared_sql import (
    BARS,
    BY_DATE,
    average_rank,
    format_each,
    rolling_aggregate,
)


def return_columns(window_spec: str = BY_DATE) -> str:
    """Build SELECT expressions for trailing returns."""
    return format_each(
        f"close / lag(close, {{0}}) OVER ({window_spec}) - 1 AS ret_{{0}}d",
        (1, 2, 5, 21),
    )


def lag_lead_columns(window_spec: str = BY_DATE) -> str:
    """Build SELECT expressions for the columns derived with ``lag`` or ``lead``."""
    prev_close = f"lag(close) OVER ({window_spec})"
    return f"""close - {prev_close} AS close_diff, {return_columns(window_spec)},
        greatest(high - low, abs(high - {prev_close}), abs(low - {prev_close})) AS true_range,
        lag(volume) OVER ({window_spec}) AS last_volume, lead(close, 21) OVER ({window_spec}) / close - 1 AS forward_return_21d"""


def moving_average_columns(window_spec: str = BY_DATE) -> str:
    """Build SELECT expressions for moving averages and trend features."""
    averages = ", ".join(
        f"{rolling_aggregate('avg', 'close', size, window_spec)} AS ma_{size}"
        for size in (5, 21, 63)
    )
    return f"{averages}, ma_5 / ma_21 - 1 AS ma_ratio_5_21, close / ma_21 - 1 AS mom_21"


def rsi_column(window_spec: str = BY_DATE) -> str:
    """Build the SELECT expression for the 14-bar relative strength index."""
    gain, loss = (
        rolling_aggregate("avg", f"greatest({sign}close_diff, 0)", 14, window_spec)
        for sign in "+-"
    )
    return f"100 - 100 / (1 + {gain} / ({loss} + 1e-9)) AS rsi_14"


def _rolling_stddev(expr: str, window_size: int, window_spec: str) -> str:
    is_constant = f"{rolling_aggregate('min', expr, window_size, window_spec)} = {rolling_aggregate('max', expr, window_size, window_spec)}"
    return f"if({is_constant}, 0, {rolling_aggregate('stddev_samp', expr, window_size, window_spec)})"


def bollinger_columns(window_spec: str = BY_DATE) -> str:
    """Build SELECT expressions for Bollinger Bands and their relative width."""
    mean = rolling_aggregate("avg", "close", 20, window_spec)
    stddev = _rolling_stddev("close", 20, window_spec)
    return f"""{mean} + 2 * {stddev} AS upper_band, {mean} - 2 * {stddev} AS lower_band,
        4 * {stddev} / ({mean} + 1e-9) AS bb_width"""


def volume_columns(window_spec: str = BY_DATE) -> str:
    """Build SELECT expressions for the daily change, rolling mean and z-score of volume."""
    stddev = _rolling_stddev("volume", 21, window_spec)
    return f"""CASE WHEN last_volume > 0 THEN volume / last_volume - 1
             WHEN last_volume = 0 AND volume > 0 THEN 'Infinity'::DOUBLE END AS vol_1d,
        {rolling_aggregate("avg", "volume", 21, window_spec)} AS vol_21_mean,
        if({stddev} = 0, 0, (volume - vol_21_mean) / ({stddev} + 1e-9)) AS vol_21_z"""


def moments_subquery(source: str, window_spec: str = BY_DATE) -> str:
    """Build a subquery that adds the volatility, skewness and excess kurtosis of the last 21 returns to ``source``."""
    return f"""(
    SELECT * EXCLUDE (recent, mean, is_flat, m2, m3, m4), if(is_flat, 0, sqrt(m2 * 21 / 20)) AS vol_21,
           CASE WHEN is_flat THEN 0 WHEN m2 > 1e-14 THEN m3 / pow(m2, 1.5) * sqrt(420) / 19 END AS ret_skew_21,
           CASE WHEN is_flat THEN -3 WHEN m2 > 1e-14 THEN (22 * (m4 / m2 / m2 - 3) + 6) * 20 / 342 END AS ret_kurt_21
    FROM (SELECT *, list_min(recent) = list_max(recent) AS is_flat,
                 {format_each("list_avg([pow(r - mean, {0}) FOR r IN recent]) AS m{0}", (2, 3, 4))}
          FROM (SELECT *, {rolling_aggregate("list", "ret_1d", 21, window_spec)} AS recent,
                       {rolling_aggregate("avg", "ret_1d", 21, window_spec)} AS mean FROM {source})))"""


def macd_ctes(partition_by: str = "ticker") -> str:
    """Build recursive CTEs that compute the MACD of ``bars``. The final CTE is ``lines``."""

    def ema_update_expr(span: int) -> str:
        alpha = f"(2 / {span + 1})"
        prev_ema = f"walk.ema_{span}"
        decay = f"pow(1 - {alpha}, walk.skipped + 1)"
        return f"coalesce(({decay} * {prev_ema} + {alpha} * close) / ({decay} + {alpha}), {prev_ema}, close)"

    return f"""numbered AS MATERIALIZED (
    SELECT {partition_by}, date, close, row_number() OVER (PARTITION BY {partition_by} ORDER BY date) AS place FROM bars),
walk AS (
    SELECT {partition_by}, date, place + 1 AS place, 0 AS skipped, close AS ema_12, close AS ema_26, 0 * close AS macd_sig
    FROM numbered WHERE numbered.place = 1
    UNION ALL
    SELECT {partition_by}, numbered.date, place + 1, if(close IS NULL, walk.skipped + 1, 0), {ema_update_expr(12)} AS fast,
           {ema_update_expr(26)} AS slow, coalesce(8e-1 * walk.macd_sig + 2e-1 * (fast - slow), fast - slow)
    FROM walk JOIN numbered USING ({partition_by}, place)),
lines AS (SELECT {partition_by}, date, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_sig FROM walk)"""


def label_columns(partition_by: str = "date") -> str:
    """Build SELECT expressions for the forward return's cross-sectional rank, direction and top-30% labels."""
    label = "forward_return_21d"
    return f"""{average_rank(label, partition_by)} / count({label}) OVER (PARTITION BY {partition_by}) AS cs_rank_ret21,
        coalesce({label} > 0, false)::INT AS label_dir,
        coalesce({label} >= quantile_cont({label}, 0.7) OVER (PARTITION BY {partition_by}), false)::INT
            AS label_quantile_top30"""


LAG_LEAD_CTES = f"{BARS}, steps AS (SELECT *, {lag_lead_columns()} FROM bars)"

PERIOD_RETURNS = f"WITH {LAG_LEAD_CTES} SELECT ticker, date, close_diff, ret_1d, ret_2d, ret_5d, ret_21d FROM steps"

MOVING_AVERAGES = (
    f"WITH {BARS} SELECT ticker, date, {moving_average_columns()} FROM bars"
)

AVERAGE_TRUE_RANGE = f"""
WITH {LAG_LEAD_CTES} SELECT ticker, date, true_range, {rolling_aggregate("avg", "true_range", 14)} AS atr_14 FROM steps"""

RETURN_MOMENTS = f"WITH {LAG_LEAD_CTES} SELECT ticker, date, vol_21, ret_skew_21, ret_kurt_21 FROM {moments_subquery('steps')}"

RELATIVE_STRENGTH = (
    f"WITH {LAG_LEAD_CTES} SELECT ticker, date, {rsi_column()} FROM steps"
)

MACD_LINES = f"WITH RECURSIVE {BARS}, {macd_ctes()} FROM lines"

BOLLINGER_WIDTH = f"WITH {BARS} SELECT ticker, date, {bollinger_columns()} FROM bars"

VOLUME_FEATURES = (
    f"WITH {LAG_LEAD_CTES} SELECT ticker, date, {volume_columns()} FROM steps"
)

GAP_FILLED_RETURNS = f"""
WITH {BARS},
calendar AS (SELECT date, row_number() OVER (ORDER BY date) AS day FROM (SELECT DISTINCT date FROM bars)),
lives AS (SELECT ticker, min(date) FILTER (close IS NOT NULL) AS since, max(date) AS until FROM bars GROUP BY ticker),
carried AS (
    SELECT ticker, date, last_value(close IGNORE NULLS) OVER ({BY_DATE}) AS close,
           day - max(if(close IS NULL, NULL, day)) OVER ({BY_DATE}) AS stale_days
    FROM lives JOIN calendar ON date BETWEEN since AND until LEFT JOIN bars USING (ticker, date))
SELECT * EXCLUDE (ret_2d, ret_5d) FROM (SELECT *, {return_columns()} FROM carried)"""

MOMENTUM_RANK = f"""
WITH {LAG_LEAD_CTES}
SELECT ticker, date, ret_21d, count(ret_21d) OVER (PARTITION BY date) AS peers,
       {average_rank("ret_21d", "date")} / peers AS pct_rank
FROM steps"""

FORWARD_LABELS = f"WITH {LAG_LEAD_CTES} SELECT ticker, date, forward_return_21d, {label_columns()} FROM steps"

REFRESH_INDICATORS = f"""
WITH RECURSIVE {LAG_LEAD_CTES}, {macd_ctes()},
arrivals AS (SELECT ticker, date, min(loaded_at) >= TIMESTAMP '2025-10-01' AS is_new FROM price_bars GROUP BY ALL)
SELECT ticker, date, ret_21d, {rolling_aggregate("avg", "close", 63)} AS ma_63, macd, forward_return_21d, is_new
FROM steps JOIN lines USING (ticker, date) JOIN arrivals USING (ticker, date)"""
