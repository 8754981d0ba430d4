"""Batch equivalents of the streaming jobs' output tables, in DuckDB SQL."""

from barweave.queries.forecasts_sql import DIRECTIONAL_ACCURACY, UNPIVOT_MODELS
from barweave.queries.indicators_sql import (
    LAG_LEAD_CTES,
    moving_average_columns,
    macd_ctes,
)
from barweave.queries.shared_sql import (
    FILLS,
    FORECASTS,
    LANDED,
    PRICE,
    rolling_aggregate,
)

STREAM_CURRENT_BARS = f"WITH {LANDED} FROM landed"

STREAM_LATEST_INDICATORS = f"""
WITH {LAG_LEAD_CTES},
measured AS (SELECT *, {moving_average_columns()}, {rolling_aggregate("stddev_samp", "ret_1d", 21)} AS vol_21 FROM steps)
SELECT ticker, date, close, ret_21d, ma_21, ma_63, vol_21 FROM measured
QUALIFY date = max(date) OVER (PARTITION BY ticker)"""

STREAM_MACD = f"""
WITH RECURSIVE arrivals AS (SELECT ticker, date, load_id, loaded_at, {PRICE.format("close")} FROM price_bars),
bars AS (
    FROM arrivals WHERE close IS NOT NULL
    QUALIFY coalesce(date > max(date) OVER (PARTITION BY ticker ORDER BY loaded_at, load_id, date
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)),
{macd_ctes()},
counts AS (SELECT ticker, count(*) AS arrived FROM arrivals GROUP BY ticker)
SELECT ticker, count(date) AS accepted, arrived - count(date) AS ignored, max(date) AS last_date,
       arg_max(ema_12, date) AS ema_12, arg_max(ema_26, date) AS ema_26, arg_max(macd, date) AS macd,
       arg_max(macd_sig, date) AS macd_sig
FROM counts LEFT JOIN lines USING (ticker) GROUP BY ticker, arrived"""

STREAM_LOAD_MONITOR = """
SELECT loaded_at::DATE AS landed_on, count(DISTINCT (load_id, ticker, date)) AS deliveries,
       count(*) - deliveries AS repeats, count(DISTINCT load_id) AS loads,
       count(DISTINCT (load_id, ticker, date)) FILTER ((isfinite(close) AND close > 0) IS NOT TRUE) AS bad_closes,
       min(date) AS oldest_date, max(date) AS newest_date
FROM price_bars GROUP BY landed_on"""

STREAM_SIGNALS = f"""
WITH {FORECASTS}
SELECT ticker, date, run_id, if(prediction_ridge > 0, 'entry', 'exit') AS signal, close, prediction_ridge AS prediction
FROM forecasts WHERE prediction_ridge > 1e-2 OR prediction_ridge < -5e-3"""

STREAM_MODEL_METRICS = f"""
WITH {LAG_LEAD_CTES},
pairs AS (
    SELECT date, model, prediction, forward_return_21d AS label
    FROM (FROM (SELECT DISTINCT * FROM forecast_rows) {UNPIVOT_MODELS}) JOIN steps USING (ticker, date)
    WHERE isfinite(prediction) AND label IS NOT NULL)
SELECT date_trunc('month', date)::DATE AS month, model, count(*) AS sample_size,
       avg(pow(prediction - label, 2)) AS mse, {DIRECTIONAL_ACCURACY}
FROM pairs GROUP BY ALL"""

STREAM_POSITIONS = f"""
WITH {FILLS}
SELECT strategy, ticker, count(*) AS fills, sum(quantity)::BIGINT AS shares, sum(fee) AS fees,
       1e5 - sum(quantity * price) - fees AS cash, max(date) AS last_date
FROM fills GROUP BY strategy, ticker"""
