"""DuckDB SQL reference implementations of the forecast queries."""

from barweave.defaults import ENSEMBLE, MODELS, PREDICTION_COLUMNS
from barweave.queries.shared_sql import (
    BY_DATE,
    ENSEMBLE_MEAN,
    FINITE,
    FORECASTS,
    MODEL_COUNT,
    REQUESTS,
    average_rank,
    format_each,
    latest_version_subquery,
    pearson,
)

_LABELLED = f"{FORECASTS}, labelled AS (SELECT *, lead(close, 21) OVER ({BY_DATE}) / close - 1 AS label FROM forecasts)"

UNPIVOT_MODELS = f"UNPIVOT (prediction FOR model IN ({format_each('prediction_{0} AS {0}', MODELS)}))"

_PAIRS = (
    f"{_LABELLED}, pairs AS (FROM labelled {UNPIVOT_MODELS} WHERE label IS NOT NULL)"
)

_COMPARABLE_PAIRS = f"""{_LABELLED},
pairs AS (
    FROM (SELECT *, {ENSEMBLE_MEAN} AS prediction_ensemble FROM labelled WHERE label IS NOT NULL AND {MODEL_COUNT} = 3)
    UNPIVOT (prediction FOR model IN ({format_each("prediction_{0} AS {0}", (*MODELS, ENSEMBLE))})))"""

_IC = f"{pearson('prediction', 'label')} AS ic"
DIRECTIONAL_ACCURACY = "avg(((prediction > 0) = (label > 0))::INT) AS dir_acc"
_R2 = """CASE WHEN count(*) = 1 THEN NULL WHEN min(label) = max(label) THEN bool_and(prediction = label)::DOUBLE
    ELSE 1 - sum(pow(prediction - label, 2)) / (var_pop(label) * count(*)) END AS r2"""

EVALUATE_MODELS = f"""
WITH {_COMPARABLE_PAIRS}
SELECT model, {_IC}, {DIRECTIONAL_ACCURACY}, {_R2}, count(*) AS sample_size
FROM pairs WHERE date BETWEEN '2012-01-01' AND '2022-12-31' GROUP BY model"""

METRICS_BY_TICKER_YEAR = f"""
WITH {_PAIRS}
SELECT ticker, year(date)::INT AS year, model, count(*) AS sample_size, {_IC}, {DIRECTIONAL_ACCURACY}, {_R2}
FROM pairs GROUP BY ALL"""

DAILY_INFORMATION_COEFFICIENT = f"""
WITH {_PAIRS},
ranked AS (
    SELECT *, {average_rank("prediction", "date, model")} AS predicted, {average_rank("label", "date, model")} AS real
    FROM pairs)
SELECT date, model, count(*) AS sample_size, {_IC}, {pearson("predicted", "real")} AS rank_ic
FROM ranked GROUP BY ALL"""

FORECAST_HORIZON_DECAY = f"""
WITH {FORECASTS},
labelled AS (
    SELECT *, lead(close, horizon) OVER (PARTITION BY ticker, horizon ORDER BY date) / close - 1 AS label
    FROM (SELECT *, unnest([1, 2, 5, 21, 63]) AS horizon FROM forecasts))
SELECT model, horizon, count(*) AS sample_size, {_IC}, {DIRECTIONAL_ACCURACY}
FROM labelled {UNPIVOT_MODELS} WHERE label IS NOT NULL GROUP BY ALL"""

FORECAST_QUINTILE_RETURNS = f"""
WITH {_PAIRS},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY prediction, ticker) - 1 AS place,
           count(*) OVER (PARTITION BY date) AS peers
    FROM pairs WHERE model = 'ridge')
SELECT year(date)::INT AS year, (5 * place // peers + 1)::INT AS bucket, count(*) AS sample_size,
       avg(prediction) AS mean_prediction, avg(label) AS mean_return, avg((label > 0)::INT) AS up_share
FROM placed GROUP BY ALL"""

BEST_MODEL_PER_TICKER = f"""
WITH {_COMPARABLE_PAIRS},
errors AS (
    SELECT ticker, model, count(*) FILTER (year(date) < 2023) AS valid_rows,
           avg(pow(prediction - label, 2)) FILTER (year(date) < 2023) AS valid_mse,
           count(*) FILTER (year(date) >= 2023) AS test_rows,
           avg(pow(prediction - label, 2)) FILTER (year(date) >= 2023) AS test_mse
    FROM pairs WHERE year(date) >= 2012 GROUP BY ALL),
leaders AS (FROM errors QUALIFY valid_mse <= min(valid_mse) OVER (PARTITION BY ticker) + 1e-12)
FROM leaders
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY list_position({[*MODELS, ENSEMBLE]}, model)) = 1"""

DAILY_TOP_PICKS = f"""
WITH {FORECASTS}
SELECT date, (row_number() OVER (PARTITION BY date ORDER BY prediction DESC, ticker))::INT AS place,
       ticker, prediction, close
FROM (SELECT *, {ENSEMBLE_MEAN} AS prediction FROM forecasts) WHERE prediction > 1e-2 QUALIFY place <= 10"""

FORECAST_MATRIX = f"""
WITH {REQUESTS},
means AS (
    SELECT ticker, date, avg(prediction_ridge) AS mean FROM forecast_rows WHERE isfinite(prediction_ridge)
    GROUP BY ALL),
asked AS (FROM requests JOIN means USING (ticker) WHERE date >= since AND date < until),
grid AS (
    FROM (SELECT DISTINCT list_id, ticker FROM asked) JOIN (SELECT DISTINCT list_id, date FROM asked) USING (list_id))
SELECT list_id, date, list(ticker ORDER BY ticker) AS tickers, list(mean ORDER BY ticker) AS cells
FROM grid LEFT JOIN means USING (ticker, date) GROUP BY ALL"""

EXPORT_FORECASTS = f"""
WITH current AS (SELECT ticker, date, {format_each(FINITE, ("close", *PREDICTION_COLUMNS))} FROM {latest_version_subquery("forecast_rows", "run_id")})
SELECT ticker, date, row_number() OVER ({BY_DATE}) - 1 AS position, close, {", ".join(PREDICTION_COLUMNS)},
       {ENSEMBLE_MEAN} AS prediction_ensemble, {MODEL_COUNT} AS models
FROM current"""
