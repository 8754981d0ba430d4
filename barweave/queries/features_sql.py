"""DuckDB SQL reference implementations of the feature queries."""

from collections.abc import Sequence

from barweave.defaults import FEATURE_COLUMNS, LABEL_COLUMN, PRICE_COLUMNS
from barweave.operators.features import PANEL_CLASSES, PANEL_MEASURES
from barweave.queries import indicators_sql as indicators
from barweave.queries.prices_sql import FILE_BARS
from barweave.queries.shared_sql import (
    FEATURES,
    LANDED,
    PRICE,
    average_rank,
    format_each,
    rolling_aggregate,
    pearson,
)

_COLUMNS = (*FEATURE_COLUMNS, LABEL_COLUMN)
_SERIES = "PARTITION BY folder_id, ticker ORDER BY date"


def _bounds_sql(source: str, columns: Sequence[str]) -> str:
    """Build the ``bounds`` CTE with the value count and exact 1st and 99th percentiles per folder and column."""
    quantile = """if(isfinite(sorted[floor(at{0})::INT + 1] + sorted[ceil(at{0})::INT + 1]),
        sorted[floor(at{0})::INT + 1] * (1 - at{0} % 1) + sorted[ceil(at{0})::INT + 1] * (at{0} % 1), NULL) AS q{0}"""
    return f"""bounds AS (
    SELECT folder_id, feature, value_count, {format_each(quantile, ("01", "99"))}
    FROM (SELECT folder_id, feature, count(*) AS value_count, list(value ORDER BY value) AS sorted,
                 1e-2 * (count(*) - 1) AS at01, 99e-2 * (count(*) - 1) AS at99
          FROM {source} UNPIVOT (value FOR feature IN ({", ".join(columns)})) GROUP BY folder_id, feature))"""


def _winsorize_sql(source: str, columns: Sequence[str]) -> str:
    """Build a subquery that clips ``columns`` to ``bounds`` and drops rows with a null in any of them."""
    clip = "CASE WHEN {0} < lo['{0}'] THEN lo['{0}'] WHEN {0} > hi['{0}'] THEN hi['{0}'] ELSE {0} END AS {0}"
    return f"""(
    SELECT * REPLACE ({format_each(clip, columns)})
    FROM {source} LEFT JOIN (
        SELECT folder_id, map(list(feature), list(q01)) AS lo, map(list(feature), list(q99)) AS hi
        FROM bounds GROUP BY folder_id) USING (folder_id)
    WHERE {format_each("{} IS NOT NULL", columns, " AND ")})"""


def _indicators_sql(source: str) -> str:
    """Build the CTEs ending in ``measured``, which computes all indicators for the source bars per folder."""
    return f"""bars AS (
    SELECT folder_id, ticker, date, {format_each(PRICE, PRICE_COLUMNS)}, if(isfinite(volume) AND volume >= 0, volume, NULL) AS volume
    FROM {source}),
{indicators.macd_ctes("folder_id, ticker")},
steps AS (SELECT *, {indicators.lag_lead_columns(_SERIES)} FROM bars),
measured AS MATERIALIZED (
    SELECT *, {indicators.moving_average_columns(_SERIES)}, {rolling_aggregate("avg", "true_range", 14, _SERIES)} AS atr_14,
           {indicators.rsi_column(_SERIES)}, {indicators.bollinger_columns(_SERIES)}, {indicators.volume_columns(_SERIES)}
    FROM {indicators.moments_subquery("steps", _SERIES)} JOIN lines USING (folder_id, ticker, date))"""


def _panel_sql(source: str, key: str) -> str:
    return f"""{_indicators_sql(source)},
labelled AS (SELECT *, {indicators.label_columns("folder_id, date")} FROM measured),
{_bounds_sql("labelled", PANEL_MEASURES)}
SELECT {key}, {", ".join([*PANEL_MEASURES, *PANEL_CLASSES])} FROM {_winsorize_sql("labelled", PANEL_MEASURES)}"""


_MARKET = "(SELECT 0 AS folder_id, * FROM landed)"
_POOLED = f"{FEATURES}, pooled AS (SELECT 0 AS folder_id, * FROM features)"

BUILD_FEATURES_JOB = (
    f"WITH RECURSIVE {FILE_BARS}, {_panel_sql('file_bars', 'folder_id, ticker, date')}"
)

FEATURE_PANEL = f"WITH RECURSIVE {LANDED}, {_panel_sql(_MARKET, 'ticker, date')}"

CAUSAL_FEATURE_PANEL = f"""
WITH RECURSIVE {LANDED}, {_indicators_sql(_MARKET)},
ranked AS (
    SELECT *, {average_rank("ret_21d", "date")} / count(ret_21d) OVER (PARTITION BY date) AS cs_rank_ret21
    FROM measured),
{_bounds_sql("(FROM ranked WHERE date < '2023-01-01')", FEATURE_COLUMNS)}
SELECT ticker, date, close, {", ".join(_COLUMNS)} FROM {_winsorize_sql("ranked", FEATURE_COLUMNS)}"""

COLUMN_QUANTILES = f"""
WITH {_POOLED}, {_bounds_sql("pooled", _COLUMNS)}
SELECT feature, coalesce(value_count, 0) AS value_count, q01, q99
FROM unnest({list(_COLUMNS)}) AS named(feature) LEFT JOIN bounds USING (feature)"""

WINSORIZE_FEATURES = f"""
WITH {_POOLED}, {_bounds_sql("pooled", _COLUMNS)}
SELECT ticker, date, {", ".join(_COLUMNS)} FROM {_winsorize_sql("pooled", _COLUMNS)}"""

FEATURE_LEAK_AUDIT = f"""
WITH {FEATURES},
pairs AS (
    SELECT feature, value, {LABEL_COLUMN} AS label, {average_rank("value", "feature")} AS value_rank,
           {average_rank(LABEL_COLUMN, "feature")} AS label_rank
    FROM features UNPIVOT (value FOR feature IN ({", ".join(FEATURE_COLUMNS)})) WHERE isfinite(value) AND isfinite({LABEL_COLUMN}))
SELECT feature, count(value) AS sample_size, {pearson("value", "label")} AS ic,
       {pearson("value_rank", "label_rank")} AS rank_ic
FROM unnest({list(FEATURE_COLUMNS)}) AS named(feature) LEFT JOIN pairs USING (feature) GROUP BY feature"""
