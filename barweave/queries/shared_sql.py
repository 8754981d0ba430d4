"""DuckDB CTEs, expression templates and SQL builders shared by the other SQL modules."""

from collections.abc import Iterable

from barweave.defaults import (
    BAR_VALUE_COLUMNS,
    FEATURE_COLUMNS,
    LABEL_COLUMN,
    PREDICTION_COLUMNS,
    PRICE_COLUMNS,
)

BY_DATE = "PARTITION BY ticker ORDER BY date"


def format_each(template: str, values: Iterable[object], separator: str = ", ") -> str:
    """Format ``template`` with each value and join the results."""
    return separator.join(template.format(value) for value in values)


def latest_version_subquery(table: str, version_column: str) -> str:
    """Build a subquery that deduplicates by ticker and date, keeping the latest version."""
    return f"(FROM {table} QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY {version_column} DESC) = 1)"


def rolling_aggregate(
    agg_func: str, expr: str, window_size: int, window_spec: str = BY_DATE
) -> str:
    """Build a rolling aggregate that is null unless the window has ``window_size`` non-null values."""
    over_clause = f"OVER ({window_spec} ROWS {window_size - 1} PRECEDING)"
    return f"if(count({expr}) {over_clause} = {window_size}, {agg_func}({expr}) {over_clause}, NULL)"


def average_rank(expr: str, partition_by: str) -> str:
    """Build an ascending rank expression that averages ties and is null for null values."""
    min_rank = f"rank() OVER (PARTITION BY {partition_by} ORDER BY {expr} NULLS LAST)"
    return f"if({expr} IS NULL, NULL, {min_rank} + (count(*) OVER (PARTITION BY {partition_by}, {expr}) - 1) / 2)"


def pearson(left: str, right: str) -> str:
    """Build a Pearson correlation expression that is null if either input is constant."""
    return f"if(min({left}) < max({left}) AND min({right}) < max({right}), corr({left}, {right}), NULL)"


# DuckDB may constant-fold isnan() to false based on Parquet statistics, which exclude NaN.
NOT_NAN = "if(isfinite({0}) OR isinf({0}), {0}, NULL) AS {0}"
FINITE = "if(isfinite({0}), {0}, NULL) AS {0}"
PRICE = "if(isfinite({0}) AND {0} > 0, {0}, NULL) AS {0}"

LANDED = f"landed AS (SELECT ticker, date, {format_each(NOT_NAN, BAR_VALUE_COLUMNS)}, load_id FROM {latest_version_subquery('price_bars', 'load_id')})"

BARS = f"""bars AS (
    SELECT ticker, date, {format_each(PRICE, PRICE_COLUMNS)}, if(isfinite(volume) AND volume >= 0, volume, NULL) AS volume
    FROM {latest_version_subquery("price_bars", "load_id")})"""

FEATURES = f"""features AS (
    SELECT ticker, date, {format_each(NOT_NAN, (*FEATURE_COLUMNS, LABEL_COLUMN))}, row_number() OVER ({BY_DATE}) - 1 AS row_index
    FROM {latest_version_subquery("feature_rows", "run_id")})"""

FORECASTS = f"""forecasts AS (
    SELECT ticker, date, run_id, close, {format_each(FINITE, PREDICTION_COLUMNS)}
    FROM {latest_version_subquery("forecast_rows", "run_id")} WHERE isfinite(close) AND close > 0)"""

MODEL_COUNT = format_each("({} IS NOT NULL)::INT", PREDICTION_COLUMNS, " + ")
ENSEMBLE_MEAN = f"({format_each('coalesce({}, 0)', PREDICTION_COLUMNS, ' + ')}) / nullif({MODEL_COUNT}, 0)"

FILLS = """fills AS (
    SELECT DISTINCT fill_id, strategy, ticker, date, quantity, price, 2e-3 * abs(quantity) * price AS fee
    FROM booked_fills WHERE quantity <> 0 AND isfinite(price) AND price > 0)"""

REQUESTS = """requests AS (
    SELECT list_id, ticker, coalesce(start_date, DATE '2010-01-01') AS since,
           coalesce(end_date, DATE '2025-10-31') AS until, min(mention) AS mention
    FROM (SELECT *, unnest(tickers) AS ticker, generate_subscripts(tickers, 1) AS mention FROM watchlists)
    WHERE ticker IS NOT NULL GROUP BY ALL)"""
