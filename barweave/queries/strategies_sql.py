"""The signal and backtest queries in DuckDB SQL. Accounts are simulated row by row with a recursive CTE."""

from barweave.queries.indicators_sql import LAG_LEAD_CTES, rsi_column
from barweave.queries.shared_sql import (
    BARS,
    BY_DATE,
    ENSEMBLE_MEAN,
    FORECASTS,
    format_each,
    rolling_aggregate,
)

_FEED = f"{FORECASTS}, feed AS (FROM forecasts WHERE date >= '2023-01-01')"


def _crossover_subquery(fast_window: int, slow_window: int) -> str:
    return f"""(
    SELECT *, side = 1 AND lag(side) OVER ({BY_DATE}) < 1 AS is_entry,
           side = -1 AND lag(side) OVER ({BY_DATE}) > -1 AS is_exit
    FROM (SELECT ticker, date, close, {rolling_aggregate("avg", "close", fast_window)} AS fast_mean,
                 {rolling_aggregate("avg", "close", slow_window)} AS slow_mean,
                 if(abs(fast_mean - slow_mean) <= 1e-8, 0, sign(fast_mean - slow_mean)) AS side
          FROM feed))"""


def _backtest_ctes(
    signals_sql: str, account_key: str, sale: str = "held", price: str = "close"
) -> str:
    """Build CTEs ending in ``walk``, which holds each account's fill, balance and pending order per signal row."""
    order_template = """CASE WHEN {shares} = 0 AND is_entry THEN greatest(floor({cash} * 1e-1 / days.close), 0)
                WHEN {shares} > 0 AND is_exit THEN -{sale} ELSE 0 END::BIGINT"""
    return f"""days AS MATERIALIZED (
    SELECT {account_key}, date, close, {price} AS price, is_entry, is_exit,
           row_number() OVER (PARTITION BY {account_key} ORDER BY date) AS place
    FROM ({signals_sql})),
walk AS (
    SELECT {account_key}, place + 1 AS place, date, close, 0::BIGINT AS quantity, price, 0e0 AS fee, 1e5 AS cash,
           0::BIGINT AS shares, {order_template.format(shares="0", cash="1e5", sale="0")} AS pending
    FROM days WHERE days.place = 1
    UNION ALL
    SELECT {account_key}, place + 1, days.date, days.close, pending, days.price, 2e-3 * abs(pending) * days.price AS paid,
           cash - (pending * days.price + paid) AS money, shares + pending AS held,
           {order_template.format(shares="held", cash="money", sale=sale)}
    FROM walk JOIN days USING ({account_key}, place))"""


def _backtest_summary_sql(
    signals_sql: str, account_key: str, extra_columns: str = ""
) -> str:
    return f"""{_backtest_ctes(signals_sql, account_key)}
SELECT {account_key}, arg_max(cash + shares * close, date) AS final_value, (final_value / 1e5 - 1) * 100 AS total_return,
       count(*) FILTER (quantity > 0) AS trades {extra_columns}
FROM walk GROUP BY {account_key}"""


_THRESHOLD_SIGNAL_COLUMNS = (
    "prediction_ridge > 1e-2 AS is_entry, prediction_ridge < -5e-3 AS is_exit"
)

_STANDARD_BACKTEST_CTES = _backtest_ctes(
    f"""SELECT ticker, 'ml' AS strategy, date, close, {_THRESHOLD_SIGNAL_COLUMNS} FROM feed
    UNION ALL SELECT ticker, 'ma', date, close, is_entry, is_exit FROM {_crossover_subquery(20, 50)}""",
    "ticker, strategy",
    sale="1",
)

_REAL_PRICES = f"""{_FEED}, {BARS},
priced AS (
    SELECT ticker, date, {format_each("coalesce({0}, feed.close) AS {0}", ("open", "high", "low"))}, feed.close,
           prediction_ridge, bars.date IS NOT NULL AS has_bar
    FROM feed LEFT JOIN bars USING (ticker, date))"""

PREPARE_FEED = (
    f"WITH {_REAL_PRICES} SELECT * RENAME (prediction_ridge AS prediction) FROM priced"
)

THRESHOLD_SIGNALS = f"""
WITH {_FEED}
SELECT ticker, date, is_entry IS TRUE AS is_entry, is_exit IS TRUE AS is_exit, lead(date) OVER ({BY_DATE}) AS next_date,
       lead(close) OVER ({BY_DATE}) AS next_price, if(is_entry, floor(1e4 / close)::BIGINT, NULL) AS shares
FROM (SELECT *, {_THRESHOLD_SIGNAL_COLUMNS} FROM feed)"""

CROSSOVER_SIGNALS = f"""
WITH {_FEED}
SELECT ticker, date, if(is_entry, 'entry', 'exit') AS signal, fast_mean AS fast, slow_mean AS slow
FROM {_crossover_subquery(20, 50)} WHERE is_entry OR is_exit"""

BUY_AND_HOLD = f"""
WITH {_FEED}
SELECT ticker, count(*) AS days, min(date) AS first_date, max(date) AS last_date, arg_min(close, date) AS first_close,
       arg_max(close, date) AS last_close, (last_close / first_close - 1) * 100 AS buy_hold_return
FROM feed GROUP BY ticker"""

BACKTEST_SIGNIFICANCE_JOB = f"""
WITH {_FEED},
series AS MATERIALIZED (
    SELECT ticker, count(*) AS shifts, list(close ORDER BY date) AS closes,
           list(prediction_ridge ORDER BY date) AS made
    FROM feed GROUP BY ticker),
accounts AS (
    SELECT ticker, shifts, shift, closes[-1] AS last_close, list_reduce(
        [[made[(i + shift) % shifts + 1], closes[i + 1], closes[i + 2]] FOR i IN range(shifts - 1)],
        lambda held, day: [[held[1] - (size * day[3] + 2e-3 * abs(size) * day[3]), held[2] + size] FOR size IN [
            CASE WHEN held[2] = 0 AND day[1] > 1e-2 THEN greatest(floor(held[1] * 1e-1 / day[2]), 0)
                 WHEN held[2] > 0 AND day[1] < -5e-3 THEN -1 ELSE 0 END]][1],
        [1e5, 0e0]) AS final
    FROM (SELECT *, unnest(range(shifts)) AS shift FROM series)),
returns AS (
    SELECT *, arg_min(gain, shift) OVER (PARTITION BY ticker) AS total_return
    FROM (SELECT *, ((final[1] + final[2] * last_close) / 1e5 - 1) * 100 AS gain FROM accounts)),
tests AS (
    SELECT ticker, shifts, total_return, avg(gain) AS mean_return, avg((gain >= total_return - 1e-9)::INT) AS p_value
    FROM returns GROUP BY ticker, shifts, total_return)
SELECT * EXCLUDE (rate), min(rate) OVER (ORDER BY p_value DESC) AS q_value
FROM (SELECT *, p_value * count(*) OVER () / count(*) OVER (ORDER BY p_value) AS rate FROM tests)"""

STRATEGY_FILLS = f"""
WITH RECURSIVE {_FEED}, {_STANDARD_BACKTEST_CTES}
SELECT ticker, strategy, date, quantity, price, fee, cash, shares FROM walk WHERE quantity <> 0"""

STRATEGY_EQUITY_CURVE = f"""
WITH RECURSIVE {_FEED}, {_STANDARD_BACKTEST_CTES}
SELECT ticker, strategy, date, close, cash, shares, cash + shares * close AS value FROM walk"""

COMPARE_STRATEGIES_JOB = f"""
WITH RECURSIVE {_FEED}, {_STANDARD_BACKTEST_CTES},
valued AS (
    SELECT *, cash + shares * close AS value, max(value) OVER account AS peak,
           cash - lag(if(shares = 0, cash, NULL) IGNORE NULLS) OVER account AS profit
    FROM walk WINDOW account AS (PARTITION BY ticker, strategy ORDER BY date)),
years AS (
    SELECT ticker, strategy, arg_max(value, date) AS ending,
           ending / lag(ending, 1, 1e5) OVER (PARTITION BY ticker, strategy ORDER BY year(date)) - 1 AS gain
    FROM valued GROUP BY ticker, strategy, year(date)),
ratios AS (
    SELECT ticker, strategy, if(stddev_pop(gain) < 1e-12, NULL, (avg(gain) - 1e-2) / stddev_pop(gain)) AS sharpe
    FROM years GROUP BY ALL),
results AS (
    SELECT ticker, strategy, arg_max(value, date) AS final_value, (final_value / 1e5 - 1) * 100 AS total_return,
           (arg_max(close, date) / arg_min(close, date) - 1) * 100 AS buy_hold_return,
           total_return - buy_hold_return AS excess_return, sharpe, max(100 * (peak - value) / peak) AS max_drawdown,
           count(*) FILTER (quantity > 0) AS trades,
           100 * count(*) FILTER (quantity < 0 AND shares = 0 AND profit >= -1e-9) / nullif(trades, 0) AS win_rate
    FROM valued JOIN ratios USING (ticker, strategy) GROUP BY ticker, strategy, sharpe)
SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY total_return DESC, strategy DESC) = 1 AS is_best
FROM results"""

BACKTEST_AT_REAL_OPENS = f"""
WITH RECURSIVE {_REAL_PRICES}, {_backtest_ctes(f"SELECT *, {_THRESHOLD_SIGNAL_COLUMNS} FROM priced", "ticker", price="open")}
SELECT ticker, (row_number() OVER ({BY_DATE}) + 1) // 2 AS trade_no, date AS opened, shares, price AS entry_price,
       lead(date) OVER ({BY_DATE}) AS closed, lead(price) OVER ({BY_DATE}) AS exit_price,
       shares * (exit_price - price) - fee - lead(fee) OVER ({BY_DATE}) AS pnl_net
FROM walk WHERE quantity <> 0 QUALIFY row_number() OVER ({BY_DATE}) % 2 = 1"""

_THRESHOLD_GRID = """
    SELECT *, prediction_ridge > buy_threshold AS is_entry, prediction_ridge < sell_threshold AS is_exit
    FROM (SELECT *, unnest([0e0, -5e-3, -1e-2]) AS sell_threshold
          FROM (SELECT *, unnest([5e-3, 1e-2, 2e-2]) AS buy_threshold FROM feed))"""

THRESHOLD_SWEEP = f"""
WITH RECURSIVE {_FEED}, {_backtest_summary_sql(_THRESHOLD_GRID, "ticker, buy_threshold, sell_threshold", ", sum(fee) AS fees")}"""

_WINDOW_GRID = " UNION ALL ".join(
    f"SELECT *, {fast} AS fast, {slow} AS slow FROM {_crossover_subquery(fast, slow)}"
    for fast, slow in ((5, 21), (10, 50), (20, 50), (21, 63))
)

CROSSOVER_SWEEP = f"WITH RECURSIVE {_FEED}, {_backtest_summary_sql(_WINDOW_GRID, 'ticker, fast, slow')}"

_MODEL_GRID = f"""
    SELECT *, prediction > 1e-2 AS is_entry, prediction < -5e-3 AS is_exit
    FROM (SELECT *, unnest(['ridge', 'rf', 'hgb', 'ensemble']) AS model,
                 unnest([prediction_ridge, prediction_rf, prediction_hgb, {ENSEMBLE_MEAN}]) AS prediction FROM feed)"""

MODEL_STRATEGY_COMPARISON = (
    f"WITH RECURSIVE {_FEED}, {_backtest_summary_sql(_MODEL_GRID, 'ticker, model')}"
)

_RSI_REVERSAL_SIGNALS = f"""
    SELECT *, rsi_14 < 30 AS is_entry, rsi_14 > 70 AS is_exit
    FROM (SELECT *, {rsi_column()} FROM steps) WHERE close IS NOT NULL"""

CUSTOM_RULE_BACKTEST = f"WITH RECURSIVE {LAG_LEAD_CTES}, {_backtest_summary_sql(_RSI_REVERSAL_SIGNALS, 'ticker')}"

PORTFOLIO_BACKTEST_JOB = f"""
WITH {_FEED},
dates AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS place FROM (SELECT DISTINCT date FROM feed)),
periods AS (
    SELECT (signal.place // 21)::INT AS period, signal.date AS signal_date, opening.date AS start_date,
           closing.date AS end_date
    FROM dates signal JOIN dates opening ON opening.place = signal.place + 1
    JOIN dates closing ON closing.place = least(signal.place + 22, (SELECT max(place) FROM dates))
    WHERE signal.place % 21 = 0 AND closing.place > opening.place),
candidates AS (
    SELECT period, listed.ticker, closing.close / opening.close AS growth,
           10 * (row_number() OVER (PARTITION BY period ORDER BY listed.prediction_ridge DESC, listed.ticker) - 1)
               < 3 * count(*) OVER (PARTITION BY period) AS is_held
    FROM (FROM periods JOIN feed ON date = signal_date WHERE prediction_ridge IS NOT NULL) listed
    ASOF JOIN feed opening ON opening.ticker = listed.ticker AND opening.date <= start_date
    ASOF JOIN feed closing ON closing.ticker = listed.ticker AND closing.date <= end_date),
weights AS (
    SELECT period, ticker, 1 / count(*) OVER (PARTITION BY period) AS weight FROM candidates WHERE is_held
    UNION ALL
    SELECT period + 1, ticker, -growth / sum(growth) OVER (PARTITION BY period) FROM candidates WHERE is_held),
trades AS (SELECT period, abs(sum(weight)) AS traded FROM weights GROUP BY period, ticker),
figures AS (
    SELECT period, start_date, end_date, count(*) FILTER (is_held) AS holdings,
           coalesce(avg(growth - 1) FILTER (is_held), 0) AS gross_return,
           coalesce(avg(growth - 1), 0) AS benchmark_return, coalesce(any_value(traded), 0) AS turnover
    FROM periods LEFT JOIN candidates USING (period)
    LEFT JOIN (SELECT period, sum(traded) AS traded FROM trades GROUP BY period) USING (period)
    GROUP BY period, start_date, end_date)
SELECT *, 1e5 * product((1 - 2e-3 * turnover) * (1 + gross_return)) OVER (ORDER BY period) AS value FROM figures"""
