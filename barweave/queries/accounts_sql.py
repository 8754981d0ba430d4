"""DuckDB SQL reference implementations of the account queries."""

from barweave.queries.shared_sql import BARS, FILLS

_EQUITY = f"""{FILLS}, {BARS},
equity AS (
    SELECT strategy, ticker, bars.date, close, sum(quantity)::BIGINT AS shares,
           1e5 - fsum(quantity * price + fee) AS cash, cash + shares * close AS value
    FROM bars JOIN fills USING (ticker) WHERE close IS NOT NULL AND fills.date <= bars.date
    GROUP BY strategy, ticker, bars.date, close)"""

_RETURNS = f"""{_EQUITY},
returns AS (
    SELECT strategy, ticker, count(*) AS days, arg_max(value, date) AS final_value,
           (final_value / 1e5 - 1) * 100 AS total_return,
           ln(if(final_value > 0, final_value / 1e5, NULL)) AS log_return,
           exp(252 * log_return / days) - 1 AS annual_return,
           total_return - (arg_max(close, date) / arg_min(close, date) - 1) * 100 AS excess_return
    FROM equity GROUP BY strategy, ticker)"""

_TRADES = f"""{FILLS},
held AS (SELECT *, sum(quantity) OVER (PARTITION BY strategy, ticker ORDER BY date, fill_id) AS shares FROM fills),
numbered AS (
    SELECT *, count(*) FILTER (shares = quantity) OVER (PARTITION BY strategy, ticker ORDER BY date, fill_id)
        AS trade_no
    FROM held),
trades AS (
    SELECT strategy, ticker, trade_no, min(date) AS opened, max(date) FILTER (shares = 0) AS closed,
           count(*) AS fills, sum(fee) AS fees, if(closed IS NULL, NULL, -sum(quantity * price)) AS pnl,
           pnl - fees AS pnl_net
    FROM numbered GROUP BY strategy, ticker, trade_no)"""

TRADING_COSTS = f"""
WITH {FILLS}, {BARS}
SELECT fill_id, strategy, ticker, date, fee, -quantity * price - fee AS cash_flow, open AS day_open,
       quantity * (price - open) AS slippage
FROM fills LEFT JOIN bars USING (ticker, date)"""

EQUITY_CURVE = f"WITH {_EQUITY} SELECT * EXCLUDE (close) FROM equity"

ACCOUNT_RETURNS = f"WITH {_RETURNS} FROM returns"

SHARPE_RATIO = f"""
WITH {_EQUITY},
yearly AS (
    SELECT strategy, ticker, arg_max(value, date) AS ending,
           lag(ending, 1, 1e5) OVER (PARTITION BY strategy, ticker ORDER BY year(date)) AS opening,
           if(opening > 0, ending / opening - 1, NULL) AS gain
    FROM equity GROUP BY strategy, ticker, year(date))
SELECT strategy, ticker, count(*)::INT AS years, if(count(gain) = count(*), avg(gain), NULL) AS mean_return,
       if(stddev_pop(gain) < 1e-12, NULL, (mean_return - 1e-2) / stddev_pop(gain)) AS sharpe
FROM yearly GROUP BY strategy, ticker"""

MAX_DRAWDOWN = f"""
WITH {_EQUITY},
peaks AS (SELECT *, greatest(1e5, max(value) OVER (PARTITION BY strategy, ticker ORDER BY date)) AS peak FROM equity)
SELECT strategy, ticker, max(100 * (peak - value) / peak) AS max_drawdown, max(peak - value) AS max_loss,
       arg_max(100 * (peak - value) / peak, date) AS last_drawdown
FROM peaks GROUP BY ALL"""

ROUND_TRIP_TRADES = f"WITH {_TRADES} FROM trades"

TRADE_STATS = f"""
WITH {_TRADES}
SELECT strategy, ticker, count(*) AS trades, count(closed) AS closed, count(*) FILTER (pnl_net >= -1e-9) AS won,
       100 * won / count(*) AS win_rate, coalesce(sum(pnl_net), 0) AS net_profit
FROM trades GROUP BY strategy, ticker"""

BEST_STRATEGY = f"""
WITH {_RETURNS},
leaders AS (
    SELECT ticker, strategy, total_return, count(*) OVER (PARTITION BY ticker) AS accounts FROM returns
    QUALIFY total_return >= max(total_return) OVER (PARTITION BY ticker) - 1e-9)
FROM leaders QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY strategy) = 1"""

STRATEGY_BOOK_EQUITY = f"""
WITH {_EQUITY},
grid AS (
    FROM (SELECT DISTINCT strategy, ticker FROM equity)
    JOIN (SELECT DISTINCT strategy, date FROM equity) USING (strategy))
SELECT strategy, grid.date, count(*) AS accounts, fsum(value) AS book_value, fsum(abs(shares * close)) AS exposure,
       book_value - 1e5 * accounts AS profit
FROM grid ASOF JOIN equity USING (strategy, ticker, date) GROUP BY strategy, grid.date"""
