"""Accounting for executed fills: costs, daily valuations, round-trip trades and strategy books.

An account is a (strategy, ticker) pair with its own starting cash. Share and cash balances may be negative.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    rint,
    struct,
    when,
    year,
)

from barweave.defaults import ACCOUNT_KEY, BAR_KEY
from barweave.functions.numeric import is_valid_price, percent_change, valid_price
from barweave.functions.trading import BREAK_EVEN_THRESHOLD, TradingConfig
from barweave.functions.windows import lag_value, expanding_window
from barweave.operators.joins import lookup_by_key, join_ticker_history
from barweave.operators.ordering import OrderedGroups
from barweave.operators.performance import compute_performance
from barweave.operators.reshape import union_panels
from barweave.operators.versions import deduplicate_latest
from barweave.storage import materialize

# Percent returns within this tolerance are treated as tied when selecting the best strategy.
RETURN_TOLERANCE = 1e-9


def clean_fills(raw_fills: DataFrame) -> DataFrame:
    """Drop invalid fills and deduplicate a batch or stream. Duplicates are assumed to be exact copies."""
    return raw_fills.where((col("quantity") != 0) & is_valid_price("price")).distinct()


def get_valid_closes(bars: DataFrame) -> DataFrame:
    """Return the valid closing prices used to mark accounts to market."""
    return bars.select(*BAR_KEY, "close").where(is_valid_price("close"))


def _cost(config: TradingConfig) -> Column:
    return config.cost(col("quantity"), col("price"))


def _fee(config: TradingConfig) -> Column:
    return config.fee(col("quantity"), col("price"))


def with_costs(
    fills: DataFrame, bars: DataFrame, config: TradingConfig = TradingConfig()
) -> DataFrame:
    """Add ``fee``, ``cash_flow``, ``day_open`` and ``slippage`` (positive if the fill is worse than the open)."""
    opens = bars.select(*BAR_KEY, valid_price("open").alias("day_open"))
    slippage = col("quantity") * (col("price") - col("day_open"))
    return lookup_by_key(fills, opens).withColumns(
        {"fee": _fee(config), "cash_flow": -_cost(config), "slippage": slippage}
    )


def compute_positions(
    fills: DataFrame, config: TradingConfig = TradingConfig()
) -> DataFrame:
    """Return each account's fill count, total fees, final share and cash balances, and last fill date."""
    return fills.groupBy(*ACCOUNT_KEY).agg(
        count("*").alias("fills"),
        F.sum("quantity").alias("shares"),
        F.sum(_fee(config)).alias("fees"),
        (config.cash - F.sum(_cost(config))).alias("cash"),
        F.max("date").alias("last_date"),
    )


def compute_equity_curve(
    fills: DataFrame, closes: DataFrame, config: TradingConfig = TradingConfig()
) -> DataFrame:
    """Compute each account's ``shares``, ``cash`` and ``value`` at every close of its ticker since its first fill.

    Fills are netted by day first, which bounds even the most active account to one flow per date. The
    flows are then unioned with the closes rather than joined, so a fill on a day without a close is
    reflected from the next close onward.
    """
    flows = fills.groupBy(*ACCOUNT_KEY, "date").agg(
        F.sum("quantity").alias("bought"), F.sum(_cost(config)).alias("paid")
    )
    accounts = fills.groupBy(*ACCOUNT_KEY).agg(F.min("date").alias("opened"))
    quotes = (
        join_ticker_history(accounts, closes, "strategy")
        .where(col("date") >= col("opened"))
        .drop("opened")
    )
    cumulative_window = expanding_window(ACCOUNT_KEY).orderBy(
        "date", asc_nulls_first("close")
    )
    balances = union_panels(quotes, flows).select(
        *ACCOUNT_KEY,
        "date",
        "close",
        F.sum("bought").over(cumulative_window).alias("shares"),
        (config.cash - F.sum("paid").over(cumulative_window)).alias("cash"),
    )
    value = col("cash") + col("shares") * col("close")
    return balances.where(isnotnull("close")).withColumn("value", value)


def compute_sharpe_ratios(
    fills: DataFrame, closes: DataFrame, config: TradingConfig = TradingConfig()
) -> DataFrame:
    """Compute each account's mean annual return and Sharpe ratio; null if any year starts with non-positive equity.

    Only year-end closes affect the result, so accounts are valued on those dates rather than daily.
    """
    year_ends = deduplicate_latest(
        closes.withColumn("year", year("date")), "date", ["ticker", "year"]
    ).drop("year")
    metrics = compute_performance(
        compute_equity_curve(fills, year_ends, config), ACCOUNT_KEY, config.cash
    )
    ratios = [
        when(col("is_solvent"), col(name)).alias(name)
        for name in ("mean_return", "sharpe")
    ]
    return metrics.select(*ACCOUNT_KEY, "years", *ratios)


def select_best_strategies(
    fills: DataFrame, closes: DataFrame, config: TradingConfig = TradingConfig()
) -> DataFrame:
    """Select the strategy with the highest return at each ticker's last close, breaking ties alphabetically.

    Uses aggregations and a salted join instead of a window to avoid skew: nearly every strategy trades the index fund.
    """
    equity = compute_equity_curve(
        fills, deduplicate_latest(closes, "date", ["ticker"]), config
    )
    returns = materialize(
        equity.select(
            *ACCOUNT_KEY,
            percent_change("value", lit(config.cash)).alias("total_return"),
        )
    )
    ticker_stats = returns.groupBy("ticker").agg(
        F.max("total_return").alias("highest"), count("*").alias("accounts")
    )
    joined = join_ticker_history(returns, ticker_stats, "strategy")
    top_returns = joined.where(col("total_return") >= col("highest") - RETURN_TOLERANCE)
    best = top_returns.groupBy("ticker").agg(
        F.min(struct("strategy", "total_return", "accounts")).alias("best")
    )
    return best.select("ticker", "best.*")


def aggregate_strategy_books(
    equity: DataFrame, config: TradingConfig = TradingConfig()
) -> DataFrame:
    """Aggregate ``accounts``, ``book_value``, ``exposure`` and ``profit`` by strategy and valuation date.

    Each account contributes its latest valuation, however stale. Instead of forward-filling every account
    to every date, this takes a cumulative sum of the deltas between valuations. Integer and fractional
    parts are summed separately, so a large amount that is later reversed leaves no residual
    floating-point error.
    """
    amounts = {
        "book_value": col("value"),
        "exposure": F.abs(col("shares") * col("close")),
    }
    parts = {"accounts": lit(1)}
    for name, amount in amounts.items():
        parts |= {name: rint(amount), f"{name}_fraction": amount - rint(amount)}
    deltas = equity.withColumns(parts).select(
        "strategy",
        "date",
        *[
            (col(name) - coalesce(lag_value(name, by=ACCOUNT_KEY), lit(0))).alias(name)
            for name in parts
        ],
    )
    daily_deltas = deltas.groupBy("strategy", "date").agg(
        *[F.sum(name).alias(name) for name in parts]
    )
    totals = daily_deltas.withColumns(
        {name: F.sum(name).over(expanding_window(["strategy"])) for name in parts}
    )
    books = totals.select(
        "strategy",
        "date",
        "accounts",
        *[(col(name) + col(f"{name}_fraction")).alias(name) for name in amounts],
    )
    return books.withColumn("profit", col("book_value") - config.cash * col("accounts"))


def extract_round_trips(
    fills: DataFrame, config: TradingConfig = TradingConfig()
) -> DataFrame:
    """Group each account's fills into round-trip trades. The last may be open, with null ``closed`` and P&L.

    A trade closes only when the position is exactly zero; reversing directly from long to short does not close it.
    """
    quantity = col("quantity")
    ordered = OrderedGroups.of(fills, ACCOUNT_KEY, ["date", "fill_id"]).running_sum(
        "position", quantity
    )
    numbered_fills = ordered.running_sum(
        "trade_no", (col("position") == quantity).cast("int")
    ).rows
    trades = numbered_fills.groupBy(*ACCOUNT_KEY, "trade_no").agg(
        F.min("date").alias("opened"),
        F.max(when(col("position") == 0, col("date"))).alias("closed"),
        count("*").alias("fills"),
        F.sum(_fee(config)).alias("fees"),
        F.sum(-quantity * col("price")).alias("pnl"),
    )
    realized_pnl = when(isnotnull("closed"), col("pnl"))
    return trades.withColumns(
        {"pnl": realized_pnl, "pnl_net": realized_pnl - col("fees")}
    )


def compute_trade_statistics(trades: DataFrame) -> DataFrame:
    """Compute each account's total, closed and winning trade counts, win rate, and realized P&L net of fees."""
    win_count = count_if(col("pnl_net") >= BREAK_EVEN_THRESHOLD)
    return trades.groupBy(*ACCOUNT_KEY).agg(
        count("*").alias("trades"),
        count("closed").alias("closed"),
        win_count.alias("won"),
        (100 * win_count / count("*")).alias("win_rate"),
        coalesce(F.sum("pnl_net"), lit(0.0)).alias("net_profit"),
    )
