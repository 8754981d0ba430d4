"""Reports on booked fills. An account is a (strategy, ticker) pair."""

from pyspark.sql import DataFrame, SparkSession

from barweave.defaults import ACCOUNT_KEY
from barweave.functions.trading import TradingConfig
from barweave.operators import accounts
from barweave.operators.performance import compute_performance
from barweave.operators.versions import get_latest_bars
from barweave.sources.tables import BOOKED_FILLS, PRICE_BARS


def _load_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.clean_fills(BOOKED_FILLS.load(spark, data_dir))


def _closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.get_valid_closes(get_latest_bars(PRICE_BARS.load(spark, data_dir)))


def _load_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    return accounts.compute_equity_curve(
        _load_fills(spark, data_dir), _closes(spark, data_dir)
    )


def _load_performance(spark: SparkSession, data_dir: str, *figures: str) -> DataFrame:
    return compute_performance(
        _load_equity(spark, data_dir), ACCOUNT_KEY, TradingConfig().cash
    ).select(*ACCOUNT_KEY, *figures)


def trading_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fill's commission, cash flow and slippage against that day's open."""
    fill_costs = accounts.with_costs(
        _load_fills(spark, data_dir), get_latest_bars(PRICE_BARS.load(spark, data_dir))
    )
    return fill_costs.select(
        "fill_id", *ACCOUNT_KEY, "date", "fee", "cash_flow", "day_open", "slippage"
    )


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's shares, cash and value at every close since its first fill."""
    return _load_equity(spark, data_dir).drop("close")


def account_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's total, log and annualized returns, and its excess return over buy-and-hold."""
    metrics = (
        "days",
        "final_value",
        "total_return",
        "log_return",
        "annual_return",
        "excess_return",
    )
    return _load_performance(spark, data_dir, *metrics)


def sharpe_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's Sharpe ratio from its calendar-year returns."""
    return accounts.compute_sharpe_ratios(
        _load_fills(spark, data_dir), _closes(spark, data_dir)
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's maximum and current drawdown."""
    return _load_performance(
        spark, data_dir, "max_drawdown", "max_loss", "last_drawdown"
    )


def round_trip_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's round-trip (flat-to-flat) trades with gross and net profit."""
    return accounts.extract_round_trips(_load_fills(spark, data_dir))


def trade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's trade count, win rate and realized profit."""
    return accounts.compute_trade_statistics(round_trip_trades(spark, data_dir))


def best_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the strategy with the highest total return for each ticker."""
    return accounts.select_best_strategies(
        _load_fills(spark, data_dir), _closes(spark, data_dir)
    )


def strategy_book_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each strategy's accounts into daily value, exposure and profit."""
    return accounts.aggregate_strategy_books(_load_equity(spark, data_dir))
