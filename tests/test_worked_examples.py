"""Test reports on small datasets against hand-calculated results."""

import math

import pytest

from barweave.models.ridge import Ridge
from barweave.plans.portfolio_backtest import backtest_portfolio
from barweave.queries import accounts, prices, training
from barweave.sources.tables import BOOKED_FILLS, FORECAST_ROWS, PRICE_BARS
from tests.support import assert_same_rows, make_bar, day, write_rows


def check(df, key, *expected_rows):
    assert_same_rows(
        df,
        [dict(zip(df.columns, row, strict=True)) for row in expected_rows],
        key.split(),
    )


def write_forecast_rows(path, **series):
    rows = [
        {
            "run_id": 1,
            "ticker": ticker,
            "date": day(offset),
            "close": close,
            "prediction_ridge": prediction,
        }
        for ticker, daily_values in series.items()
        for offset, (close, prediction) in enumerate(daily_values)
    ]
    return write_rows(FORECAST_ROWS, rows, path)


@pytest.fixture
def books(tmp_path):
    """Write sample fills and price bars and return their data directory.

    The 'swing' strategy has a winning trade, a losing trade that reverses from long to short,
    and an open trade. The 'hold' strategy buys once.
    """
    orders = [
        ("swing", 0, 10, 100),
        ("swing", 1, -10, 110),
        ("swing", 1, 5, 100),
        ("swing", 2, -10, 90),
    ]
    orders += [
        ("swing", 2, 5, 100),
        ("swing", 2, 0, 100),
        ("swing", 3, 1, 50),
        ("hold", 0, 2, 100),
    ]
    fills = [
        {
            "fill_id": fill_id,
            "strategy": strategy,
            "ticker": "A",
            "date": day(offset),
            "quantity": quantity,
            "price": price,
        }
        for fill_id, (strategy, offset, quantity, price) in enumerate(orders)
    ]
    bars = [
        make_bar("A", 0, 1.0, open=1.0),
        *[make_bar("A", 0, 100.0, 2, open=98.0)] * 2,
        make_bar("A", 1, math.nan, open=111.0),
    ]
    bars += [
        make_bar("A", 3, 120.0, high=1.0, low=2.0, volume=0.0),
        make_bar("B", 2, -1.0),
    ]
    write_rows(BOOKED_FILLS, fills + fills[:1], BOOKED_FILLS.path_in(str(tmp_path)))
    write_rows(PRICE_BARS, bars, PRICE_BARS.path_in(str(tmp_path)))
    return str(tmp_path)


def test_trading_costs_for_buy_sell_and_missing_bar(spark, books):
    costs_df = (
        accounts.trading_costs(spark, books)
        .where("fill_id IN (0, 1, 3, 5)")
        .drop("strategy", "ticker", "date")
    )
    check(
        costs_df,
        "fill_id",
        (0, 2, -1002, 98, 20),
        (1, 2.2, 1097.8, 111, 10),
        (3, 1.8, 898.2, None, None),
    )


def test_round_trip_trades_start_and_end_at_zero_position(spark, books):
    check(
        accounts.round_trip_trades(spark, books),
        "strategy trade_no",
        ("swing", "A", 1, day(0), day(1), 2, 4.2, 100, 95.8),
        ("swing", "A", 2, day(1), day(2), 3, 3.8, -100, -103.8),
        ("swing", "A", 3, day(3), None, 1, 0.1, None, None),
        ("hold", "A", 1, day(0), None, 1, 0.4, None, None),
    )
    stats_df = accounts.trade_stats(spark, books)
    check(
        stats_df,
        "strategy",
        ("swing", "A", 3, 2, 1, 100 / 3, -8),
        ("hold", "A", 1, 0, 0, 0, 0),
    )


def test_best_strategy_return_includes_open_position(spark, books):
    check(
        accounts.best_strategy(spark, books),
        "ticker",
        ("A", "swing", (-8 - 50.1 + 120) / 1000, 2),
    )


def test_bar_quality_report_counts_each_issue_type(spark, books):
    report_df = prices.bar_quality_report(spark, books)
    expected_rows = ("A", 5, 1, 3, day(0), day(3), 1, 1, 1, 1, 1), (
        "B",
        1,
        0,
        1,
        day(2),
        day(2),
        0,
        0,
        1,
        0,
        0,
    )
    check(report_df, "ticker", *expected_rows)


def test_portfolio_backtest_handles_drift_rebalancing_and_liquidation(spark, tmp_path):
    forecasts_path = write_forecast_rows(
        tmp_path / "feed",
        A=[(9, 0.3), (10, 0), (12, 0.3), (15, 0), (16, None), (18, 0), (19, 0)],
        B=[(9, 0.1), (10, 0), (5, None)],
        C=[(9, 0.1), (10, 0), (10, 0.2), (13, 0), (13, None), (13, 0), (13, 0)],
    )
    check(
        backtest_portfolio(
            spark,
            forecasts_path,
            str(tmp_path),
            holding_days=2,
            top_share=0.5,
            cash=100,
            commission=0.1,
        ),
        "period",
        (0, day(1), day(3), 2, 0, 0.1, 1, 90),
        (1, day(3), day(5), 1, 0.2, 0.1, 0.5, 102.6),
        (2, day(5), day(6), 0, 0, 0, 1, 92.34),
    )
    holdings_df = spark.read.parquet(str(tmp_path / "holdings")).select(
        "period", "ticker", "weight"
    )
    check(holdings_df, "period ticker", (0, "A", 0.5), (0, "B", 0.5), (1, "A", 1))


def test_model_tuning_history_is_consistent_with_ridge_history(spark, odd_market):
    ridge_by_ticker = {
        row.ticker: row for row in training.tuning_history(spark, odd_market).collect()
    }
    history = training.model_tuning_history(spark, odd_market).collect()
    assert len(history) == 3 * len(ridge_by_ticker)
    for row in history:
        assert (row.folds, len(row.settings), row.failed) == ridge_by_ticker[
            row.ticker
        ][1:4]
        assert row.model != "ridge" or row.settings == [
            f"alpha={alpha:g}" for alpha in ridge_by_ticker[row.ticker].alphas
        ]
