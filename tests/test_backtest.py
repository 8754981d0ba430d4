"""Tests for fills, trades and performance metrics on feeds small enough to verify by hand."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from barweave.functions.checks import SchemaError
from barweave.operators import accounts, signals
from barweave.operators.evaluation import compute_forecast_metrics
from barweave.operators.performance import compute_performance
from tests.support import column, day, is_close, make_series


@pytest.fixture
def feed(spark):
    return make_series(
        spark,
        close=[100, 102, 101, 99, 98, 100],
        prediction=[0.02, 0, -0.01, -0.01, 0.02, -0.01],
    )


def collect_fills(backtest):
    return [
        (fill.quantity, fill.price)
        for fill in backtest.fills().orderBy("date").collect()
    ]


def test_touching_moving_averages_do_not_signal_crossover(spark):
    crossovers_df = signals.find_crossovers(
        make_series(spark, close=[3, 2, 2 + 1e-9, 3, 1]), fast=1, slow=2
    )
    assert [
        (row.date, row.signal) for row in crossovers_df.orderBy("date").collect()
    ] == [(day(3), "entry"), (day(4), "exit")]


def test_trading_feed_requires_model_prediction_column(feed):
    with pytest.raises(SchemaError, match="prediction_rf"):
        signals.build_trading_feed(feed, model="rf")


def test_sharpe_ratio_uses_calendar_years(spark):
    values = {
        date(2021, 6, 1): 1.0,
        date(2021, 12, 1): 110.0,
        date(2022, 3, 1): 104.5,
        date(2024, 1, 2): 108.68,
    }
    equity_df = spark.createDataFrame(
        [("A", *row, 1.0) for row in values.items()],
        ["ticker", "date", "value", "close"],
    )
    metrics = compute_performance(equity_df, ["ticker"], 100.0).first()
    assert (metrics.years, metrics.mean_return, metrics.sharpe) == pytest.approx(
        (3, 0.03, 0.324443)
    )
    assert (metrics.max_drawdown, metrics.last_drawdown) == pytest.approx((99, 1.2))


def test_large_valuation_causes_no_rounding_error_in_book_value(spark):
    equity_df = make_series(
        spark, close=[1, 1, 1], shares=[0, 0, 0], value=[0.123456, 1e15, 0.654321]
    )
    books_df = accounts.aggregate_strategy_books(
        equity_df.withColumn("strategy", lit("swing"))
    )
    assert is_close(
        column(books_df, "book_value", ["date"]), [0.123456, 1e15, 0.654321]
    )


@pytest.mark.parametrize(
    ("labels", "predictions", "expected"),
    [
        ([0.02, -0.01, 0.03, 0], [0.01, 0.01, 0.02, -0.01], (0.580381, 0.75, 0.3)),
        ([1, 2, 3], [0.1, 0.1, 0.1], (None, 1, -5.415)),
        ([0.1, 0.1, 0.1], [0.1, 0.1, 0.1], (None, 1, 1)),
        ([0.1, 0.1], [0.1, 0], (None, 0.5, 0)),
        ([1], [2], (None, 1, None)),
    ],
)
def test_forecast_metrics(spark, labels, predictions, expected):
    forecasts_df = make_series(
        spark, forward_return_21d=labels, prediction_ridge=predictions
    )
    metrics = compute_forecast_metrics(forecasts_df, models=["ridge"]).first()
    assert is_close([metrics.ic, metrics.dir_acc, metrics.r2], expected, tolerance=1e-6)
