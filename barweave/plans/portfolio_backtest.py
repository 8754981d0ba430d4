"""Backtest job that computes a market-wide portfolio's holdings and performance from a prediction table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from barweave import storage
from barweave.defaults import HORIZON, TEST_START
from barweave.functions.trading import TradingConfig
from barweave.operators.portfolio import Schedule, portfolio_report, rank_candidates
from barweave.operators.signals import build_trading_feed
from barweave.plans.inputs import read_predictions
from barweave.sources import stages

HOLDINGS_FOLDER = "holdings"
PORTFOLIO_FOLDER = "portfolio_report"


def backtest_portfolio(
    spark: SparkSession,
    predictions: str,
    output: str,
    model: str = "ridge",
    start: date = TEST_START,
    holding_days: int = HORIZON,
    top_share: float = 0.3,
    cash: float = TradingConfig.cash,
    commission: float = TradingConfig.commission,
) -> DataFrame:
    """Backtest a shared-cash portfolio of the tickers with the highest forecasts against an equal-weight benchmark.

    Overwrites ``<output>/holdings`` with per-period ticker weights and ``<output>/portfolio_report`` with the results.
    """
    holdings_path, report_path = (
        storage.output_folder(spark, output, name, predictions)
        for name in (HOLDINGS_FOLDER, PORTFOLIO_FOLDER)
    )
    feed = build_trading_feed(
        read_predictions(spark, predictions, [model]), model, start
    )
    feed = storage.materialize(feed.select("ticker", "date", "close", "prediction"))
    schedule = Schedule.of(feed, holding_days)
    candidates = storage.materialize(rank_candidates(feed, schedule, top_share))
    stages.write_stage(
        candidates.where(col("weight") > 0).join(broadcast(schedule.periods), "period"),
        holdings_path,
    )
    return stages.write_stage(
        portfolio_report(
            candidates, schedule, TradingConfig(cash, commission=commission)
        ),
        report_path,
    )
