"""Batch job that tests the statistical significance of the forecast strategy's return for each ticker."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barweave import storage
from barweave.defaults import TEST_START
from barweave.operators.signals import threshold_rule, build_trading_feed
from barweave.operators.significance import run_circular_shift_test, with_q_values
from barweave.plans.compare_strategies import StrategySettings
from barweave.plans.inputs import read_predictions
from barweave.sources import stages

SIGNIFICANCE_FOLDER = "backtest_significance"


def backtest_significance(
    spark: SparkSession,
    predictions: str,
    output: str,
    model: str = "ridge",
    start: date = TEST_START,
    strategy: StrategySettings = StrategySettings(),
) -> DataFrame:
    """Test each ticker's forecast strategy against all circular time shifts of its forecasts.

    The report overwrites ``<output>/backtest_significance``. With many tickers, some have a small ``p_value`` by
    chance, so use ``q_value``: among tickers at or below a given q-value, about that fraction are false discoveries.
    """
    path = storage.output_folder(spark, output, SIGNIFICANCE_FOLDER, predictions)
    feed = build_trading_feed(
        read_predictions(spark, predictions, [model]), model, start
    )
    rule = threshold_rule(buy=strategy.buy_threshold, sell=strategy.sell_threshold)
    with storage.scratch_scope(spark):
        return stages.write_stage(
            with_q_values(run_circular_shift_test(feed, rule, strategy.terms)), path
        )
