"""Signal and backtest queries. Each (ticker, rule) pair trades in a separate account."""

import itertools
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from barweave.defaults import (
    BAR_KEY,
    ENSEMBLE,
    MODELS,
    PRICE_COLUMNS,
    TEST_START,
    prediction_column,
)
from barweave.functions.trading import TradingConfig
from barweave.operators import performance, signals
from barweave.operators.backtest import STANDARD_TERMS, Backtest
from barweave.operators.evaluation import with_ensemble
from barweave.operators.indicators import with_relative_strength
from barweave.operators.reshape import select_period
from barweave.operators.versions import clean_bars, get_latest_bars
from barweave.plans.backtest_significance import backtest_significance
from barweave.plans.compare_strategies import compare_strategies
from barweave.plans.daily_ensemble import log_ensemble_forecasts
from barweave.plans.daily_forecast import log_new_forecasts
from barweave.plans.inputs import read_predictions
from barweave.plans.portfolio_backtest import backtest_portfolio
from barweave.plans.prices_to_report import (
    PERIOD_METRICS_FOLDER,
    prices_to_report,
    watchlists_to_report,
)
from barweave.sources.tables import FORECAST_ROWS, PRICE_BARS, WATCHLISTS
from barweave.storage import join, new_folder

# Parameter grids for the threshold and crossover sweeps.
BUY_THRESHOLDS = (0.005, 0.01, 0.02)
SELL_THRESHOLDS = (0.0, -0.005, -0.01)
WINDOW_PAIRS = ((5, 21), (10, 50), (20, 50), (21, 63))

# The first of the two daily runs only processes records loaded before this date.
FIRST_RUN_DATE = date(2025, 10, 1)


def _read_trading_feed(
    spark: SparkSession, data_dir: str, models: Sequence[str] = ("ridge",)
) -> DataFrame:
    return signals.build_trading_feed(
        read_predictions(spark, FORECAST_ROWS.path_in(data_dir), models), models[0]
    )


def prepare_feed(spark: SparkSession, data_dir: str, model: str = "ridge") -> DataFrame:
    """Join one model's test-period forecast feed with each day's actual open, high and low."""
    feed = _read_trading_feed(spark, data_dir, [model])
    bars = get_latest_bars(select_period(PRICE_BARS.load(spark, data_dir), TEST_START))
    return signals.with_bar_prices(feed, bars).select(
        *BAR_KEY, *PRICE_COLUMNS, "prediction", "has_bar"
    )


def threshold_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast entry and exit signals, with the next bar's price and the order size at initial capital."""
    return signals.build_order_sheet(
        _read_trading_feed(spark, data_dir), signals.threshold_rule()
    )


def crossover_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which the 20-row moving average crosses the 50-row moving average."""
    return signals.find_crossovers(_read_trading_feed(spark, data_dir))


def buy_and_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's buy-and-hold return over the test period."""
    return performance.buy_and_hold(_read_trading_feed(spark, data_dir))


def strategy_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fills of the forecast and moving-average strategies. An exit sells one share."""
    return Backtest(
        _read_trading_feed(spark, data_dir), signals.standard_rules(), STANDARD_TERMS
    ).fills()


def strategy_equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cash, shares and account value per ticker for the two standard strategies, ready to plot."""
    return Backtest(
        _read_trading_feed(spark, data_dir), signals.standard_rules(), STANDARD_TERMS
    ).equity()


def compare_strategies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a per-ticker comparison of the two standard strategies and buy-and-hold."""
    return compare_strategies(
        spark, FORECAST_ROWS.path_in(data_dir), new_folder(spark, "compare-strategies")
    )


def backtest_significance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the significance of the forecast strategy's return per ticker, correcting for multiple comparisons."""
    return backtest_significance(
        spark, FORECAST_ROWS.path_in(data_dir), new_folder(spark, "significance")
    )


def prices_to_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load, feature, training and backtest stages in order, from raw bars to the strategy report."""
    return prices_to_report(
        spark, PRICE_BARS.path_in(data_dir), new_folder(spark, "prices-to-report")
    )


def causal_prices_to_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report pipeline without look-ahead bias to measure the forecast strategy's achievable return."""
    return prices_to_report(
        spark,
        PRICE_BARS.path_in(data_dir),
        new_folder(spark, "causal-report"),
        causal=True,
    )


def watchlist_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load, feature, training and backtest stages with each watchlist as a separate universe."""
    input_paths = PRICE_BARS.path_in(data_dir), WATCHLISTS.path_in(data_dir)
    return watchlists_to_report(
        spark, *input_paths, new_folder(spark, "watchlist-report")
    )


def chain_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forecast metrics of the default and causal pipelines to quantify look-ahead bias."""

    def evaluate_pipeline(variant: str) -> DataFrame:
        output_dir = new_folder(spark, f"{variant}-chain")
        for stage in ("load", "features", "train"):
            prices_to_report(
                spark,
                PRICE_BARS.path_in(data_dir),
                output_dir,
                stage,
                causal=variant == "causal",
            )
        metrics = spark.read.parquet(join(output_dir, PERIOD_METRICS_FOLDER))
        return metrics.select(
            lit(variant).alias("chain"), "period", "sample_size", "ic", "dir_acc", "r2"
        )

    return evaluate_pipeline("default").unionByName(evaluate_pipeline("causal"))


def daily_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the causal forecast and signal log after one run as of October 2025 and another on all loads."""
    bars_path = PRICE_BARS.path_in(data_dir)
    output_dir = new_folder(spark, "daily-forecast")
    log_new_forecasts(spark, bars_path, output_dir, landed_before=FIRST_RUN_DATE)
    return log_new_forecasts(spark, bars_path, output_dir)


def daily_ensemble_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log test-period forecasts from three saved models and their ensemble, as of October 2025 and then on all loads."""
    bars_path = PRICE_BARS.path_in(data_dir)
    output_dir = new_folder(spark, "daily-ensemble")
    log_ensemble_forecasts(spark, bars_path, output_dir, landed_before=FIRST_RUN_DATE)
    return log_ensemble_forecasts(spark, bars_path, output_dir)


def portfolio_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a portfolio of the top 30% by forecast, rebalanced every 21 trading days, against all candidates."""
    return backtest_portfolio(
        spark, FORECAST_ROWS.path_in(data_dir), new_folder(spark, "portfolio")
    )


def backtest_at_real_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast strategy's trades when orders fill at the actual next open and exits close the position."""
    return Backtest(
        prepare_feed(spark, data_dir), [signals.threshold_rule()], fill_price="open"
    ).trades()


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast strategy for each pair of entry and exit thresholds."""
    rules = [
        signals.threshold_rule(buy=buy, sell=sell).labelled(
            buy_threshold=buy, sell_threshold=sell
        )
        for buy, sell in itertools.product(BUY_THRESHOLDS, SELL_THRESHOLDS)
    ]
    return Backtest(_read_trading_feed(spark, data_dir), rules).outcomes()


def crossover_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the moving-average strategy for each pair of window sizes."""
    rules = [
        signals.crossover_rule(fast, slow).labelled(fast=fast, slow=slow)
        for fast, slow in WINDOW_PAIRS
    ]
    return Backtest(_read_trading_feed(spark, data_dir), rules).outcomes().drop("fees")


def model_strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecasts of each model and the ensemble under the same threshold rule."""
    rules = [
        signals.threshold_rule(prediction_column(model)).labelled(model=model)
        for model in (*MODELS, ENSEMBLE)
    ]
    return (
        Backtest(with_ensemble(_read_trading_feed(spark, data_dir, MODELS)), rules)
        .outcomes()
        .drop("fees")
    )


def custom_rule_backtest(
    spark: SparkSession,
    data_dir: str,
    rule: signals.Rule | None = None,
    terms: TradingConfig = TradingConfig(),
) -> DataFrame:
    """Backtest a custom rule and trading config over the full price history. Defaults to the RSI reversal rule.

    The rule's conditions may use the bar columns, ``rsi_14`` and window functions over them.
    """
    bars = with_relative_strength(clean_bars(PRICE_BARS.load(spark, data_dir))).where(
        isnotnull("close")
    )
    return (
        Backtest(bars, [rule or signals.reversal_rule()], terms).outcomes().drop("fees")
    )
