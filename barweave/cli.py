"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barweave import storage
from barweave.functions.checks import SchemaError
from barweave.plans import (
    bar_store,
    build_features,
    market_models,
    market_search,
    ridge_store,
    train_models,
)
from barweave.plans.backtest_significance import backtest_significance
from barweave.plans.compare_strategies import StrategySettings, compare_strategies
from barweave.plans.daily_ensemble import log_ensemble_forecasts
from barweave.plans.daily_forecast import log_new_forecasts
from barweave.plans.export_forecasts import export_forecasts
from barweave.plans.feature_store import refresh_features
from barweave.plans.load_prices import load_prices
from barweave.plans.model_store import score_days, store_models
from barweave.plans.portfolio_backtest import backtest_portfolio
from barweave.plans.price_archive import store_archive
from barweave.plans.prices_to_report import (
    STAGES,
    prices_to_report,
    watchlists_to_report,
)
from barweave.plans.refresh_indicators import refresh_indicators
from barweave.plans.refresh_report import refresh_report
from barweave.queries import (
    accounts,
    features,
    forecasts,
    indicators,
    prices,
    strategies,
    streams,
    training,
)
from barweave.session import build_session
from barweave.sources.stages import write_stage
from barweave.streaming import bars as bar_streams
from barweave.streaming import forecasts as forecast_streams
from barweave.streaming.fills import stream_positions
from barweave.streaming.macd import stream_macd
from barweave.streaming.runner import Pace

QUERIES = {
    name: function
    for module in (
        prices,
        indicators,
        features,
        training,
        forecasts,
        strategies,
        accounts,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(spark: SparkSession, name: str, data: str, output: str) -> DataFrame:
    """Run a predefined query against a data directory and write the result."""
    return write_stage(
        QUERIES[name](spark, data), storage.output_folder(spark, output, name, data)
    )


JOBS: dict[str, Callable[..., DataFrame]] = {
    "load-prices": load_prices,
    "build-features": build_features.build_folder_features,
    "train-models": train_models.train_models,
    "compare-strategies": compare_strategies,
    "prices-to-report": prices_to_report,
    "watchlists-to-report": watchlists_to_report,
    "refresh-report": refresh_report,
    "daily-forecast": log_new_forecasts,
    "daily-ensemble": log_ensemble_forecasts,
    "backtest-portfolio": backtest_portfolio,
    "backtest-significance": backtest_significance,
    "read-archive": store_archive,
    "ingest-bars": bar_store.ingest_bars,
    "merge-bars": bar_store.merge_bars,
    "backfill-bars": bar_store.backfill_bars,
    "market-features": build_features.build_market_features,
    "refresh-indicators": refresh_indicators,
    "refresh-features": refresh_features,
    "store-models": store_models,
    "score-days": score_days,
    "retrain-ridge": ridge_store.retrain_due_folds,
    "score-ridge": ridge_store.score_with_store,
    "train-pooled-ridge": market_models.train_pooled_ridge,
    "train-pooled-trees": market_models.train_pooled_trees,
    "score-pooled-trees": market_models.score_pooled_trees,
    "search-market-models": market_search.search_market_models,
    "score-market-models": market_search.score_market_models,
    "export-forecasts": export_forecasts,
    "stream-bars": bar_streams.stream_current_bars,
    "stream-indicators": bar_streams.stream_latest_indicators,
    "stream-load-monitor": bar_streams.stream_load_monitor,
    "stream-macd": stream_macd,
    "stream-scores": forecast_streams.stream_ridge_scoring,
    "stream-signals": forecast_streams.stream_signals,
    "stream-metrics": forecast_streams.stream_model_metrics,
    "stream-positions": stream_positions,
    "query": run_query,
}

_DATE = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

# argparse settings for each job parameter.
_OPTIONS = {
    "bars": {"help": "Parquet file or folder of landed daily bars"},
    "watchlists": {"help": "Parquet file or folder of watchlists"},
    "prices": {
        "help": "folders of wide price files, one .csv file, or a .parquet table of their lines"
    },
    "features": {"help": "feature table"},
    "predictions": {"help": "table of closes and forecasts"},
    "fills": {"help": "Parquet file or folder of fill messages"},
    "trained": {"help": "output location of the job that trained the model"},
    "data": {"help": "folder that holds the tables as <name>.parquet"},
    "output": {"help": "location under which the job keeps its own folders"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "one of those listed below",
    },
    "start": {**_DATE, "help": "first date to include"},
    "end": {**_DATE, "help": "first date to leave out"},
    "since": {
        **_DATE,
        "help": "apply only the deliveries that landed from this day on",
    },
    "before": {**_DATE, "help": "train only up to this date"},
    "test_start": {
        **_DATE,
        "help": "first date to forecast; training uses the dates before",
    },
    "tickers": {"nargs": "+", "help": "only these tickers"},
    "models": {
        "nargs": "+",
        "choices": list(train_models.LEARNERS),
        "help": "models to train",
    },
    "model": {"help": "the model whose forecasts are traded"},
    "estimator": {
        "choices": list(market_models.ESTIMATORS),
        "help": "forest or boosted trees",
    },
    "stage": {"choices": STAGES, "help": "run just this stage"},
    "causal": {"action": "store_true", "help": "avoid look-ahead"},
    "landed_before": {
        **_DATE,
        "help": "see only the deliveries that landed before this day",
    },
    "keep_models": {
        "action": "store_true",
        "help": "do not refit models whose training rows were restated",
    },
    "lists_per_commit": {
        "type": int,
        "help": "watchlists whose files are put in place together",
    },
    "holding_days": {"type": int, "help": "dates between two rebalancings"},
    "rebuild_share": {
        "type": float,
        "help": "share of the history above which a change starts a new build",
    },
    "top_share": {"type": float, "help": "share of the candidates to hold"},
    "buy_threshold": {"type": float, "help": "forecast above which to enter"},
    "sell_threshold": {"type": float, "help": "forecast below which to exit"},
    "fast_window": {"type": int, "help": "rows in the fast moving average"},
    "slow_window": {"type": int, "help": "rows in the slow moving average"},
    "cash": {"type": float, "help": "starting cash"},
    "cash_fraction": {"type": float, "help": "share of its cash that an entry spends"},
    "commission": {"type": float, "help": "fee as a share of the traded value"},
    "close_positions": {
        "action": "store_true",
        "help": "let an exit sell all shares instead of one",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="barweave", description="Daily price bars to strategy reports, on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit was given"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="result rows to print (default: 20)",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_summary(job),
            description=inspect.getdoc(job).replace("``", ""),
            epilog=_format_query_catalogue() if job is run_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def _get_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _format_query_catalogue() -> str:
    return "\n".join(
        [
            "queries:",
            *[
                f"  {name}\n      {_get_summary(query)}"
                for name, query in QUERIES.items()
            ],
        ]
    )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.annotation is Pace:
        parser.add_argument(
            "--files-per-batch", type=int, help="most files to take in one micro-batch"
        )
        parser.add_argument(
            "--every", metavar="INTERVAL", help="keep running, such as every '1 minute'"
        )
        return
    if parameter.annotation is StrategySettings:
        for setting in inspect.signature(StrategySettings).parameters.values():
            _add_option(parser, setting)
        return
    kwargs = (
        {"required": True}
        if parameter.default is parameter.empty
        else {"default": parameter.default}
    )
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}", **kwargs, **_OPTIONS[parameter.name]
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print the first rows of its result. Exit with a message on an invalid path or schema."""
    args = vars(build_parser().parse_args(argv))
    job = JOBS[args.pop("command")]
    master = args.pop("master")
    num_rows = args.pop("show")
    if "every" in args:
        args["pace"] = Pace(args.pop("files_per_batch"), args.pop("every"))
    if "buy_threshold" in args:
        settings = {
            setting.name: args.pop(setting.name)
            for setting in dataclasses.fields(StrategySettings)
        }
        args["strategy"] = StrategySettings(**settings)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result_df = job(
            SparkSession.getActiveSession() or build_session(master), **args
        )
    except (FileExistsError, FileNotFoundError, SchemaError) as error:
        raise SystemExit(f"barweave: {error}") from error
    if num_rows:
        result_df.show(num_rows)
