"""Significance tests that compare a rule's return with the returns of its time-shifted signals."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, get, least, lit

from barweave.functions.trading import TradingConfig
from barweave.operators.joins import salted_join
from barweave.operators.ordering import get_max_group_rows
from barweave.operators.signals import Rule
from barweave.storage import materialize

# Returns within this tolerance, in percentage points, are treated as equal.
RETURN_TOLERANCE = 1e-9

_RESULT_SCHEMA = "ticker string, shifts bigint, total_return double, mean_return double, p_value double"

# Distinct p-values are partitioned into this many equal-width bins, which are sorted in parallel.
_NUM_P_VALUE_BINS = 1000


def run_circular_shift_test(
    feed: DataFrame, rule: Rule, config: TradingConfig
) -> DataFrame:
    """Compare the rule's ``total_return`` for each ticker against all circular ``shifts`` of its signals.

    Shifting preserves the prices and the signal pattern and changes only their alignment. ``mean_return`` is the
    mean over all shifts. ``p_value`` is the fraction of shifts, including the zero shift, that earn at least the
    observed return.

    Each ticker's rows are shuffled once. Its shifts are simulated within one task as a single array of accounts.
    """

    def evaluate_ticker(ticker_signals: pa.Table) -> pa.Table:
        ticker_signals = ticker_signals.sort_by("date")
        returns = compute_shifted_returns(
            *(
                ticker_signals[name].to_numpy()
                for name in ("close", "is_entry", "is_exit")
            ),
            config
        )
        metrics = {
            "shifts": len(ticker_signals),
            "total_return": returns[0],
            "mean_return": returns.mean(),
        }
        metrics["p_value"] = np.mean(returns >= returns[0] - RETURN_TOLERANCE)
        return pa.Table.from_pylist([metrics]).add_column(
            0, "ticker", ticker_signals["ticker"][:1]
        )

    signals = feed.withColumns(dict(rule.needs)).select(
        "ticker", "date", "close", *rule.flags()
    )
    return signals.groupBy("ticker").applyInArrow(evaluate_ticker, _RESULT_SCHEMA)


def compute_shifted_returns(
    closes: np.ndarray, entries: np.ndarray, exits: np.ndarray, config: TradingConfig
) -> np.ndarray:
    """Compute the percent return for each circular shift s, where every row uses the signals from s rows later.

    The trading logic matches :class:`barweave.operators.backtest.Backtest`.
    """
    num_shifts = len(closes)
    entries = np.tile(entries, 2)
    exits = np.tile(exits, 2)
    cash = np.full(num_shifts, float(config.cash))
    shares = np.zeros(num_shifts)
    for i, (close, fill_price) in enumerate(zip(closes, closes[1:])):
        buy_size = np.maximum(np.floor(cash * config.cash_fraction / close), 0)
        sell_size = (
            shares if config.exit_size is None else np.minimum(shares, config.exit_size)
        )
        quantity = np.where(
            entries[i:][:num_shifts] & (shares == 0),
            buy_size,
            -sell_size * exits[i:][:num_shifts],
        )
        cash -= (
            quantity * fill_price + config.commission * np.abs(quantity) * fill_price
        )
        shares += quantity
    return ((cash + shares * closes[-1]) / config.cash - 1) * 100


def with_q_values(results: DataFrame) -> DataFrame:
    """Add a ``q_value`` for each ``p_value``: the minimum false discovery rate at which the test is significant.

    Given m tests, let r(p) be the number with a p-value of at most p. The q-value is the minimum ``p * m / r(p)``
    over p-values at or above the test's own (Benjamini and Hochberg, "Controlling the false discovery rate", 1995).
    Equal p-values are grouped first, and only per-bin aggregates are collected to the driver.
    """
    results = materialize(results)
    p_values = materialize(
        results.groupBy("p_value")
        .count()
        .withColumn("range", floor(col("p_value") * _NUM_P_VALUE_BINS))
    )
    bin_window = Window.partitionBy("range")
    bin_index = col("range").cast("int")

    bin_offsets = list(
        accumulate(_collect_per_bin(p_values, F.sum("count"), 0), initial=0)
    )
    rank = get(lit(np.array(bin_offsets)), bin_index) + F.sum("count").over(
        bin_window.orderBy("p_value")
    )
    p_values = p_values.withColumn("rate", col("p_value") * bin_offsets[-1] / rank)

    suffix_mins = list(
        accumulate(
            reversed(_collect_per_bin(p_values, F.min("rate"), 1.0)), min, initial=1.0
        )
    )[::-1]
    running_min = F.min("rate").over(bin_window.orderBy(desc("p_value")))
    q_value = least(running_min, get(lit(np.array(suffix_mins)), bin_index + 1))
    q_values = p_values.select("p_value", q_value.alias("q_value"))
    joined = salted_join(
        results,
        q_values,
        ["p_value"],
        results.columns,
        get_max_group_rows(results.sparkSession),
    )
    return joined.select(*results.columns, "q_value")


def _collect_per_bin(
    p_values: DataFrame, agg_expr: Column, default: float
) -> list[float]:
    values_by_bin = dict(p_values.groupBy("range").agg(agg_expr).collect())
    return [
        values_by_bin.get(bin_index, default)
        for bin_index in range(_NUM_P_VALUE_BINS + 1)
    ]
