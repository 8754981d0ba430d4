"""Test p-values from circular-shift backtests and Benjamini-Hochberg q-values."""

import numpy as np
import pytest

from barweave.functions.trading import TradingConfig
from barweave.operators.signals import threshold_rule
from barweave.operators.significance import run_circular_shift_test, with_q_values
from tests.support import assert_same_rows, column, day


def make_feed(spark, series):
    rows = [
        (
            ticker,
            day(offset),
            float(close),
            None if np.isnan(prediction) else float(prediction),
        )
        for ticker, columns in series.items()
        for offset, (close, prediction) in enumerate(zip(*columns))
    ]
    return spark.createDataFrame(
        rows, "ticker string, date date, close double, prediction double"
    )


def test_perfect_forecast_is_significant_and_no_trade_baseline_is_not(spark):
    closes = 100 * np.exp(np.cumsum(np.random.default_rng(0).normal(0, 0.03, 202)))
    series = {
        "SEER": (closes[:-2], closes[2:] / closes[1:-1] - 1),
        "IDLE": (closes, 0 * closes),
        "ONE": ([5], [1]),
    }
    results_df = with_q_values(
        run_circular_shift_test(
            make_feed(spark, series), threshold_rule(), TradingConfig()
        )
    )
    actual = {row.ticker: (row.p_value, row.q_value) for row in results_df.collect()}
    assert actual == {"SEER": (1 / 200, 3 / 200), "IDLE": (1, 1), "ONE": (1, 1)}


def test_q_values_match_benjamini_hochberg_across_ties_and_ranges(spark):
    rng = np.random.default_rng(0)
    p_values = np.concatenate(
        [
            rng.random(300) ** 4,
            np.ones(150),
            np.full(50, 0.001),
            rng.integers(1, 9, 100) / 8,
        ]
    )
    fdr = p_values * len(p_values) / (p_values[:, None] >= p_values).sum(axis=1)
    p_values_df = spark.createDataFrame(
        list(enumerate(p_values.tolist())), "test long, p_value double"
    )
    expected = [
        {"test": test, "p_value": p, "q_value": fdr[p_values >= p].min()}
        for test, p in enumerate(p_values)
    ]
    assert_same_rows(with_q_values(p_values_df), expected, ["test"], tolerance=0)
