"""Test that materialized stages are reused if and only if their input and output files are unchanged."""

import os

import pandas as pd
import pytest
from barweave.sources import stages
from barweave.sources.tables import PRICE_BARS
from tests.support import make_bar, write_rows


def write_bars(base_dir, ticker, *closes):
    return write_rows(
        PRICE_BARS,
        [make_bar(ticker, offset, close) for offset, close in enumerate(closes)],
        base_dir / ticker,
    )


def test_table_is_rebuilt_when_input_changes_at_same_path(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    build_calls = []

    def build():
        build_calls.append(1)
        return PRICE_BARS.read(spark, str(landing_dir))

    def load():
        return stages.load_or_build(
            spark, PRICE_BARS, str(tmp_path / "out"), build, [str(landing_dir)]
        ).count(), len(build_calls)

    write_bars(landing_dir, "A", 1.0)
    assert (load(), load()) == ((1, 1), (1, 1))
    write_bars(landing_dir, "B", 1.0)
    assert (load(), load()) == ((2, 2), (2, 2))


def stop():
    raise InterruptedError
