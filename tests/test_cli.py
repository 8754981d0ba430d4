"""Tests for the command-line interface."""

import pandas as pd
import pytest

from barweave import cli
from barweave.sources.tables import BOOKED_FILLS, FORECAST_ROWS

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize("command", [[], *[[name] for name in cli.JOBS]], ids=" ".join)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command, "--help"])
    assert "usage: barweave" in capsys.readouterr().out


def test_options_are_passed_to_job(odd_market, tmp_path, capsys):
    path_args = [
        "--predictions",
        FORECAST_ROWS.path_in(odd_market),
        "--output",
        str(tmp_path),
    ]
    option_args = [
        "--model",
        "rf",
        "--start",
        "2024-01-01",
        "--tickers",
        "FUND",
        "--close-positions",
    ]
    cli.main(["compare-strategies", *path_args, *option_args])
    report = pd.read_parquet(tmp_path / "strategy_report")
    assert list(report["ticker"]) == ["FUND", "FUND"] and report["trades"].max() > 10
    assert "FUND" in capsys.readouterr().out


def test_stream_command_processes_available_input_and_exits(odd_market, tmp_path):
    fills = BOOKED_FILLS.path_in(odd_market)
    cli.main(
        [
            "--show",
            "0",
            "stream-positions",
            "--fills",
            fills,
            "--output",
            str(tmp_path),
            "--files-per-batch",
            "1",
        ]
    )
    assert not pd.read_parquet(tmp_path / "positions").empty


def test_query_command_writes_result(odd_market, tmp_path):
    cli.main(
        [
            "query",
            "--name",
            "buy_and_hold",
            "--data",
            odd_market,
            "--output",
            str(tmp_path),
        ]
    )
    assert "buy_hold_return" in pd.read_parquet(tmp_path / "buy_and_hold")


def test_missing_input_exits_with_error_message(tmp_path):
    with pytest.raises(SystemExit, match="barweave: Table features not found"):
        cli.main(
            [
                "train-models",
                "--features",
                str(tmp_path / "none"),
                "--output",
                str(tmp_path),
            ]
        )
