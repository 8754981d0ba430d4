"""Tests for batch job output files, reruns, recovery after interruption and handling of bad input."""

import csv
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from barweave.defaults import BAR_KEY
from barweave.models.walk_forward import WalkForward
from barweave.plans import ridge_store
from barweave.plans.export_forecasts import export_forecasts
from barweave.plans.load_prices import load_prices
from barweave.plans.refresh_indicators import (
    get_indicator_table,
    refresh_indicators,
    read_recompute_window,
)
from barweave.queries import indicators_sql, strategies
from barweave.sources import price_folders
from barweave.sources.tables import (
    FEATURE_ROWS,
    FORECAST_ROWS,
    PRICE_BARS,
    PRICE_FILE_LINES,
    WATCHLISTS,
)
from tests.support import (
    assert_same_rows,
    make_bar,
    day,
    get_file_mtimes,
    random_bars,
    collect_dicts,
    run_sql,
    write_rows,
)


@pytest.mark.parametrize("by_tasks", [True, False], ids=["managed", "listed"])
def test_load_prices_writes_wide_files_and_rebuilds_only_missing_files(
    spark, tmp_path, monkeypatch, by_tasks
):
    monkeypatch.setattr(
        "barweave.plans.load_prices.tasks_can_open", lambda spark, root: by_tasks
    )
    bars = [
        make_bar("A", 1, 2.5, open=2.0),
        make_bar("A", 0, 1.5, volume=7.0),
        make_bar("B", 1, 9.0),
    ]
    watchlists = [
        {"list_id": 1, "tickers": ["B", "NONE", "A"]},
        {"list_id": 2, "tickers": ["A"]},
        {"list_id": 3},
    ]
    inputs = write_rows(PRICE_BARS, bars, tmp_path / "bars"), write_rows(
        WATCHLISTS, watchlists, tmp_path / "lists"
    )
    root = tmp_path / "out" / "prices"

    def read_csv_text(folder, kind):
        (path,) = (root / f"folder_id={folder}" / f"file_kind={kind}").glob("*.csv")
        return path.read_text()

    expected = collect_dicts(load_prices(spark, *inputs, str(root.parent)))
    assert (
        read_csv_text(1, "close") == "Date,B,A\n2023-01-02,,1.5\n2023-01-03,9.0,2.5\n"
    )
    assert read_csv_text(2, "ohlcv") == (
        "Date,A_Open,A_High,A_Low,A_Close,A_Adj Close,A_Volume\n2023-01-02,,,,1.5,,7.0\n2023-01-03,2.0,,,2.5,,\n"
    )
    assert not (root / "folder_id=3").exists()

    for folder, kind in ((1, "close"), (2, "ohlcv")):
        next(
            (root / f"folder_id={folder}" / f"file_kind={kind}").glob("*.csv")
        ).unlink()
    remaining_mtimes = get_file_mtimes(root, "*.csv")
    write_rows(PRICE_BARS, [*bars, make_bar("B", 2, 8.0)], tmp_path / "bars")
    assert_same_rows(
        load_prices(spark, *inputs, str(root.parent)), expected, ["list_id", "date"]
    )
    assert (
        len(remaining_mtimes) == 2
        and remaining_mtimes.items() <= get_file_mtimes(root).items()
    )
    assert (
        read_csv_text(1, "close") == "Date,B,A\n2023-01-02,,1.5\n2023-01-03,9.0,2.5\n"
    )


def test_interrupted_load_preserves_committed_batches(spark, tmp_path, monkeypatch):
    bars = [make_bar("A", 0, 1.0)]
    watchlists = [{"list_id": list_id, "tickers": ["A"]} for list_id in range(8)]
    inputs = write_rows(PRICE_BARS, bars, tmp_path / "bars"), write_rows(
        WATCHLISTS, watchlists, tmp_path / "lists"
    )
    monkeypatch.setattr(
        "barweave.plans.load_prices.tasks_can_open", lambda spark, root: False
    )
    writers = [price_folders.write_price_folders]
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            price_folders, "write_price_folders", lambda *args: writers.pop()(*args)
        )
        load_prices(spark, *inputs, str(tmp_path), lists_per_commit=4)
    committed_mtimes = get_file_mtimes(tmp_path / "prices")
    assert load_prices(spark, *inputs, str(tmp_path)).count() == 8
    assert (
        0 < len(committed_mtimes) < 16
        and committed_mtimes.items() <= get_file_mtimes(tmp_path / "prices").items()
    )


def test_refresh_writes_only_changed_rows(spark, tmp_path):
    bars = [
        *random_bars("AB", 0, 100),
        make_bar("A", 80, 5.0, load_id=2) | {"loaded_at": datetime(2025, 10, 2)},
    ]
    bars_path = write_rows(PRICE_BARS, bars, PRICE_BARS.path_in(str(tmp_path)))
    for _ in range(2):
        refreshed = refresh_indicators(
            spark, bars_path, str(tmp_path), since=date(2025, 10, 1)
        )

    assert_same_rows(
        refreshed, run_sql(indicators_sql.REFRESH_INDICATORS, tmp_path), BAR_KEY
    )
    changed = pd.read_parquet(tmp_path / "indicators" / "00000001")
    assert sorted(zip(changed["ticker"], changed["date"])) == [
        ("A", day(offset)) for offset in (59, *range(80, 100))
    ]
    assert not (tmp_path / "indicators" / "00000002").exists()


def test_incremental_refresh_uses_bounded_lookback_and_matches_full_rebuild(
    spark, tmp_path
):
    halted = [
        row | {"close": None} if row["date"] > day(700) else row
        for row in random_bars(["HALTED"], 0, 800)
    ]
    history = [*random_bars("A", 0, 800), *random_bars(["RELISTED"], 0, 200), *halted]
    tickers = ("A", "RELISTED", "HALTED", "NEW")
    new_bars = [
        make_bar(ticker, 800, 90.0, load_id=2) | {"loaded_at": datetime(2025, 10, 2)}
        for ticker in tickers
    ]
    refresh_indicators(
        spark, write_rows(PRICE_BARS, history, tmp_path / "history"), str(tmp_path)
    )

    lookback_df = read_recompute_window(
        get_indicator_table(spark, str(tmp_path)), PRICE_BARS.create(spark, new_bars)
    )
    assert dict(lookback_df.groupBy("ticker").count().collect()) == dict.fromkeys(
        tickers[:3], 62
    )
    refreshed = refresh_indicators(
        spark, write_rows(PRICE_BARS, new_bars, tmp_path / "top-up"), str(tmp_path)
    )
    write_rows(PRICE_BARS, history + new_bars, PRICE_BARS.path_in(str(tmp_path)))
    assert_same_rows(
        refreshed, run_sql(indicators_sql.REFRESH_INDICATORS, tmp_path), BAR_KEY
    )


def test_retraining_preserves_stored_models_and_is_idempotent(
    spark, odd_market, tmp_path, monkeypatch
):
    def retrain(before=None):
        return ridge_store.retrain_due_folds(
            spark, FEATURE_ROWS.path_in(odd_market), str(tmp_path), before
        )

    retrain(date(2023, 2, 1))
    first_run_mtimes = get_file_mtimes(tmp_path)
    retrain()
    monkeypatch.delattr(WalkForward, "map_histories")
    assert {row.run for row in retrain().collect()} == {0, 1}
    assert first_run_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert not (tmp_path / "ridge_models" / "00000002").exists()


def test_export_writes_each_ticker_to_one_file_in_date_order(
    spark, odd_market, tmp_path, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    export_forecasts(spark, FORECAST_ROWS.path_in(odd_market), str(tmp_path))
    seen_tickers = set()
    for path in (tmp_path / "forecasts").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            keys = [(row["ticker"], row["date"]) for row in csv.DictReader(file)]
        assert keys == sorted(keys) and seen_tickers.isdisjoint(
            ticker for ticker, _ in keys
        )
        seen_tickers.update(ticker for ticker, _ in keys)
    assert len(seen_tickers) > 10


def test_causal_pipeline_backtests_through_latest_bar(spark, tmp_path):
    bars = list(random_bars("AB", -600, 90))
    write_rows(PRICE_BARS, bars, PRICE_BARS.path_in(str(tmp_path)))
    closes = [
        row["close"]
        for row in bars
        if row["ticker"] == "A" and row["date"].year == 2023
    ]
    report = strategies.causal_prices_to_report_job(spark, str(tmp_path))
    ml_result = report.where("ticker = 'A' AND strategy = 'ml'").first()
    assert ml_result.buy_hold_return == pytest.approx(
        (closes[-1] / closes[0] - 1) * 100
    )
    assert ml_result.trades > 0
