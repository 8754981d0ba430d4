"""A small, fully synthetic market dataset covering every kind of dirty data the tables may contain."""

import math
import random
from datetime import date, datetime, timedelta

from barweave.defaults import (
    BAR_VALUE_COLUMNS,
    FEATURE_COLUMNS,
    LABEL_COLUMN,
    PREDICTION_COLUMNS,
)
from barweave.sources import tables
from tests.support import write_rows

# Every other day from 2020 until after the end of the price history.
CALENDAR = [date(2020, 12, 1) + timedelta(days=2 * index) for index in range(910)]

EDGE_CASE_TICKERS = (
    "",
    " pad ",
    "a,b",
    'say "hi"',
    "two\r\nlines",
    "50%2C",
    "null",
    "#x\\",
    "é",
    "\U0001f4c8",
    "ｚ",
)
_SPANS = {
    "FUND": (0, 910),
    "fund": (20, 860),
    "B.R_K-B": (300, 700),
    "ONE": (400, 401),
} | {
    ticker: (340 + 5 * index, 440 + 5 * index)
    for index, ticker in enumerate(EDGE_CASE_TICKERS)
}
_INVALID_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -1.5)


def write_edge_case_market(data_dir, seed=7):
    """Write all six tables to a data directory."""
    rng = random.Random(seed)
    closes = {ticker: _random_walk(rng, *span) for ticker, span in _SPANS.items()}
    table_rows = [
        (tables.PRICE_BARS, _with_duplicates(rng, _make_price_bars(rng, closes))),
        (tables.WATCHLISTS, _make_watchlists()),
        (tables.PRICE_FILE_LINES, _make_price_file_lines(rng)),
        (tables.FEATURE_ROWS, _with_duplicates(rng, _make_feature_rows(rng))),
        (tables.FORECAST_ROWS, _with_duplicates(rng, _make_forecast_rows(rng, closes))),
        (tables.BOOKED_FILLS, _with_duplicates(rng, _make_fills(rng, closes))),
    ]
    for table, rows in table_rows:
        rng.shuffle(rows)
        write_rows(table, rows, table.path_in(str(data_dir)))


def _with_duplicates(rng, rows):
    rows = list(rows)
    return rows + rng.sample(rows, len(rows) // 10)


def _maybe_corrupt(rng, value, probability):
    return rng.choice(_INVALID_NUMBERS) if rng.random() < probability else value


def _random_walk(rng, start, end):
    """Generate closing prices keyed by date, with missing days and one long trading halt."""
    price, closes = rng.uniform(0.5, 900), {}
    for index in range(start, end):
        if not 520 <= index < 590:
            price = max(0.01, round(price * (1 + rng.gauss(0, 0.03)), 2))
        if index == start or rng.random() > 0.02:
            closes[CALENDAR[index]] = price
    return closes


def _make_price_bars(rng, closes):
    load_times = {
        2**40: datetime(2024, 3, 1, 23, 59, 59),
        2**40 + 1: datetime(2025, 10, 1),
        2**40 + 2: datetime(2024, 12, 31, 23, 30),
        2**40 + 3: datetime(2025, 1, 1),
        2**40 + 4: datetime(2025, 10, 1),
    }
    for ticker, history in closes.items():
        for bar_date, close in history.items():
            corruption_rate = 0.1 if CALENDAR[660] <= bar_date < CALENDAR[670] else 0.0
            base_load_id = (
                2**40 if bar_date < CALENDAR[800] and ticker != "é" else 2**40 + 4
            )
            volume = (
                float(rng.randrange(0, 300))
                if not CALENDAR[520] <= bar_date < CALENDAR[550]
                else 0.1
            )
            for load_id in {
                base_load_id,
                *[
                    load_id
                    for load_id in load_times
                    if rng.random() < 0.05 + corruption_rate
                ],
            }:
                price = close if rng.random() < 0.99 else close + 1
                values = (
                    price * 1.01,
                    price * 1.02,
                    price * 0.97,
                    price,
                    price / 2,
                    volume,
                )
                bar = {
                    name: _maybe_corrupt(rng, value, corruption_rate)
                    for name, value in zip(BAR_VALUE_COLUMNS, values)
                }
                if ticker == "null":
                    bar = {"close": price if bar_date > CALENDAR[380] else None}
                yield {
                    "load_id": load_id,
                    "ticker": ticker,
                    "date": bar_date,
                    "loaded_at": load_times[load_id],
                    **bar,
                }
    for bar_date in (date(2009, 12, 31), CALENDAR[5]):
        yield {
            "load_id": 2**40,
            "ticker": "VOID",
            "date": bar_date,
            "loaded_at": load_times[2**40],
        }


def _make_watchlists():
    watchlists = [
        (["fund", "FUND", None, "fund", "UNKNOWN", "B.R_K-B"], None, None),
        ([*EDGE_CASE_TICKERS, "FUND"], CALENDAR[330], CALENDAR[460]),
        (["ONE"], CALENDAR[400], CALENDAR[401]),
        (["ONE", "FUND"], CALENDAR[390], CALENDAR[400]),
        (["FUND"], CALENDAR[50], CALENDAR[10]),
        (["VOID"], date(1900, 1, 1), date(9999, 12, 31)),
        ([" FUND", None], None, None),
        ([""], None, None),
        ([], None, None),
        (None, None, None),
    ]
    return [
        {
            "list_id": (-1) ** index * index * 2**33,
            "tickers": tickers,
            "start_date": start,
            "end_date": end,
        }
        for index, (tickers, start, end) in enumerate(watchlists)
    ]


def _make_price_file_lines(rng):
    def make_ohlcv_headers(ticker):
        return [
            f"{ticker}_{field}"
            for field in ("Open", "High", "Low", "Close", "Adj Close", "Volume")
        ]

    def make_data_lines(num_values, days):
        for row_date in days:
            yield ",".join(
                [
                    str(row_date),
                    *[f"{rng.uniform(20, 30):.2f}" for _ in range(num_values)],
                ]
            )

    # Deliberately malformed CSV content.
    cells = (
        "",
        " 1e2 ",
        "+.5",
        "5.",
        "-3",
        "1e999",
        "NaN",
        "inf",
        "0x10",
        "1d",
        "1 2",
        "\t4",
        "7\n",
        ".",
        "١",
    )
    dates = (
        "2023-02-30",
        "2023-2-3",
        "2023-01-05T10:00",
        "",
        " 2021-01-01\r",
        "Date",
        "2021-01-01",
    )
    headers = [
        *make_ohlcv_headers("FUND"),
        "FUND",
        "BARE",
        "BARE",
        *make_ohlcv_headers("PART")[:4],
        *make_ohlcv_headers("HALF")[:2],
        "HALF",
        "_Open",
        "",
    ]
    headers += ["ADJ_Adj Close", *make_ohlcv_headers("X_Close")]
    malformed_lines = [
        ",".join([row_date, *rng.choices(cells, k=len(headers))])
        for row_date in (*dates, *map(str, CALENDAR[655:675]))
    ]
    valid_headers = [
        *make_ohlcv_headers("FUND"),
        *make_ohlcv_headers("A.B"),
        *make_ohlcv_headers("C"),
        " BARE ",
    ]
    files = {
        (1, "ohlcv"): [
            ",".join(["﻿Date", *headers]) + "\r",
            *malformed_lines,
            "",
            "2021-01-03,1",
            malformed_lines[-1] + ",9",
        ],
        (1, "close"): ["Date,STALE", *make_data_lines(1, CALENDAR[:3])],
        (2**35, "ohlcv"): [
            ",".join(["", *valid_headers]),
            *make_data_lines(
                len(valid_headers), [*CALENDAR[700:590:-1], CALENDAR[650]]
            ),
        ],
        (-3, "ohlcv"): [
            ",".join(["C", *make_ohlcv_headers("C")]),
            *make_data_lines(6, CALENDAR[600:690]),
        ],
        (4, "close"): ["when,FUND,ONLY", *make_data_lines(2, CALENDAR[600:700])],
        (5, "ohlcv"): [None, *make_data_lines(1, CALENDAR[:2])],
        (5, "close"): ["Date,HIDDEN", *make_data_lines(1, CALENDAR[:2])],
        (6, "close"): ["Date"],
        (7, "notes"): ["Date,OTHER", *make_data_lines(1, CALENDAR[:2])],
    }
    return [
        {
            "folder_id": folder_id,
            "file_kind": file_kind,
            "line_no": line_no,
            "line": line,
        }
        for (folder_id, file_kind), lines in files.items()
        for line_no, line in enumerate(lines)
        if line is not None
    ]


def _make_feature_rows(rng):
    history_lengths = {
        "FUND": 700,
        "fund": 568,
        "a,b": 505,
        "": 504,
        "FLAT": 530,
        "two\r\nlines": 3,
    }
    days = [date(2021, 4, 1) + timedelta(days=offset) for offset in range(700)]
    for ticker, length in history_lengths.items():
        for index, row_date in enumerate(days[-length:]):
            for run_id in (5, 2**40) if rng.random() < 0.05 else (5,):
                row = {name: rng.gauss(0, 1) for name in FEATURE_COLUMNS}
                row |= {
                    "rsi_14": 1e6 + row["rsi_14"],
                    "bb_width": 0.1,
                    "macd": float(round(row["macd"])),
                }
                row[LABEL_COLUMN] = (
                    0.03 * row["ret_5d"]
                    + 0.04 * (row["mom_21"] > 0)
                    + rng.gauss(0, 0.01)
                )
                row = {
                    name: (
                        rng.choice((None, math.nan))
                        if rng.random() < 0.002
                        else row[name]
                    )
                    for name in row
                }
                if (ticker, index) in (("FUND", 10), ("FUND", 690), ("a,b", 504)):
                    row["vol_1d"] = math.inf
                if ticker == "FLAT":
                    row |= {LABEL_COLUMN: 0.1, "vol_1d": None}
                if (ticker, index) == ("fund", 520):
                    row[LABEL_COLUMN] = -math.inf
                yield {"run_id": run_id, "ticker": ticker, "date": row_date, **row}


def _make_forecast_rows(rng, closes):
    for ticker, history in closes.items():
        for row_date, close in history.items():
            for run_id in (1, 2**40) if rng.random() < 0.1 else (1,):
                price = close * (100 if rng.random() < 0.004 else 1) + (
                    4000 if ticker == "B.R_K-B" else 0
                )
                row = {
                    name: _maybe_corrupt(rng, rng.randrange(-4, 6) * 0.005, 0.05)
                    for name in PREDICTION_COLUMNS
                }
                if ticker == " pad ":
                    row = dict.fromkeys(PREDICTION_COLUMNS, 0.1)
                yield {
                    "run_id": run_id,
                    "ticker": ticker,
                    "date": row_date,
                    "close": _maybe_corrupt(rng, price, 0.02),
                    **row,
                }


def _make_fills(rng, closes):
    fill_ids = iter(rng.sample(range(2**40, 2**40 + 5000), 5000))
    for strategy in ("swing", "Swing", "réserve", ""):
        for ticker in ("FUND", "fund", "ONE", "a,b", "VOID", "UNKNOWN"):
            for _ in range(120 if (strategy, ticker) == ("swing", "FUND") else 12):
                fill_date = rng.choice(CALENDAR[300:720:7]) + timedelta(
                    days=rng.randrange(2)
                )
                lot_size = 40_000 if strategy == "réserve" else 10
                yield {
                    "fill_id": next(fill_ids),
                    "strategy": strategy,
                    "ticker": ticker,
                    "date": fill_date,
                    "quantity": lot_size * rng.choice((-2, -1, -1, 0, 1, 1, 2)),
                    "price": _maybe_corrupt(
                        rng, closes.get(ticker, {}).get(fill_date, 50.0), 0.1
                    ),
                }
