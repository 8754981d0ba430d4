"""Helpers for building small tables and for comparing results."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from barweave.sources import tables

ALL_TABLES = (
    tables.PRICE_BARS,
    tables.WATCHLISTS,
    tables.PRICE_FILE_LINES,
    tables.FEATURE_ROWS,
    tables.FORECAST_ROWS,
    tables.BOOKED_FILLS,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def day(offset):
    """Return the date `offset` calendar days after the first trading day of the test period."""
    return date(2023, 1, 2) + timedelta(days=offset)


def make_bar(ticker, day_offset, close, load_id=1, **values):
    load_metadata = {"load_id": load_id, "loaded_at": datetime(2025, 1, load_id)}
    return {
        "ticker": ticker,
        "date": day(day_offset),
        "close": close,
        **load_metadata,
        **values,
    }


def random_bars(tickers, start, stop):
    rng = random.Random(11)
    for ticker in tickers:
        close = 100.0
        for day_offset in range(start, stop):
            close *= 1 + rng.gauss(0, 0.02)
            yield make_bar(
                ticker,
                day_offset,
                close,
                open=close,
                high=close + 1,
                low=close - 1,
                volume=rng.randrange(1, 999),
            )


def get_file_mtimes(directory, pattern="part-*"):
    return {path: path.stat().st_mtime_ns for path in directory.rglob(pattern)}


def make_series(spark, ticker="AAA", **columns):
    """Build a DataFrame of consecutive daily rows for one ticker from a list of values per double column."""
    rows = [
        {"ticker": ticker, "date": day(day_offset), **dict(zip(columns, values))}
        for day_offset, values in enumerate(zip(*columns.values()))
    ]
    return tables.Table(
        "series", {**tables.BAR_KEY_COLUMNS, **tables.double_columns(*columns)}
    ).create(spark, rows)


def column(df, name, order_by=("ticker", "date")):
    """Collect one column's values, sorted by the `order_by` columns."""
    return [
        row[name]
        for row in sorted(df.collect(), key=lambda row: [row[key] for key in order_by])
    ]


def write_rows(table, rows, path):
    """Write dictionaries to a Parquet file using the table's schema. Missing fields are written as null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    return str(path)


def run_sql(sql, data_dir):
    """Run a DuckDB query over the tables in `data_dir` and return the rows as dictionaries."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            path = Path(table.path_in(str(data_dir)))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table.name)
        return connection.sql(sql).to_arrow_table().to_pylist()


def collect_dicts(df):
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def is_close(actual, expected, tolerance=1e-9):
    """Compare values or sequences, matching doubles to seven significant digits or within the absolute tolerance."""
    if isinstance(expected, list | tuple):
        return (
            actual is not None
            and len(actual) == len(expected)
            and all(is_close(*pair, tolerance) for pair in zip(actual, expected))
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-7, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(df, expected, key_columns, tolerance=1e-9):
    """Assert that a DataFrame has exactly the expected rows, matched by their key columns."""
    actual = collect_dicts(df)
    actual_by_key = {tuple(row[name] for name in key_columns): row for row in actual}
    expected_by_key = {
        tuple(row[name] for name in key_columns): row for row in expected
    }
    assert len(actual_by_key) == len(actual), "the result repeats a key"
    assert len(expected_by_key) == len(expected), "the expectation repeats a key"
    assert (
        not actual_by_key.keys() ^ expected_by_key.keys()
    ), f"keys on one side only: {list(actual_by_key.keys() ^ expected_by_key.keys())[:5]}"
    for row_key, row in expected_by_key.items():
        assert df.columns == list(row), f"{df.columns} instead of {list(row)}"
        for name, value in row.items():
            assert is_close(
                actual_by_key[row_key][name], value, tolerance
            ), f"{name} of {row_key} is {actual_by_key[row_key][name]}, not {value}"
