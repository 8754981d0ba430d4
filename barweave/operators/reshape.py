"""Filter long-format panels and convert between long and wide formats.

Wide formats encode tickers in the schema, so the caller must list the tickers and should process one
universe at a time. :mod:`barweave.operators.watchlists` and :mod:`barweave.operators.wide_prices`
handle any number of universes at once.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    explode,
    inline,
    lit,
    struct,
)

from barweave.defaults import BAR_KEY, OHLCV, PRICE_COLUMNS

# Maps each bar field to its column suffix (after "<ticker>_") in a wide price file.
WIDE_FIELDS = {
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "adj_close": "Adj Close",
    "volume": "Volume",
}


def select_tickers(df: DataFrame, tickers: Sequence[str] | None) -> DataFrame:
    """Filter to the given tickers, or return all rows if ``tickers`` is ``None``."""
    return df if tickers is None else df.where(col("ticker").isin(list(tickers)))


def distinct_tickers(df: DataFrame) -> DataFrame:
    """Return the distinct tickers in ``df``."""
    return df.select("ticker").distinct()


def select_period(
    df: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Filter to dates from ``start`` (inclusive) to ``end`` (exclusive). Both bounds are optional."""
    if start:
        df = df.where(col("date") >= start)
    return df.where(col("date") < end) if end else df


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (all columns by default)."""
    return df.dropna(subset=None if columns is None else list(columns))


def union_panels(*panels: DataFrame) -> DataFrame:
    """Union panels by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), panels
    )


def sort_panel(df: DataFrame) -> DataFrame:
    """Repartition by ticker and sort each partition by ticker and date, avoiding a global sort."""
    return df.repartition("ticker").sortWithinPartitions(*BAR_KEY)


def add_missing_rows(
    report: DataFrame, key_column: str, keys: Sequence[str]
) -> DataFrame:
    """Reindex the report to one row per key, with null values for missing keys."""
    keys_df = report.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(keys))).alias(key_column)
    )
    return keys_df.join(broadcast(report), key_column, "left")


def add_missing_bar_columns(bars: DataFrame) -> DataFrame:
    """Add missing bar columns, defaulting prices to the close and volume to null."""
    defaults = {
        **dict.fromkeys(PRICE_COLUMNS, col("close")),
        "volume": lit(None).cast("double"),
    }
    return bars.withColumns(
        {name: value for name, value in defaults.items() if name not in bars.columns}
    )


def pivot_panel(df: DataFrame, value_column: str, tickers: Sequence[str]) -> DataFrame:
    """Pivot one column into a date-by-ticker matrix, averaging values with duplicate keys.

    Dates and tickers with no values are omitted.
    """
    non_null = select_tickers(df, tickers).dropna(subset=[value_column])
    return (
        non_null.groupBy("date")
        .pivot("ticker", _get_present_tickers(non_null, tickers))
        .agg(avg(value_column))
    )


def pivot_closes(bars: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """Pivot close prices to one row per date and one column per requested ticker that has bars."""
    filtered = select_tickers(bars, tickers)
    return (
        filtered.groupBy("date")
        .pivot("ticker", _get_present_tickers(filtered, tickers))
        .agg(F.max("close"))
    )


def to_wide(bars: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """Pivot bars to one row per date with ``<ticker>_<Field>`` columns, omitting tickers without bars."""
    filtered = add_missing_bar_columns(select_tickers(bars, tickers))
    agg_exprs = [
        F.max(name).alias(suffix)
        for name, suffix in WIDE_FIELDS.items()
        if name in filtered.columns
    ]
    return (
        filtered.groupBy("date")
        .pivot("ticker", _get_present_tickers(filtered, tickers))
        .agg(*agg_exprs)
    )


def to_long(wide_df: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """Unpivot a wide table into bars. The first column must be the date.

    Uses a ticker's OHLCV columns if all five exist, falling back to a close price column named after the
    ticker. Tickers with neither are skipped.
    """
    columns = wide_df.columns
    bar_structs = []
    for ticker in dict.fromkeys(tickers):
        source_columns = {field: f"{ticker}_{WIDE_FIELDS[field]}" for field in OHLCV}
        if not set(source_columns.values()) <= set(columns):
            source_columns = dict.fromkeys(PRICE_COLUMNS, ticker)
        if source_columns["close"] in columns[1:]:
            values = [
                _col_or_null(source_columns.get(field)).cast("double").alias(field)
                for field in OHLCV
            ]
            bar_structs.append(struct(lit(ticker).alias("ticker"), *values))
    if not bar_structs:
        raise ValueError("The wide table has prices for none of the tickers")
    long_df = wide_df.select(
        _col_or_null(columns[0]).cast("date").alias("date"), inline(array(*bar_structs))
    )
    return long_df.select(*BAR_KEY, *OHLCV)


def _get_present_tickers(df: DataFrame, tickers: Sequence[str]) -> list[str]:
    """Return the ``tickers`` found in ``df``, preserving their order. ``df`` should already be filtered to them."""
    present = {row.ticker for row in distinct_tickers(df).collect()}
    return [ticker for ticker in dict.fromkeys(tickers) if ticker in present]


def _col_or_null(name: str | None) -> Column:
    """Return the named column, quoted so that dots are literal, or a null literal if ``name`` is ``None``."""
    return lit(None) if name is None else col("`" + name.replace("`", "``") + "`")
