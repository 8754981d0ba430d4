"""Qualify tickers by universe, so the same ticker forms a separate series in each universe.

A ticker's features depend on the universe in which it is ranked and clipped. All downstream steps run per ticker,
so prefixing the ticker with its universe ID lets them process any number of universes at once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, split

# Columns that identify the universe a row belongs to.
UNIVERSE_COLUMNS = {"list_id": "bigint", "folder_id": "bigint"}

# Bucketing column of stored tables that are bucketed by qualified ticker.
QUALIFIED_TICKER = "qualified_ticker"

_SEPARATOR = ":"


def get_universe_columns(df: DataFrame) -> list[str]:
    """Return the universe columns present in ``df``."""
    return [name for name in UNIVERSE_COLUMNS if name in df.columns]


def qualified_ticker(df: DataFrame, universe_cols: Sequence[str]) -> Column:
    """Return the universe columns and ticker concatenated into one string. Universe columns must not be null."""
    return (
        col(QUALIFIED_TICKER)
        if QUALIFIED_TICKER in df.columns
        else concat_ws(_SEPARATOR, *universe_cols, "ticker")
    )


def qualify_tickers(df: DataFrame, universe_cols: Sequence[str]) -> DataFrame:
    """Prefix each ticker with its universe IDs and drop the universe columns."""
    return (
        df.withColumn("ticker", qualified_ticker(df, universe_cols)).drop(
            *universe_cols
        )
        if universe_cols
        else df
    )


def unqualify_tickers(df: DataFrame, universe_cols: Sequence[str]) -> DataFrame:
    """Reverse :func:`qualify_tickers`, including for tickers that contain the separator."""
    if not universe_cols:
        return df
    parts = split("ticker", _SEPARATOR, len(universe_cols) + 1)
    universe_ids = {
        name: parts[index].cast(UNIVERSE_COLUMNS[name])
        for index, name in enumerate(universe_cols)
    }
    return df.withColumns({**universe_ids, "ticker": parts[len(universe_cols)]}).select(
        *universe_cols, *df.columns
    )
