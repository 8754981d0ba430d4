"""Streaming job that aggregates fill messages into positions."""

from pyspark.sql import DataFrame, SparkSession

from barweave.defaults import ACCOUNT_KEY
from barweave.operators.accounts import compute_positions, clean_fills
from barweave.sources.keyed_table import KeyedTable
from barweave.sources.tables import BOOKED_FILLS, Table, double_columns
from barweave.streaming.runner import BATCH_ID, BATCH_ID_COLUMN, Pace

_POSITIONS = Table(
    "positions",
    {
        "strategy": "string",
        "ticker": "string",
        "fills": "bigint",
        "shares": "bigint",
        **double_columns("fees", "cash"),
        "last_date": "date",
        **BATCH_ID_COLUMN,
    },
)


def stream_positions(
    spark: SparkSession, fills: str, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Maintain each account's shares, fees and cash, handling duplicate and late fill messages."""
    table = KeyedTable(spark, output, _POSITIONS, ACCOUNT_KEY, BATCH_ID)
    return pace.maintain_totals(
        table, compute_positions(clean_fills(pace.read(spark, BOOKED_FILLS, fills)))
    )
