"""Streaming MACD. Exponential moving averages (EMAs) are updated incrementally and never restated."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    isnotnull,
    size,
    sort_array,
    struct,
    when,
)

from barweave.defaults import BAR_KEY, TICKER_KEY
from barweave.functions.numeric import null_to_false, is_valid_price
from barweave.sources.keyed_table import KeyedTable
from barweave.sources.tables import PRICE_BARS, Table, double_columns
from barweave.streaming.runner import BATCH_ID, BATCH_ID_COLUMN, Pace, stamped

_MACD_STATE = Table(
    "macd",
    {
        "ticker": "string",
        "accepted": "bigint",
        "ignored": "bigint",
        "last_date": "date",
        **double_columns("ema_12", "ema_26", "macd", "macd_sig"),
        **BATCH_ID_COLUMN,
    },
)


def stream_macd(
    spark: SparkSession, bars: str, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Update each ticker's MACD with every valid close after its last accepted date, and count ignored rows.

    Rows are applied in order of ``loaded_at``, ``load_id`` and date, and files are expected to arrive
    in that order too. Duplicates, corrections and late bars are ignored.
    """
    table = KeyedTable(spark, output, _MACD_STATE, TICKER_KEY, BATCH_ID)

    def compute_updates(batch_df: DataFrame, batch_id: int) -> DataFrame:
        state_df = _collect_new_days(batch_df).join(
            table.read(matching=batch_df.select("ticker")), "ticker", "left"
        )
        # A batch written just before a shutdown is replayed on restart and must not be double-counted.
        return stamped(
            _update_macd_state(
                state_df.where(~null_to_false(col(BATCH_ID) >= batch_id))
            ),
            batch_id,
        )

    pace.maintain(
        table,
        pace.read(
            spark, PRICE_BARS.only(*BAR_KEY, "close", "load_id", "loaded_at"), bars
        ),
        compute_updates,
    )
    return table.read().drop(BATCH_ID)


def _collect_new_days(batch_df: DataFrame) -> DataFrame:
    """Return each ticker's row count (``rows``) and valid closes (``days``), dropping out-of-order dates from the latter.

    Only the first valid row of a date can be accepted, so each date is reduced to that row before the
    shuffle by ticker. This limits skew: even the most frequent ticker has at most one row per date.
    """
    valid_arrival = when(
        is_valid_price("close"), struct("loaded_at", "load_id", "close")
    )
    daily_df = batch_df.groupBy(*BAR_KEY).agg(
        count("*").alias("rows"), F.min(valid_arrival).alias("first")
    )
    arrival_window = Window.partitionBy("ticker").orderBy(
        "first.loaded_at", "first.load_id", "date"
    )
    running_max_date = F.max(when(isnotnull("first"), col("date"))).over(arrival_window)
    day = when(col("date") == col("newest"), struct("date", "first.close"))
    return (
        daily_df.withColumn("newest", running_max_date)
        .groupBy("ticker")
        .agg(F.sum("rows").alias("rows"), sort_array(collect_list(day)).alias("days"))
    )


def _update_macd_state(state_df: DataFrame) -> DataFrame:
    """Apply each ticker's new days to its stored counts and EMAs, which are null for a new ticker."""
    new_days = F.filter(
        "days", lambda day: ~null_to_false(day["date"] <= col("last_date"))
    )
    lines = aggregate("days", struct("ema_12", "ema_26", "macd_sig"), _macd_step)
    updated_df = (
        state_df.withColumn("days", new_days)
        .withColumn("lines", lines)
        .fillna(0, ["accepted", "ignored"])
    )
    return updated_df.select(
        "ticker",
        (col("accepted") + size("days")).alias("accepted"),
        (col("ignored") + col("rows") - size("days")).alias("ignored"),
        greatest("last_date", array_max("days.date")).alias("last_date"),
        "lines.*",
    ).withColumn("macd", col("ema_12") - col("ema_26"))


def _macd_step(lines: Column, day: Column) -> Column:
    fast = _update_ema(lines["ema_12"], day["close"], 12)
    slow = _update_ema(lines["ema_26"], day["close"], 26)
    signal = _update_ema(lines["macd_sig"], fast - slow, 9)
    return struct(fast.alias("ema_12"), slow.alias("ema_26"), signal.alias("macd_sig"))


def _update_ema(ema: Column, value: Column, span: int) -> Column:
    """Update an EMA with one value. A null EMA is initialized to that value."""
    return coalesce(ema + 2 / (span + 1) * (value - ema), value)
