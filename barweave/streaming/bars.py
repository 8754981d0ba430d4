"""Streaming jobs over incoming price bars: current bars, latest indicators and load monitoring."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    isnull,
    max_by,
    row_number,
    struct,
    to_date,
)

from barweave.defaults import BAR_KEY, TICKER_KEY
from barweave.functions.numeric import null_to_false, is_valid_price
from barweave.operators import indicators
from barweave.operators.reshape import union_panels
from barweave.operators.versions import clean_bars, get_latest_bars
from barweave.plans.bar_store import bar_table
from barweave.sources.keyed_table import KeyedTable
from barweave.sources.tables import BAR_KEY_COLUMNS, PRICE_BARS, Table, double_columns
from barweave.streaming.runner import BATCH_ID, BATCH_ID_COLUMN, Pace, stamped

# The longest indicator window. Bars are never deleted, so older ones cannot re-enter it.
_LOOKBACK_BARS = 63
_INDICATOR_COLUMNS = ("close", "ret_21d", "ma_21", "ma_63", "vol_21")
_LATEST_INDICATORS = Table(
    "indicator_board",
    {
        **BAR_KEY_COLUMNS,
        **double_columns(*_INDICATOR_COLUMNS),
        "recent": "array<struct<date:date,close:double,load_id:bigint>>",
        **BATCH_ID_COLUMN,
    },
)

_LOAD_KEY = ("landed_on", "load_id")
_LOADS = Table(
    "load_monitor",
    {
        "landed_on": "date",
        **dict.fromkeys(("load_id", "rows", "deliveries", "bad_closes"), "bigint"),
        "oldest_date": "date",
        "newest_date": "date",
        **BATCH_ID_COLUMN,
    },
)


def stream_current_bars(
    spark: SparkSession, bars: str, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Upsert incoming bars, keeping each bar's highest ``load_id`` regardless of arrival order."""
    table = bar_table(spark, output)
    pace.maintain(
        table,
        pace.read(spark, PRICE_BARS, bars),
        lambda batch_df, _: get_latest_bars(batch_df),
    )
    return table.read()


def stream_latest_indicators(
    spark: SparkSession, bars: str, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Maintain each ticker's latest indicators, recomputing them when late or corrected bars arrive.

    Each ticker's row stores its most recent bars, so a batch reads and writes one row per affected ticker.
    """
    table = KeyedTable(spark, output, _LATEST_INDICATORS, TICKER_KEY, BATCH_ID)

    def compute_updates(batch_df: DataFrame, batch_id: int) -> DataFrame:
        stored_bars = table.read(matching=batch_df.select("ticker")).select(
            "ticker", inline("recent")
        )
        return stamped(
            _compute_latest_indicators(clean_bars(batch_df.unionByName(stored_bars))),
            batch_id,
        )

    pace.maintain(
        table,
        pace.read(spark, PRICE_BARS.only(*BAR_KEY, "close", "load_id"), bars),
        compute_updates,
    )
    return table.read().select(*BAR_KEY, *_INDICATOR_COLUMNS)


def _compute_latest_indicators(bars: DataFrame) -> DataFrame:
    recency_rank = row_number().over(Window.partitionBy("ticker").orderBy(desc("date")))
    indicators_df = (
        bars.withColumn("age", recency_rank)
        .where(col("age") <= _LOOKBACK_BARS)
        .transform(indicators.with_returns, periods=[1, 21])
        .transform(indicators.with_moving_averages, windows=[21, _LOOKBACK_BARS])
        .transform(indicators.with_return_moments)
    )
    return indicators_df.groupBy("ticker").agg(
        F.max("date").alias("date"),
        *[max_by(name, "date").alias(name) for name in _INDICATOR_COLUMNS],
        collect_list(struct("date", "close", "load_id")).alias("recent"),
    )


def stream_load_monitor(
    spark: SparkSession, bars: str, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Count distinct bar versions, duplicates, loads and invalid closes per ingestion date.

    Structured Streaming does not support distinct aggregations, so each load is counted both before and
    after deduplication, and the stored per-load totals are rolled up by day.
    """
    source_df = pace.read(
        spark, PRICE_BARS.only(*BAR_KEY, "close", "load_id", "loaded_at"), bars
    )
    raw_df = source_df.withColumn("landed_on", to_date("loaded_at")).drop("loaded_at")
    is_invalid_close = ~null_to_false(is_valid_price("close"))
    deduped_df = raw_df.dropDuplicates(["load_id", *BAR_KEY]).select(
        *_LOAD_KEY, "date", is_invalid_close.alias("is_bad")
    )
    totals = (
        union_panels(raw_df.select(*_LOAD_KEY), deduped_df)
        .groupBy(*_LOAD_KEY)
        .agg(
            count_if(isnull("date")).alias("rows"),
            count("date").alias("deliveries"),
            count_if("is_bad").alias("bad_closes"),
            F.min("date").alias("oldest_date"),
            F.max("date").alias("newest_date"),
        )
    )
    table = KeyedTable(spark, output, _LOADS, _LOAD_KEY, BATCH_ID)
    return (
        pace.maintain_totals(table, totals)
        .groupBy("landed_on")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum(col("rows") - col("deliveries")).alias("repeats"),
            count("*").alias("loads"),
            F.sum("bad_closes").alias("bad_closes"),
            F.min("oldest_date").alias("oldest_date"),
            F.max("newest_date").alias("newest_date"),
        )
    )
