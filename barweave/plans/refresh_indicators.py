"""Incremental refresh of the stored indicator table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, max_by, struct, when

from barweave.defaults import BAR_KEY, LABEL_COLUMN, TICKER_KEY
from barweave.functions.numeric import null_to_false
from barweave.operators import indicators
from barweave.operators.bars import split_by_arrival
from barweave.operators.labels import with_forward_return
from barweave.operators.reshape import union_panels
from barweave.operators.versions import clean_bars, repartition_by_ticker
from barweave.sources.buckets import Buckets
from barweave.sources.keyed_table import KeyedTable
from barweave.sources.tables import BAR_KEY_COLUMNS, PRICE_BARS, Table, double_columns
from barweave.sources.tails import series_tails
from barweave.storage import materialize

MEASURES = ("ret_21d", "ma_63", "macd", LABEL_COLUMN)

# Lookback of the longest window in bars, and the calendar days that cover that many bars for nearly every ticker.
_LOOKBACK_BARS = 62
_LOOKBACK_DAYS = 120

_EMA_STATE_COLUMNS = ("ema_12", "ema_26", "idle")

# Each row stores its source close, load ID and EMA state, so a refresh needs no other table.
_INDICATORS = Table(
    "indicators",
    {
        **BAR_KEY_COLUMNS,
        "load_id": "bigint",
        **double_columns("close", *MEASURES, *_EMA_STATE_COLUMNS),
        "is_new": "boolean",
        "revision": "int",
    },
)


def get_indicator_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the indicator table stored under ``output``. ``is_new`` flags rows inserted after the initial build."""
    return KeyedTable(spark, output, _INDICATORS, BAR_KEY, "revision")


def refresh_indicators(
    spark: SparkSession, bars: str, output: str, since: date | None = None
) -> DataFrame:
    """Apply new, late-arriving and corrected bars to the stored indicators, with the same result as a full rebuild.

    If ``since`` is set, only bars loaded on or after that date are applied. Earlier loads are used
    for the initial build if the table does not exist yet.
    """
    table = get_indicator_table(spark, output)
    incoming_bars = PRICE_BARS.only(*BAR_KEY, "close", "load_id", "loaded_at").read(
        spark, bars
    )
    if since:
        earlier_bars, incoming_bars = split_by_arrival(incoming_bars, since)
        if not table.exists():
            upsert_indicators(table, earlier_bars)
    upsert_indicators(table, incoming_bars)
    return table.read().select(*BAR_KEY, *MEASURES, "is_new")


def upsert_indicators(table: KeyedTable, incoming_bars: DataFrame) -> None:
    """Recompute each ticker from its earliest changed bar onward and upsert only the rows that changed.

    A changed close affects the preceding labels and, through the EMAs, all later rows. Rolling windows
    and EMAs resume from the stored lookback rows before the change.
    """
    if not table.exists():
        num_partitions = Buckets.for_rows(
            table.spark, incoming_bars.count(), TICKER_KEY
        ).count
        cleaned_bars = _clean_incoming_bars(
            repartition_by_ticker(incoming_bars, num_partitions)
        )
        initial_build = _with_measures(
            cleaned_bars.withColumn("state", lit(None).cast("array<double>"))
        )
        table.upsert(
            initial_build.withColumns({"is_new": lit(False), "revision": lit(0)}),
            in_place=True,
        )
        return

    existing = table.read(matching=incoming_bars.select("date")).select(
        *BAR_KEY, col("load_id").alias("stored_load")
    )
    joined = _clean_incoming_bars(incoming_bars).join(existing, list(BAR_KEY), "left")
    updates = materialize(
        joined.where(~null_to_false(col("load_id") <= col("stored_load"))).drop(
            "stored_load"
        )
    )
    if not updates.isEmpty():
        table.upsert(
            _compute_changed_rows(read_recompute_window(table, updates), updates),
            in_place=True,
        )


def read_recompute_window(table: KeyedTable, updates: DataFrame) -> DataFrame:
    """Read the stored rows from each ticker's earliest update onward, plus lookback rows flagged ``is_settled``."""
    start_dates = updates.groupBy("ticker").agg(F.min("date").alias("start"))
    return series_tails(table, start_dates, _LOOKBACK_BARS, _LOOKBACK_DAYS)


def _clean_incoming_bars(incoming_bars: DataFrame) -> DataFrame:
    return clean_bars(incoming_bars).select(*BAR_KEY, "load_id", "close")


def _compute_changed_rows(existing: DataFrame, updates: DataFrame) -> DataFrame:
    compare_cols = ("load_id", *MEASURES, *_EMA_STATE_COLUMNS)
    old_cols = {f"old_{name}": col(name) for name in compare_cols}
    # Both inputs have one row per bar, so a single shuffle by ticker covers both the merge and the window functions.
    versions = union_panels(existing.withColumns(old_cols), updates).repartition(
        "ticker"
    )
    latest = versions.groupBy(*BAR_KEY).agg(
        max_by("close", "load_id").alias("close"),
        *[
            F.max(name).alias(name)
            for name in ("load_id", "is_new", "revision", "is_settled", *old_cols)
        ],
    )
    is_settled = col("is_settled")
    ema_state = when(is_settled, array(*[f"old_{name}" for name in _EMA_STATE_COLUMNS]))
    preserved_cols = {
        c: when(is_settled, col(f"old_{c}")).otherwise(col(c))
        for c in ("ret_21d", "ma_63")
    }
    recomputed = _with_measures(latest.withColumn("state", ema_state)).withColumns(
        preserved_cols
    )
    changed = recomputed.where(~struct(*compare_cols).eqNullSafe(struct(*old_cols)))
    return changed.withColumn("revision", col("revision") + 1).fillna(
        {"is_new": True, "revision": 0}
    )


def _with_measures(bars: DataFrame) -> DataFrame:
    return (
        bars.transform(indicators.with_returns, periods=[21])
        .transform(with_forward_return)
        .transform(indicators.with_moving_averages, windows=[63])
        .transform(indicators.with_resumed_emas, spans=[12, 26], state="state")
        .withColumn("macd", col("ema_12") - col("ema_26"))
    )
