"""Price ingestion queries for raw bars, archived wide-format files and watchlists."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barweave.defaults import BAR_KEY, OHLCV
from barweave.operators import bars, calendar, watchlists
from barweave.operators.versions import get_latest_bars
from barweave.operators.wide_prices import PriceFiles
from barweave.plans import bar_store, load_prices, price_archive
from barweave.sources.tables import PRICE_BARS, PRICE_FILE_LINES, WATCHLISTS
from barweave.storage import new_folder

# Records loaded before this date form the initial merge target.
MERGE_SINCE = date(2025, 1, 1)


def load_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each watchlist's wide price file and close-only file, and read them back."""
    return load_prices.load_prices(
        spark,
        PRICE_BARS.path_in(data_dir),
        WATCHLISTS.path_in(data_dir),
        new_folder(spark, "load-prices"),
    )


def read_wide_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived wide files into bars. Rejected lines and skipped tickers are written separately."""
    output_dir = new_folder(spark, "read-archive")
    return price_archive.open_price_files(
        spark, PRICE_FILE_LINES.path_in(data_dir), output_dir
    ).bars()


def price_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archived file is used, with its line and ticker counts by parse outcome."""
    return PriceFiles.of(PRICE_FILE_LINES.load(spark, data_dir)).audit()


def ingest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid bars in the historical date range and quarantine the invalid ones."""
    return bar_store.ingest_bars(
        spark, PRICE_BARS.path_in(data_dir), new_folder(spark, "ingest-bars")
    )


def upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bars loaded before 2025, upsert later loads, and report the merge action for each bar."""
    return bar_store.merge_bars(
        spark,
        PRICE_BARS.path_in(data_dir),
        new_folder(spark, "merge-bars"),
        MERGE_SINCE,
    )


def backfill_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the loaded bars, backfilling missing dates and tickers from the archive."""
    return bar_store.backfill_bars(
        spark,
        PRICE_BARS.path_in(data_dir),
        PRICE_FILE_LINES.path_in(data_dir),
        new_folder(spark, "backfill-bars"),
    )


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, revisions, missing dates and implausible values in each ticker's raw bars."""
    return bars.quality_report(PRICE_BARS.load(spark, data_dir))


def approx_universe_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw record count and approximate distinct ticker and bar counts per month."""
    return bars.estimated_universe_size(PRICE_BARS.load(spark, data_dir))


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of each watchlist's tickers have prices in its date range and which would be skipped."""
    requests = watchlists.requests_of(WATCHLISTS.load(spark, data_dir))
    coverage = watchlists.with_coverage(requests, PRICE_BARS.load(spark, data_dir))
    return coverage.select(
        "list_id", "ticker", "bars", "first_date", "last_date", "status"
    )


def align_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all tickers to a shared calendar, with null OHLCV values on missing dates."""
    raw_bars = PRICE_BARS.load(spark, data_dir)
    aligned = calendar.align_calendar(get_latest_bars(raw_bars), calendar_of=raw_bars)
    return aligned.select(*BAR_KEY, "day_index", "has_bar", *OHLCV)
