"""Load job that writes each watchlist's wide and close-only price files from the raw bars."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    instr,
    lit,
    nullif,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    unix_date,
    when,
)

from barweave import storage
from barweave.operators.reshape import WIDE_FIELDS
from barweave.operators.versions import get_latest_bars
from barweave.operators.watchlists import matrix_columns, matrix_rows
from barweave.operators.wide_prices import CLOSE_FILE, FULL_FILE
from barweave.sources import price_folders
from barweave.sources.price_manifest import (
    FILE_KEY,
    ListedFolders,
    ManagedFolders,
    tasks_can_open,
)
from barweave.sources.tables import PRICE_BARS, WATCHLISTS

PRICES_FOLDER = "prices"
_DATE_HEADER = "Date"


def load_prices(
    spark: SparkSession,
    bars: str,
    watchlists: str,
    output: str,
    lists_per_commit: int = 20_000,
) -> DataFrame:
    """Write each watchlist's missing price files, then read back and return the rows of all their files.

    Files are written to ``<output>/prices/folder_id=<list_id>`` for the feature job to read. Committed files are
    never overwritten, even if stale, and a missing close-only file is derived from the wide file to keep the two
    consistent. Watchlists with no bars in their period are skipped. A manifest is stored with the committed files.

    Each file is committed as soon as it is complete. On file systems that are only accessible through Spark, files
    are committed in batches of about ``lists_per_commit`` watchlists.
    """
    root = storage.output_folder(spark, output, PRICES_FOLDER, bars, watchlists)
    watchlists_df = WATCHLISTS.read(spark, watchlists)
    latest_bars = get_latest_bars(PRICE_BARS.read(spark, bars))
    price_folders.mark_escaped(spark, root)
    tasks_have_access = tasks_can_open(spark, root)
    folders = (
        ManagedFolders(spark, root)
        if tasks_have_access
        else ListedFolders(spark, root, lists_per_commit)
    )
    requested_ids = watchlists_df.select(col("list_id").alias("folder_id"))

    with storage.scratch_scope(spark):
        existing_files = storage.materialize(folders.in_place(requested_ids))
        wide_files, close_files = (
            existing_files.where(col("file_kind") == kind)
            for kind in (FULL_FILE, CLOSE_FILE)
        )
        wide_without_close = wide_files.join(close_files, "folder_id", "anti")
        if not wide_without_close.isEmpty():
            folders.write(_extract_close_lines(folders.read(wide_without_close)))

        pending_lists = watchlists_df.join(
            wide_files.select(col("folder_id").alias("list_id")), "list_id", "anti"
        )
        columns = storage.materialize(matrix_columns(pending_lists, latest_bars))
        if not columns.isEmpty():
            lines = _build_header_lines(columns).unionByName(
                _build_data_lines(columns, latest_bars)
            )
            folders.write(lines.join(close_files, list(FILE_KEY), "anti"))
    return parse_watchlist_rows(
        folders.read(
            folders.record(requested_ids).join(requested_ids, "folder_id", "semi")
        )
    )


def _extract_close_lines(wide_lines: DataFrame) -> DataFrame:
    """Build close-only file lines by extracting the date and close cells from wide file lines."""
    first_cell = substring_index("line", ",", 1)
    close_index = list(WIDE_FIELDS).index("close")
    closes = F.filter(
        split("line", ","),
        lambda _, index: (index - 1) % len(WIDE_FIELDS) == close_index,
    )
    without_suffix = transform(
        closes, lambda cell: regexp_replace(cell, rf"_{WIDE_FIELDS['close']}\z", "")
    )
    return wide_lines.select(
        "folder_id",
        lit(CLOSE_FILE).alias("file_kind"),
        unix_date(first_cell.try_cast("date")).alias("line_no"),
        concat_ws(",", first_cell, without_suffix).alias("line"),
    )


def _build_lines(
    df: DataFrame,
    line_no: Column,
    first_cell: Column,
    full_csv: Column,
    close_csv: Column,
) -> DataFrame:
    """Build two CSV lines per row, one per file kind, by prepending ``first_cell`` to the remaining cells."""
    csv_by_kind = create_map(lit(FULL_FILE), full_csv, lit(CLOSE_FILE), close_csv)
    lines = df.select(
        col("list_id").alias("folder_id"),
        line_no.alias("line_no"),
        first_cell.alias("first_cell"),
        explode(csv_by_kind).alias("file_kind", "text"),
    )
    return lines.select(
        "folder_id",
        "file_kind",
        "line_no",
        concat_ws(",", "first_cell", "text").alias("line"),
    )


def _build_header_lines(columns: DataFrame) -> DataFrame:
    def build_ticker_headers(name: Column) -> Column:
        return concat_ws(
            ",", *[concat(name, lit(f"_{suffix}")) for suffix in WIDE_FIELDS.values()]
        )

    names = transform("tickers", price_folders.escape_name)
    full_header = array_join(transform(names, build_ticker_headers), ",")
    return _build_lines(
        columns,
        lit(None).cast("int"),
        lit(_DATE_HEADER),
        full_header,
        array_join(names, ","),
    )


def _build_data_lines(columns: DataFrame, bars: DataFrame) -> DataFrame:
    """Build the CSV data lines, serializing each bar once before it fans out to the watchlists."""
    field_text = {
        name: coalesce(col(name).cast("string"), lit("")) for name in WIDE_FIELDS
    }
    serialized_bar = struct(
        concat_ws(",", *field_text.values()).alias("full"),
        field_text["close"].alias("close"),
    )
    return _build_lines(
        matrix_rows(columns, bars, serialized_bar),
        unix_date("date"),
        col("date").cast("string"),
        array_join("cells.full", ",", null_replacement="," * (len(WIDE_FIELDS) - 1)),
        array_join("cells.close", ",", null_replacement=""),
    )


def parse_watchlist_rows(lines: DataFrame) -> DataFrame:
    """Parse price file lines into one row per watchlist and date, with ``tickers``, ``cells`` and ``closes``.

    The input is scanned once and shuffled once. Each watchlist has two lines per calendar date.
    """

    def select_line(kind: str) -> Column:
        return F.max(when(col("file_kind") == kind, col("line"))).alias(kind)

    def split_value_cells(line_col: str) -> Column:
        return split(substr(col(line_col), instr(line_col, ",") + 1), ",")

    def parse_doubles(line_col: str) -> Column:
        return transform(
            split_value_cells(line_col),
            lambda cell: nullif(cell, lit("")).cast("double"),
        )

    by_date = lines.repartition("folder_id").groupBy(
        "folder_id", substring_index("line", ",", 1).alias("first_cell")
    )
    is_header = col("first_cell") == _DATE_HEADER
    header = F.max(
        when(
            is_header,
            transform(split_value_cells(CLOSE_FILE), price_folders.unescape_name),
        )
    )
    paired_lines = by_date.agg(select_line(FULL_FILE), select_line(CLOSE_FILE))
    return (
        paired_lines.withColumn("tickers", header.over(Window.partitionBy("folder_id")))
        .where(~is_header)
        .select(
            col("folder_id").alias("list_id"),
            col("first_cell").try_cast("date").alias("date"),
            "tickers",
            parse_doubles(FULL_FILE).alias("cells"),
            parse_doubles(CLOSE_FILE).alias("closes"),
        )
    )
