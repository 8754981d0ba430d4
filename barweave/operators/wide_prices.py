"""Parse the text lines of wide price files into bars.

Each folder represents one universe and contains an 'ohlcv' file, a 'close' file or both. Headers differ
between files, so each one is parsed into a small column layout that is joined to the file's lines.
The join is sharded, so no single task has to process an entire file.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    when,
)

from barweave.defaults import BAR_KEY, OHLCV
from barweave.functions.numeric import count_non_null, finite
from barweave.operators.reshape import WIDE_FIELDS, union_panels
from barweave.operators.versions import deduplicate_latest

FULL_FILE = "ohlcv"
CLOSE_FILE = "close"

_FILE_KEY = ["folder_id", "file_kind"]
_SHARD_KEY = [*_FILE_KEY, "piece"]
_HEADER_LINE = 0

# A file's lines are assigned to shards round-robin, in blocks of this size.
_LINES_PER_BLOCK = 64
_MAX_SHARDS = 4_096

_PADDING = " \r"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_DECIMAL_PATTERN = r"\A[+-]?(\d++\.?+\d*+|\.\d++)([eE][+-]?\d++)?\z"
_FIELD_SUFFIX_PATTERN = rf"_({'|'.join(WIDE_FIELDS.values())})\z"


def _trim_cell(cell: Column) -> Column:
    return btrim(cell, lit(_PADDING))


def _parse_number(cell: Column) -> Column:
    text = _trim_cell(cell)
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def _parse_leading_date(line: Column) -> Column:
    text = _trim_cell(substring_index(line, ",", 1))
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def _count_cells(line: Column) -> Column:
    return octet_length(line) - octet_length(replace(line, lit(","))) + 1


def _with_shard(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "piece", pmod(floor(col("line_no") / _LINES_PER_BLOCK), lit(_MAX_SHARDS))
    )


def _explode_shards(files: DataFrame, column: str) -> DataFrame:
    return files.select(*_FILE_KEY, explode("pieces").alias("piece"), column)


def describe_files(lines: DataFrame) -> DataFrame:
    """Return one row of metadata per file: ``used``, ``pieces`` (shard IDs), ``width`` and ``layout``.

    ``used`` marks the preferred file in each folder. ``layout`` lists the header's tickers with their ``status``
    and the cell index of each field. The status is 'full' if all five OHLCV fields exist, otherwise 'close_only'
    if there is an unsuffixed ticker column, otherwise 'skipped'. ``width`` is null for files without a header.
    """
    supported_lines = lines.where(col("file_kind").isin(FULL_FILE, CLOSE_FILE))
    shards = (
        _with_shard(supported_lines)
        .select(*_SHARD_KEY)
        .distinct()
        .repartition("folder_id")
    )
    files = shards.groupBy(*_FILE_KEY).agg(collect_list("piece").alias("pieces"))
    is_only_file = count("*").over(Window.partitionBy("folder_id")) == 1
    flagged_files = files.withColumn(
        "used", (col("file_kind") == FULL_FILE) | is_only_file
    )
    return flagged_files.join(
        _parse_headers(supported_lines.where(col("line_no") == _HEADER_LINE)),
        _FILE_KEY,
        "left",
    )


def _parse_headers(headers: DataFrame) -> DataFrame:
    """Parse each header's width and layout. The first cell is the date; duplicate names use the first occurrence."""
    file_columns = [*_FILE_KEY, "width"]
    headers_with_width = headers.repartition(*_FILE_KEY).withColumn(
        "width", _count_cells(col("line"))
    )
    name = _trim_cell(col("name"))
    cells = headers_with_width.select(
        *file_columns, posexplode(split("line", ",")).alias("cell", "name")
    ).select(
        *file_columns,
        "cell",
        when(col("cell") > 0, regexp_replace(name, _FIELD_SUFFIX_PATTERN, "")).alias(
            "ticker"
        ),
        regexp_extract(name, _FIELD_SUFFIX_PATTERN, 1).alias("title"),
    )
    suffixes = {"bare": "", **{field: WIDE_FIELDS[field] for field in OHLCV}}
    tickers = cells.groupBy(*file_columns, "ticker").agg(
        *[
            F.min(when(col("title") == suffix, col("cell"))).alias(field)
            for field, suffix in suffixes.items()
        ]
    )
    return tickers.groupBy(*file_columns).agg(
        collect_list(_ticker_layout()).alias("layout")
    )


def _ticker_layout() -> Column:
    num_fields = count_non_null(OHLCV)
    is_full = num_fields == len(OHLCV)
    status = (
        when(is_full, "full")
        .when(isnotnull("bare"), "close_only")
        .when(num_fields > 0, "skipped")
    )
    indices = [
        when(is_full, col(field))
        .otherwise(None if field == "volume" else col("bare"))
        .alias(field)
        for field in OHLCV
    ]
    return when(
        (col("ticker") != "") & status.isNotNull(),
        struct("ticker", status.alias("status"), *indices),
    )


@dataclass(frozen=True)
class PriceFiles:
    """Lines of wide price files (``folder_id, file_kind, line_no, line``) and their per-file metadata."""

    lines: DataFrame
    files: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> "PriceFiles":
        """Create an instance with file metadata derived from ``lines``."""
        return cls(lines, describe_files(lines))

    def bars(self) -> DataFrame:
        """Parse each folder's preferred file into one bar per folder, ticker and date, including all-null bars.

        Lines are deduplicated by date, keeping the last. Cells that are not finite decimal numbers become null.
        Close-only tickers use the close for open, high and low, and have null volume.
        """
        used_files = self.files.where("used")
        valid_lines = (
            self._checked(used_files)
            .where(isnull("reason"))
            .select(*_FILE_KEY, "date", "line_no", "line")
        )
        latest_lines = deduplicate_latest(valid_lines, "line_no", [*_FILE_KEY, "date"])
        # Force a sort-merge join: Spark's size estimate ignores the per-shard layout copies, so broadcasting is unsafe.
        joined = _with_shard(latest_lines).join(
            _explode_shards(used_files, "layout").hint("merge"), _SHARD_KEY
        )
        split_lines = joined.select(
            "folder_id", "date", "layout", split("line", ",").alias("cells")
        )
        exploded = split_lines.select(
            "folder_id", "date", "cells", inline("layout")
        ).where(isnotnull("close"))
        values = [_parse_number(get("cells", field)).alias(field) for field in OHLCV]
        return exploded.select("folder_id", *BAR_KEY, *values).withColumns(
            {name: finite(name) for name in OHLCV}
        )

    def most_tickers(self) -> int | None:
        """Return the maximum number of tickers in any file, or ``None`` if there are no files."""
        return self.files.agg(F.max(coalesce(array_size("layout"), lit(0)))).first()[0]

    def rejected_lines(self) -> DataFrame:
        """Return the lines of the preferred files that fail validation, with the ``reason``."""
        rejected = self._checked(self.files.where("used")).where(isnotnull("reason"))
        return rejected.select(*_FILE_KEY, "line_no", "line", "reason")

    def skipped(self) -> DataFrame:
        """Return tickers with missing columns and folders without a usable file, with the ``reason``."""
        usable_files = self.files.where(col("used") & isnotnull("width"))
        tickers = usable_files.select("folder_id", inline("layout")).where(
            col("status") == "skipped"
        )
        folders = (
            self.lines.select("folder_id")
            .distinct()
            .join(usable_files, "folder_id", "anti")
        )
        return union_panels(
            tickers.select(
                "folder_id", "ticker", lit("missing_columns").alias("reason")
            ),
            folders.withColumn("reason", lit("no_usable_file")),
        )

    def audit(self) -> DataFrame:
        """Summarize line validation results and ticker statuses for each file with a header."""
        files_with_header = self.files.where(isnotnull("width"))
        line_counts = (
            self._checked(files_with_header)
            .groupBy(*_FILE_KEY, "reason", "date")
            .count()
        )
        count_exprs = {
            "data_lines": F.sum("count"),
            **{
                reason: F.sum(when(col("reason") == reason, col("count")))
                for reason in ("bad_width", "bad_date")
            },
            "dates": count("date"),
            "superseded": F.sum(when(isnotnull("date"), col("count") - 1)),
        }
        line_stats = line_counts.groupBy(*_FILE_KEY).agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        statuses = col("layout.status")
        ticker_counts = [
            (size(statuses) - size(array_remove(statuses, status)))
            .cast("long")
            .alias(f"{status}_tickers")
            for status in ("full", "close_only", "skipped")
        ]
        report = files_with_header.join(line_stats, _FILE_KEY, "left").fillna(
            0, list(count_exprs)
        )
        return report.select(
            *_FILE_KEY, "used", *count_exprs, "first_date", "last_date", *ticker_counts
        )

    def _checked(self, files: DataFrame) -> DataFrame:
        """Validate the files' data lines, giving each either a parsed ``date`` or a rejection ``reason``."""
        line = col("line")
        has_valid_width = _count_cells(line) == col("width")
        data_lines = self.lines.where(col("line_no") != _HEADER_LINE)
        joined = _with_shard(data_lines).join(
            _explode_shards(files.where(isnotnull("width")), "width"), _SHARD_KEY
        )
        parsed = joined.withColumn(
            "date", when(has_valid_width, _parse_leading_date(line))
        )
        reason = when(
            isnull("date"), when(has_valid_width, "bad_date").otherwise("bad_width")
        )
        return parsed.withColumn("reason", reason)
