"""Read and write intermediate tables: Parquet between pipeline stages, CSV for data exchange."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    input_file_name,
    lit,
    raise_error,
    when,
)

from barweave import storage
from barweave.functions.checks import require_columns
from barweave.sources.buckets import Buckets, read_parquet, write_bucketed
from barweave.sources.fingerprints import Recipe
from barweave.sources.line_breaks import multiline_files, noting_line_breaks
from barweave.sources.tables import Table

# RFC 4180 quoting with no whitespace trimming, so that any ticker string round-trips unchanged.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_stage(
    df: DataFrame,
    path: str,
    buckets: Buckets | None = None,
    pre_partitioned: bool = False,
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back.

    With ``buckets``, consumers that read the table through this module can process each series without a shuffle.
    ``pre_partitioned`` indicates that each bucket's rows are already co-located.
    """
    if buckets:
        write_bucketed(df, path, buckets, pre_partitioned)
    else:
        storage.parquet_writer(df).mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def require_finished(spark: SparkSession, path: str) -> None:
    """Raise :class:`FileNotFoundError` unless a write to ``path`` completed successfully."""
    if not storage.is_complete(spark, path):
        raise FileNotFoundError(
            f"The table at {path} is missing or unfinished; run its stage first"
        )


def read_stage(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read and validate an upstream stage's Parquet output, failing if its write did not complete."""
    require_finished(spark, path)
    table.check(spark.read.parquet(path), path)
    return read_parquet(spark, table, path)


def load_or_build(
    spark: SparkSession,
    table: Table,
    path: str,
    build: Callable[[], DataFrame],
    inputs: Sequence[str] = (),
) -> DataFrame:
    """Load the table at ``path``, building it first if it is missing or incomplete or its ``inputs`` have changed."""
    recipe = Recipe.of(spark, inputs)
    if not (recipe.made([path]) if inputs else storage.is_complete(spark, path)):
        recipe.build([path], lambda: write_stage(build(), path))
    return read_stage(spark, table, path)


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> None:
    """Overwrite the CSV directory at ``path``, sorting the rows in each file by ``sort_by``.

    Every file includes a header, and nulls are written as empty fields.
    """
    with noting_line_breaks(df, path) as observed_df:
        output_df = (
            observed_df.sortWithinPartitions(*partition_by, *sort_by)
            if sort_by
            else observed_df
        )
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(*partition_by).options(**_CSV_DIALECT).csv(
            path, lineSep="\n"
        )


def read_csv(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read CSV with the declared schema, failing on a mismatched header or a malformed record.

    Double columns accept ``inf``, ``Infinity`` and ``nan``, case-insensitively. A large file is split and read in
    parallel unless that file has a field containing a line break. Detecting multiline fields requires an extra
    scan of any files not written by :func:`write_csv`.
    """
    table.require_at(spark, path)
    double_columns = [
        name for name, dtype in table.columns.items() if dtype == "double"
    ]
    raw_table = Table(
        table.name, {**table.columns, **dict.fromkeys(double_columns, "string")}
    )

    def read(whole_files: bool) -> DataFrame:
        reader = spark.read.schema(raw_table.schema).options(**_CSV_DIALECT)
        return reader.csv(
            path, mode="FAILFAST", enforceSchema=False, multiLine=whole_files
        )

    def apply_schema(df: DataFrame) -> DataFrame:
        # The CSV reader converts empty strings to null, but a ticker is never null.
        return (
            df.withColumns({name: _parse_double(name) for name in double_columns})
            .select(*table.columns)
            .fillna({"ticker": ""})
        )

    is_multiline = multiline_files(spark, path)
    if is_multiline is None:
        return apply_schema(read(whole_files=False))
    return apply_schema(read(whole_files=False).where(~is_multiline)).union(
        apply_schema(read(whole_files=True).where(is_multiline))
    )


def _parse_double(name: str) -> Column:
    error_message = format_string(
        "%s holds '%s' as %s", input_file_name(), col(name), lit(name)
    )
    return coalesce(
        col(name).try_cast("double"), when(col(name) != "", raise_error(error_message))
    )


def read_any(
    spark: SparkSession, table: Table, path: str, optional_columns: Mapping[str, str]
) -> DataFrame:
    """Read Parquet or CSV, returning the declared columns and any ``optional_columns`` that are present.

    CSV columns are matched by their lowercased header names, in any order.
    """
    table.require_at(spark, path)
    is_csv = ".csv" in (storage.first_data_file(spark, path) or path).rpartition("/")[2]
    source_df = (
        spark.read.options(**_CSV_DIALECT).csv(path)
        if is_csv
        else spark.read.parquet(path)
    )
    if is_csv:
        source_df = source_df.toDF(*[name.lower() for name in source_df.columns])
    require_columns(source_df, table.columns, f"Table {table.name} at {path}")

    column_types = {**optional_columns, **table.columns}
    projected_table = Table(
        table.name,
        {
            name: column_types[name]
            for name in source_df.columns
            if name in column_types
        },
    )
    if not is_csv:
        projected_table.check(source_df, path)
        return read_parquet(spark, projected_table, path)
    source_table = Table(
        table.name,
        {name: column_types.get(name, "string") for name in source_df.columns},
    )
    return read_csv(spark, source_table, path).select(*projected_table.columns)
