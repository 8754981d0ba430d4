"""Parquet table definitions. Reads validate that the table exists and matches its declared schema."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barweave import storage
from barweave.defaults import (
    BAR_VALUE_COLUMNS,
    FEATURE_COLUMNS,
    LABEL_COLUMN,
    PREDICTION_COLUMNS,
)
from barweave.functions.checks import SchemaError, require_columns

# (stored, declared) type pairs that the Parquet reader converts implicitly.
_LOSSLESS_READS = {
    ("timestamp", "timestamp_ntz"),
    ("int", "bigint"),
    ("int", "double"),
    ("float", "double"),
}

_SCHEMA_INFERENCE_ERROR = "UNABLE_TO_INFER_SCHEMA"


def double_columns(*names: str) -> dict[str, str]:
    """Map each column name to the ``double`` type."""
    return dict.fromkeys(names, "double")


@dataclass(frozen=True)
class Table:
    """A table definition: its name and a mapping of column names to Spark SQL types."""

    name: str
    columns: Mapping[str, str]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{column}` {dtype}" for column, dtype in self.columns.items()
        )

    def only(self, *columns: str) -> "Table":
        """Return a copy of this definition projected to the given columns."""
        return replace(
            self, columns={column: self.columns[column] for column in columns}
        )

    def create(
        self, spark: SparkSession, rows: Sequence[Mapping[str, object]] = ()
    ) -> DataFrame:
        """Create a small DataFrame with the declared schema from ``rows``, which is empty by default."""
        schema = StructType.fromDDL(self.schema)
        return spark.createDataFrame(
            pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
        )

    def path_in(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return storage.join(data_dir, f"{self.name}.parquet")

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from a data folder."""
        return self.read(spark, self.path_in(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a Parquet file or folder with the declared schema.

        The stored schema is validated first, because Spark fills a missing column with nulls.
        """
        self.require_at(spark, path)
        self.check(spark.read.parquet(path), path)
        return self.read_unchecked(spark, path)

    def read_unchecked(self, spark: SparkSession, *paths: str) -> DataFrame:
        """Read Parquet that is known to match the declared schema, skipping validation."""
        return spark.read.schema(self.schema).parquet(*paths).select(*self.columns)

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a landing folder or a single file as a stream, validating the schema of any existing data first."""
        self.require_at(spark, path)
        try:
            self.read(spark, path)
        except AnalysisException as error:
            if error.getCondition() != _SCHEMA_INFERENCE_ERROR:
                raise
        reader = spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source treats a plain path as a folder, whereas a glob pattern can also match a file.
        parent, separator, name = storage.glob_escape(path.rstrip("/")).rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{name}}}")

    def require_at(self, spark: SparkSession, path: str) -> None:
        """Raise :class:`FileNotFoundError` if the path does not exist."""
        if not storage.exists(spark, path):
            raise FileNotFoundError(f"Table {self.name} not found at {path}")

    def check(self, df: DataFrame, path: str) -> None:
        """Raise :class:`SchemaError` unless ``df``, read from ``path``, has the declared columns with compatible types."""
        description = f"Table {self.name} at {path}"
        require_columns(df, self.columns, description)
        actual_types = dict(df.dtypes)
        for column, expected_type in self.columns.items():
            if (
                actual_types[column] != expected_type
                and (actual_types[column], expected_type) not in _LOSSLESS_READS
            ):
                raise SchemaError(
                    f"{description} holds {column} as {actual_types[column]}, not {expected_type}"
                )


BAR_KEY_COLUMNS = {"ticker": "string", "date": "date"}

# One row per ingested version of a daily bar. A higher load_id supersedes a lower one. Timestamps are UTC.
PRICE_BARS = Table(
    "price_bars",
    {
        "load_id": "bigint",
        **BAR_KEY_COLUMNS,
        **double_columns(*BAR_VALUE_COLUMNS),
        "loaded_at": "timestamp_ntz",
    },
)

# The tickers and date range for which a user requests prices.
WATCHLISTS = Table(
    "watchlists",
    {
        "list_id": "bigint",
        "tickers": "array<string>",
        "start_date": "date",
        "end_date": "date",
    },
)

# Archived wide CSV price files, one row per line of text.
PRICE_FILE_LINES = Table(
    "price_file_lines",
    {
        "folder_id": "bigint",
        "file_kind": "string",
        "line_no": "bigint",
        "line": "string",
    },
)

# Model features and label, one row per export of a ticker and date. A higher run_id supersedes a lower one.
FEATURE_ROWS = Table(
    "feature_rows",
    {
        "run_id": "bigint",
        **BAR_KEY_COLUMNS,
        **double_columns(*FEATURE_COLUMNS, LABEL_COLUMN),
    },
)

# Closes and forecasts, one row per scoring of a ticker and date. A higher run_id supersedes a lower one.
FORECAST_ROWS = Table(
    "forecast_rows",
    {
        "run_id": "bigint",
        **BAR_KEY_COLUMNS,
        **double_columns("close", *PREDICTION_COLUMNS),
    },
)

# Executed orders, one row per message. Messages with the same fill_id are duplicates.
BOOKED_FILLS = Table(
    "booked_fills",
    {
        "fill_id": "bigint",
        "strategy": "string",
        **BAR_KEY_COLUMNS,
        "quantity": "bigint",
        "price": "double",
    },
)
