"""Fail-fast schema validation for required columns."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise :class:`SchemaError` if the DataFrame is missing any of the given columns."""
    actual_columns = set(df.columns)
    missing_columns = [column for column in columns if column not in actual_columns]
    if missing_columns:
        raise SchemaError(
            f"{description} lacks required columns: {', '.join(missing_columns)}"
        )
