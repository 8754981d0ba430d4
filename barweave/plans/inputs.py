"""Readers for feature and prediction tables produced externally or by an upstream job.

Tables may be Parquet or CSV. A table without a ``run_id`` column is treated as a single run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barweave.defaults import FEATURE_COLUMNS, LABEL_COLUMN, prediction_column
from barweave.functions.checks import SchemaError
from barweave.operators.features import PANEL_CLASSES, PANEL_MEASURES
from barweave.operators.universes import (
    QUALIFIED_TICKER,
    UNIVERSE_COLUMNS,
    qualify_tickers,
    get_universe_columns,
)
from barweave.operators.versions import get_latest_features
from barweave.sources import stages
from barweave.sources.tables import BAR_KEY_COLUMNS, Table, double_columns

_RUN_COLUMNS = {"run_id": "bigint"}
_QUALIFIED_TICKER_COLUMNS = {QUALIFIED_TICKER: "string"}
_PANEL_COLUMNS = {
    **double_columns(*PANEL_MEASURES),
    **dict.fromkeys(PANEL_CLASSES, "int"),
}

FEATURE_PANEL = Table("features", {**BAR_KEY_COLUMNS, **_PANEL_COLUMNS})
MODEL_INPUTS = Table(
    "features", {**BAR_KEY_COLUMNS, **double_columns(*FEATURE_COLUMNS, LABEL_COLUMN)}
)


def prediction_table(models: Sequence[str]) -> Table:
    """Return the prediction table schema required to trade the given models."""
    return Table(
        "predictions",
        {**BAR_KEY_COLUMNS, **double_columns("close", *map(prediction_column, models))},
    )


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest records of a single-universe feature table, including any optional panel columns."""
    return _require_single_universe(*read_universe_features(spark, path), path)


def read_unlabelled(spark: SparkSession, path: str) -> DataFrame:
    """Read only the latest model inputs from a single-universe feature table. No label column is required."""
    df = _require_single_universe(
        *_read_qualified(
            spark, MODEL_INPUTS.only(*BAR_KEY_COLUMNS, *FEATURE_COLUMNS), path, {}
        ),
        path,
    )
    return get_latest_features(df)


def read_universe_features(
    spark: SparkSession, path: str
) -> tuple[DataFrame, list[str]]:
    """Read a feature table and return its latest records with qualified tickers, plus any universe column names."""
    df, universe_cols = _read_qualified(spark, MODEL_INPUTS, path, _PANEL_COLUMNS)
    return get_latest_features(df), universe_cols


def read_predictions(
    spark: SparkSession, path: str, models: Sequence[str]
) -> DataFrame:
    """Read all records of a single-universe prediction table, with the close and the given models' forecasts."""
    return _require_single_universe(
        *read_universe_predictions(spark, path, models), path
    )


def read_universe_predictions(
    spark: SparkSession, path: str, models: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Read a prediction table and return all its records with qualified tickers, plus any universe column names."""
    return _read_qualified(spark, prediction_table(models), path, {})


def _read_qualified(
    spark: SparkSession, table: Table, path: str, optional_cols: dict
) -> tuple[DataFrame, list[str]]:
    df = with_default_run_id(
        stages.read_any(
            spark,
            table,
            path,
            _RUN_COLUMNS | UNIVERSE_COLUMNS | _QUALIFIED_TICKER_COLUMNS | optional_cols,
        )
    )
    return qualify_tickers(df, get_universe_columns(df)).drop(
        QUALIFIED_TICKER
    ), get_universe_columns(df)


def _require_single_universe(
    df: DataFrame, universe_cols: Sequence[str], path: str
) -> DataFrame:
    if universe_cols:
        raise SchemaError(
            f"The table at {path} is split by {universe_cols[0]}, but this job takes a single universe"
        )
    return df


def with_default_run_id(df: DataFrame) -> DataFrame:
    """Add a ``run_id`` of 0 if the column is missing."""
    return (
        df if "run_id" in df.columns else df.withColumn("run_id", lit(0).cast("long"))
    )
