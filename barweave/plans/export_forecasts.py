"""Export the latest forecasts as CSV for downstream tools."""

from pyspark.sql import DataFrame, SparkSession

from barweave import storage
from barweave.defaults import (
    BAR_KEY,
    ENSEMBLE,
    MODELS,
    PREDICTION_COLUMNS,
    prediction_column,
)
from barweave.functions.numeric import count_non_null
from barweave.functions.windows import row_index
from barweave.operators.evaluation import with_ensemble
from barweave.operators.reshape import sort_panel
from barweave.operators.versions import get_latest_forecasts
from barweave.plans.inputs import read_predictions
from barweave.sources import stages
from barweave.sources.tables import BAR_KEY_COLUMNS, Table, double_columns

EXPORTED_FORECASTS = Table(
    "forecasts",
    {
        **BAR_KEY_COLUMNS,
        "position": "bigint",
        **double_columns("close", *PREDICTION_COLUMNS, prediction_column(ENSEMBLE)),
        "models": "int",
    },
)


def export_forecasts(spark: SparkSession, predictions: str, output: str) -> DataFrame:
    """Overwrite ``<output>/forecasts`` with the latest forecasts and their ensemble, and read the result back.

    Each ticker's rows are contiguous and sorted by date. ``position`` is the zero-based row index within the
    ticker, and ``models`` is the number of forecasts averaged in the ensemble.
    """
    forecasts = with_ensemble(
        sort_panel(get_latest_forecasts(read_predictions(spark, predictions, MODELS)))
    )
    indexed = forecasts.withColumns(
        {"position": row_index(), "models": count_non_null(PREDICTION_COLUMNS)}
    )
    path = storage.output_folder(spark, output, EXPORTED_FORECASTS.name, predictions)
    stages.write_csv(indexed.select(*EXPORTED_FORECASTS.columns), path, sort_by=BAR_KEY)
    return stages.read_csv(spark, EXPORTED_FORECASTS, path)
