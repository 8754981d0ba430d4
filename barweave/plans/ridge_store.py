"""Jobs that persist and reuse per-ticker ridge models so that each fold is trained only once."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barweave import storage
from barweave.models.folds import FOLD_KEY, fold_calendar
from barweave.models.linear import LINEAR_MODEL_COLUMNS
from barweave.models.ridge import ridge_models, score_with_models
from barweave.models.walk_forward import WalkForward
from barweave.plans.inputs import read_features
from barweave.sources import stages
from barweave.sources.keyed_table import KeyedTable
from barweave.sources.tables import Table

FORECASTS_FOLDER = "ridge_forecasts"

_RIDGE_MODELS = Table(
    "ridge_models",
    {
        "ticker": "string",
        "fold": "int",
        "score_start": "date",
        "run": "int",
        "status": "string",
        "alpha": "double",
        **LINEAR_MODEL_COLUMNS,
    },
)


def get_model_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the model table under ``output``. ``run`` is the zero-based index of the run that added each model."""
    return KeyedTable(spark, output, _RIDGE_MODELS, FOLD_KEY, "run")


def retrain_due_folds(
    spark: SparkSession, features: str, output: str, before: date | None = None
) -> DataFrame:
    """Fit the ridge models missing from the store, leave existing ones unchanged, and return all models.

    If ``before`` is set, only folds that start scoring before that date are trained. Pending folds are identified
    from tickers and dates alone, so a no-op run reads no feature values.
    """
    store = get_model_table(spark, output)
    walk_forward = WalkForward(read_features(spark, features))
    pending = fold_calendar(walk_forward.features, walk_forward.plan).join(
        store.read(), list(FOLD_KEY), "anti"
    )
    pending = storage.materialize(
        (pending.where(col("score_start") < before) if before else pending).select(
            *FOLD_KEY
        )
    )
    if not (pending.isEmpty() and store.exists()):
        models = ridge_models(walk_forward, folds=pending)
        store.upsert(models.withColumn("run", lit(store.write_count())))
    return store.read()


def score_with_store(
    spark: SparkSession, features: str, trained: str, output: str
) -> DataFrame:
    """Score every feature row with its fold's stored ridge model, without retraining."""
    store = get_model_table(spark, trained)
    if not store.exists():
        raise FileNotFoundError(
            f"There are no ridge models at {store.path}; train them first"
        )
    forecasts = score_with_models(
        WalkForward(read_features(spark, features)), store.read()
    )
    return stages.write_stage(
        forecasts, storage.output_folder(spark, output, FORECASTS_FOLDER, features)
    )
