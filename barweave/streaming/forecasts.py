"""Streaming forecast jobs: model scoring, live trading signals and running accuracy metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnotnull,
    isnull,
    trunc,
    when,
    year,
)

from barweave import storage
from barweave.defaults import (
    BAR_KEY,
    CAUSAL_FEATURES,
    LABEL_COLUMN,
    PREDICTION_COLUMNS,
    TEST_START,
    prediction_column,
)
from barweave.functions import statistics
from barweave.functions.numeric import finite, null_to_false, is_valid_price
from barweave.models.linear import linear_prediction
from barweave.models.pooled import POOLED_LINEAR_MODEL, with_features_and_label
from barweave.operators.evaluation import unpivot_forecasts
from barweave.operators.joins import with_constants
from barweave.operators.labels import with_forward_return
from barweave.operators.reshape import select_period, union_panels
from barweave.operators.signals import threshold_rule
from barweave.operators.versions import (
    clean_bars,
    get_latest_forecasts,
    deduplicate_latest,
)
from barweave.sources import stages
from barweave.sources.keyed_table import KeyedTable
from barweave.sources.tables import (
    BAR_KEY_COLUMNS,
    FEATURE_ROWS,
    FORECAST_ROWS,
    PRICE_BARS,
    Table,
    double_columns,
)
from barweave.streaming.runner import BATCH_ID, BATCH_ID_COLUMN, Pace, stamped

_SCORES = Table(
    "scores", {**BAR_KEY_COLUMNS, "run_id": "bigint", "prediction": "double"}
)
_SIGNALS = Table(
    "signals",
    {
        **BAR_KEY_COLUMNS,
        "run_id": "bigint",
        "signal": "string",
        **double_columns("close", "prediction"),
    },
)
_METRICS = Table(
    "model_metrics",
    {
        "month": "date",
        "model": "string",
        "sample_size": "bigint",
        **double_columns("mse", "dir_acc"),
        **BATCH_ID_COLUMN,
    },
)


def stream_ridge_scoring(
    spark: SparkSession,
    features: str,
    trained: str,
    output: str,
    start: date = TEST_START,
    pace: Pace = Pace(),
) -> DataFrame:
    """Score incoming feature rows with the saved pooled ridge model; restated rows are rescored.

    ``trained`` is the output location of :func:`barweave.plans.market_models.train_pooled_ridge`.
    """
    model = stages.read_stage(
        spark, POOLED_LINEAR_MODEL, storage.join(trained, POOLED_LINEAR_MODEL.name)
    )
    features_df = with_features_and_label(
        select_period(pace.read(spark, FEATURE_ROWS, features), start), CAUSAL_FEATURES
    )
    scored_df = with_constants(features_df, model).select(
        *BAR_KEY, "run_id", linear_prediction().alias("prediction")
    )
    table = KeyedTable(spark, output, _SCORES, BAR_KEY, "run_id")
    pace.maintain(
        table, scored_df, lambda batch_df, _: deduplicate_latest(batch_df, "run_id")
    )
    return table.read()


def stream_signals(
    spark: SparkSession,
    predictions: str,
    output: str,
    model: str = "ridge",
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a table of entry and exit signals, retracting those that a later run cancels.

    A day without a signal is stored as a tombstone: a null signal with its ``run_id``. This prevents
    a late-arriving older run from restoring a retracted signal.
    """
    prediction_col = prediction_column(model)
    signal = when(is_valid_price("close"), threshold_rule(prediction_col).signal())

    def compute_updates(batch_df: DataFrame, _: int) -> DataFrame:
        return get_latest_forecasts(batch_df).withColumns(
            {"signal": signal, "prediction": col(prediction_col)}
        )

    table = KeyedTable(spark, output, _SIGNALS, BAR_KEY, "run_id")
    pace.maintain(
        table,
        pace.read(
            spark,
            FORECAST_ROWS.only("run_id", *BAR_KEY, "close", prediction_col),
            predictions,
        ),
        compute_updates,
    )
    return table.read().where(isnotnull("signal"))


def stream_model_metrics(
    spark: SparkSession, predictions: str, bars: str, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Track each model's monthly MSE and directional accuracy against forward returns from the stored bars.

    Every run's forecast counts once, even if superseded. The returns are computed once per job run
    and partitioned by year, so a micro-batch reads only its own date range.
    """
    labelled_df = with_forward_return(clean_bars(PRICE_BARS.read(spark, bars)))
    actuals = labelled_df.select(
        *BAR_KEY, LABEL_COLUMN, year("date").alias("year")
    ).where(isnotnull(LABEL_COLUMN))
    actuals = storage.materialize(actuals, partition_by=["year"])

    forecasts = pace.read(
        spark, FORECAST_ROWS.only("run_id", *BAR_KEY, *PREDICTION_COLUMNS), predictions
    )
    valid_forecasts = forecasts.withColumns(
        {name: finite(name) for name in PREDICTION_COLUMNS}
    ).dropna("all", subset=PREDICTION_COLUMNS)
    table = KeyedTable(spark, output, _METRICS, ["month", "model"], BATCH_ID)

    def compute_updates(batch_df: DataFrame, batch_id: int) -> DataFrame:
        batch_dates = [row.date for row in batch_df.select("date").distinct().collect()]
        batch_actuals = actuals.where(
            col("year").isin({day.year for day in batch_dates})
        )
        if batch_dates:
            batch_actuals = batch_actuals.where(
                col("date").between(min(batch_dates), max(batch_dates))
            )
        evaluation_df = unpivot_forecasts(
            batch_df.join(batch_actuals, list(BAR_KEY)), ["date", LABEL_COLUMN]
        )
        batch_metrics = evaluation_df.groupBy(
            trunc("date", "month").alias("month"), "model"
        ).agg(
            count("*").alias("sample_size"),
            statistics.mean_squared_error("prediction", LABEL_COLUMN).alias("mse"),
            statistics.directional_accuracy("prediction", LABEL_COLUMN).alias(
                "dir_acc"
            ),
        )
        sample_size = col("sample_size")
        merged_metrics = (
            union_panels(batch_metrics, table.read())
            .groupBy(*table.key)
            .agg(
                F.sum(sample_size).alias("sample_size"),
                *[
                    (F.sum(sample_size * col(name)) / F.sum(sample_size)).alias(name)
                    for name in ("mse", "dir_acc")
                ],
                # A batch written just before a shutdown is replayed on restart and must not be double-counted.
                (
                    bool_or(isnull(BATCH_ID))
                    & ~null_to_false(F.max(BATCH_ID) >= batch_id)
                ).alias("is_due"),
            )
        )
        return stamped(merged_metrics.where("is_due"), batch_id)

    pace.maintain(
        table,
        valid_forecasts.dropDuplicates(["run_id", *BAR_KEY]),
        compute_updates,
        cache=True,
    )
    return table.read().drop(BATCH_ID)
