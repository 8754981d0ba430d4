"""Evaluate forecasts against realized forward returns."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    floor,
    get,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    year,
)

from barweave.defaults import (
    ENSEMBLE,
    LABEL_COLUMN,
    MODELS,
    TEST_START,
    VALIDATION_START,
    prediction_column,
)
from barweave.functions import statistics
from barweave.functions.numeric import finite, mean_non_null
from barweave.operators.labels import forward_return, count_max_rows_per_date
from barweave.operators.ordering import OrderedGroups, with_rank_stats
from barweave.operators.reshape import drop_incomplete, select_period

# Validation errors within this tolerance are treated as ties during model selection.
ERROR_TOLERANCE = 1e-12


def with_ensemble(forecasts: DataFrame, models: Sequence[str] = MODELS) -> DataFrame:
    """Add the ensemble forecast: the mean of each row's non-null model predictions."""
    return forecasts.withColumn(
        prediction_column(ENSEMBLE), mean_non_null(map(prediction_column, models))
    )


def filter_common_sample(
    labeled_df: DataFrame, models: Sequence[str] = MODELS
) -> DataFrame:
    """Keep rows with a label and a prediction from every model, so all models are scored on the same sample."""
    return drop_incomplete(labeled_df, [LABEL_COLUMN, *map(prediction_column, models)])


def unpivot_forecasts(
    forecasts: DataFrame, id_columns: Sequence[str], models: Sequence[str] = MODELS
) -> DataFrame:
    """Unpivot to one row per non-null forecast, with ``id_columns``, ``model`` and ``prediction``."""
    prediction_columns = [
        col(prediction_column(model)).alias(model) for model in models
    ]
    return forecasts.unpivot(
        list(id_columns), prediction_columns, "model", "prediction"
    ).where(isnotnull("prediction"))


def compute_forecast_metrics(
    labeled_df: DataFrame, by: Sequence[str] = (), models: Sequence[str] = MODELS
) -> DataFrame:
    """Compute ``sample_size``, correlation (``ic``), ``dir_acc`` and ``r2`` per group and model."""
    predictions_df = unpivot_forecasts(
        labeled_df.where(isnotnull(LABEL_COLUMN)), [*by, LABEL_COLUMN], models
    )
    return predictions_df.groupBy(*by, "model").agg(
        count("*").alias("sample_size"),
        statistics.correlation("prediction", LABEL_COLUMN).alias("ic"),
        statistics.directional_accuracy("prediction", LABEL_COLUMN).alias("dir_acc"),
        statistics.r_squared("prediction", LABEL_COLUMN).alias("r2"),
    )


def build_validation_report(
    labeled_df: DataFrame,
    models: Sequence[str] = MODELS,
    start: date = VALIDATION_START,
    end: date = TEST_START,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute metrics for each model and the ensemble on the period's common sample, pooled across tickers."""
    sample_df = with_ensemble(
        filter_common_sample(select_period(labeled_df, start, end), models), models
    )
    return compute_forecast_metrics(sample_df, by, [*models, ENSEMBLE]).select(
        *by, "model", "ic", "dir_acc", "r2", "sample_size"
    )


def compute_period_metrics(
    labeled_df: DataFrame, models: Sequence[str] = MODELS
) -> DataFrame:
    """Compute metrics per ``period`` ('validation' or 'test'), using each model's own rows with a finite label."""
    period = when(col("date") < TEST_START, "validation").otherwise("test")
    sample_df = select_period(labeled_df, VALIDATION_START).withColumns(
        {"period": period, LABEL_COLUMN: finite(LABEL_COLUMN)}
    )
    return compute_forecast_metrics(sample_df, ["period"], models)


def compute_horizon_decay(
    forecasts: DataFrame,
    horizons: Sequence[int] = (1, 2, 5, 21, 63),
    models: Sequence[str] = MODELS,
) -> DataFrame:
    """Compute each model's metrics against the forward return at each horizon, measured in rows."""
    horizon_returns = [
        struct(
            lit(horizon).alias("horizon"), forward_return(horizon).alias(LABEL_COLUMN)
        )
        for horizon in horizons
    ]
    labeled_df = forecasts.withColumn("outcomes", array(*horizon_returns)).select(
        "*", inline("outcomes")
    )
    return compute_forecast_metrics(labeled_df, ["horizon"], models)


def compute_daily_ic(
    labeled_df: DataFrame, models: Sequence[str] = MODELS, widest: int | None = None
) -> DataFrame:
    """Compute the Pearson (``ic``) and Spearman (``rank_ic``) information coefficients per date and model."""
    group_keys = ["date", "model"]
    widest = widest or count_max_rows_per_date(labeled_df)
    predictions_df = unpivot_forecasts(
        labeled_df.where(isnotnull(LABEL_COLUMN)), ["date", LABEL_COLUMN], models
    )
    ranked_df = with_rank_stats(
        predictions_df, "prediction", group_keys, "predicted", widest
    )
    ranked_df = with_rank_stats(ranked_df, LABEL_COLUMN, group_keys, "realized", widest)
    return ranked_df.groupBy(*group_keys).agg(
        count("*").alias("sample_size"),
        statistics.correlation("prediction", LABEL_COLUMN).alias("ic"),
        statistics.correlation("predicted.rank", "realized.rank").alias("rank_ic"),
    )


def compute_bucket_returns(
    labeled_df: DataFrame,
    model: str = "ridge",
    num_buckets: int = 5,
    widest: int | None = None,
) -> DataFrame:
    """Split each date's tickers into quantile buckets by forecast, and average their forward returns per year.

    For a predictive model, returns increase from bucket 1 to the last bucket. Ties are broken by ticker.
    """
    prediction = prediction_column(model)
    sample_df = filter_common_sample(labeled_df, [model]).select(
        "date", "ticker", prediction, LABEL_COLUMN
    )
    date_groups = OrderedGroups.of(
        sample_df,
        ["date"],
        [prediction, "ticker"],
        widest or count_max_rows_per_date(labeled_df),
    )
    ranked_df = date_groups.running_sum("place", lit(1), total="tickers").rows
    bucket = floor(num_buckets * (col("place") - 1) / col("tickers")) + 1
    return ranked_df.groupBy(
        year("date").alias("year"), bucket.cast("int").alias("bucket")
    ).agg(
        count("*").alias("sample_size"),
        avg(prediction).alias("mean_prediction"),
        avg(LABEL_COLUMN).alias("mean_return"),
        statistics.fraction_where(col(LABEL_COLUMN) > 0).alias("up_share"),
    )


def select_best_model_per_ticker(
    labeled_df: DataFrame,
    models: Sequence[str] = MODELS,
    validation_start: date = VALIDATION_START,
    test_start: date = TEST_START,
) -> DataFrame:
    """Select the model or ensemble with the lowest validation MSE for each ticker, and report its test MSE.

    Ties go to the first model listed. Tickers without validation rows are excluded.
    """
    sample_df = with_ensemble(
        filter_common_sample(select_period(labeled_df, validation_start), models),
        models,
    )
    is_test = col("date") >= test_start

    def compute_mse(model: str, in_period: Column) -> Column:
        return statistics.mean_squared_error(
            when(in_period, col(prediction_column(model))), LABEL_COLUMN
        )

    scores = [
        struct(
            lit(model).alias("model"),
            compute_mse(model, ~is_test).alias("valid_mse"),
            compute_mse(model, is_test).alias("test_mse"),
        )
        for model in (*models, ENSEMBLE)
    ]
    ticker_scores_df = sample_df.groupBy("ticker").agg(
        count_if(~is_test).alias("valid_rows"),
        count_if(is_test).alias("test_rows"),
        array(*scores).alias("scores"),
    )
    min_mse = array_min("scores.valid_mse")
    best_score = get(
        F.filter(
            "scores", lambda score: score["valid_mse"] <= min_mse + ERROR_TOLERANCE
        ),
        0,
    )
    best_models_df = ticker_scores_df.where(col("valid_rows") > 0).withColumn(
        "best", best_score
    )
    return best_models_df.select(
        "ticker",
        "best.model",
        "valid_rows",
        "best.valid_mse",
        "test_rows",
        "best.test_mse",
    )
