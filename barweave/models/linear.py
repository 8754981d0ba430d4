"""Storage schema and scoring for linear models on standardized features."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, col, get, transform

# Columns required for scoring. Each array has one element per feature.
LINEAR_MODEL_COLUMNS = {
    "center": "array<double>",
    "scale": "array<double>",
    "intercept": "double",
    "coefficients": "array<double>",
}


def linear_prediction(
    model: Column | None = None, features: Column | str = "features"
) -> Column:
    """Score ``features`` with the ``model`` struct, or the row's model columns if omitted. A null model yields null."""
    center, scale, intercept, coefficients = map(
        col if model is None else model.getField, LINEAR_MODEL_COLUMNS
    )

    def compute_term(value: Column, index: Column) -> Column:
        return get(coefficients, index) * (
            (value - get(center, index)) / get(scale, index)
        )

    return aggregate(
        transform(features, compute_term), intercept, lambda acc, x: acc + x
    )
