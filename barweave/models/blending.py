"""Closed-form optimal blend weights for a three-model ensemble, per ticker.

The mean squared error is a convex quadratic over the weight simplex. Its minimum is therefore the
unconstrained solution if that lies inside the simplex, and otherwise the best point on one of its edges.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    struct,
    transform,
    try_divide,
    when,
)

from barweave.defaults import LABEL_COLUMN, MODELS, prediction_column
from barweave.functions.numeric import clip, total


def blend_weights(sample: DataFrame, models: Sequence[str] = MODELS) -> DataFrame:
    """Compute the per-ticker weights ``w_<model>`` that minimize MSE, constrained to be non-negative and sum to 1.

    ``blend_mse`` is the MSE of the optimal blend and ``equal_mse`` is that of the equal-weight blend. Every row
    of the sample must have a label and all three predictions.
    """
    first, second, base = models
    pairs = list(itertools.combinations(models, 2))

    def error(model: str) -> Column:
        return col(prediction_column(model)) - col(LABEL_COLUMN)

    def prediction_diff(model: str, other: str) -> Column:
        return col(prediction_column(model)) - col(prediction_column(other))

    products = {f"mse_{model}": error(model) * error(model) for model in models}
    for model, other in pairs:
        products[f"joint_{model}_{other}"] = error(model) * error(other)
        products[f"spread_{model}_{other}"] = prediction_diff(
            model, other
        ) * prediction_diff(model, other)
        products[f"pull_{model}_{other}"] = -prediction_diff(model, other) * error(
            other
        )
    products["overlap"] = prediction_diff(first, base) * prediction_diff(second, base)
    moments = sample.groupBy("ticker").agg(
        count("*").alias("sample_size"),
        *[avg(product).alias(name) for name, product in products.items()],
    )

    def score_weights(weights: Column) -> Column:
        weight = {model: weights[i] for i, model in enumerate(models)}
        squared_terms = total(
            weight[model] * weight[model] * col(f"mse_{model}") for model in models
        )
        cross_terms = total(
            weight[model] * weight[other] * col(f"joint_{model}_{other}")
            for model, other in pairs
        )
        return struct(
            greatest(squared_terms + 2 * cross_terms, lit(0.0)).alias("mse"),
            weights.alias("weights"),
        )

    edge_weights = [_best_edge_weights(models, *pair) for pair in pairs]
    candidates = array_compact(
        array(
            lit([1 / 3] * 3), *edge_weights, _best_interior_weights(first, second, base)
        )
    )
    blends = moments.withColumn(
        "blends", transform(candidates, score_weights)
    ).withColumn("best", array_min("blends"))
    return blends.select(
        "ticker",
        "sample_size",
        *[col("best.weights")[i].alias(f"w_{model}") for i, model in enumerate(models)],
        col("best.mse").alias("blend_mse"),
        col("blends")[0]["mse"].alias("equal_mse"),
    )


def _best_edge_weights(models: Sequence[str], model: str, other: str) -> Column:
    """Return the optimal weights for a blend of only ``model`` and ``other``."""
    unconstrained = coalesce(
        try_divide(f"pull_{model}_{other}", f"spread_{model}_{other}"), lit(0.5)
    )
    weight = clip(unconstrained, lit(0.0), lit(1.0))
    weights = {model: weight, other: 1 - weight}
    return array(*[weights.get(name, lit(0.0)) for name in models])


def _best_interior_weights(first: str, second: str, base: str) -> Column:
    """Solve the normal equations by Cramer's rule. Return null if a weight is negative or the system is singular."""
    gram_11 = col(f"spread_{first}_{base}")
    gram_22 = col(f"spread_{second}_{base}")
    rhs_1 = col(f"pull_{first}_{base}")
    rhs_2 = col(f"pull_{second}_{base}")
    gram_12 = col("overlap")
    determinant = gram_11 * gram_22 - gram_12 * gram_12
    weight_1 = try_divide(rhs_1 * gram_22 - rhs_2 * gram_12, determinant)
    weight_2 = try_divide(rhs_2 * gram_11 - rhs_1 * gram_12, determinant)
    weights = array(weight_1, weight_2, 1 - weight_1 - weight_2)
    return when(array_min(weights) >= 0, weights)
