"""Ridge regression as an MLlib estimator that fits a whole grid of penalties in a single pass over the data."""

from collections.abc import Iterator, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from barweave.models.linear import LINEAR_MODEL_COLUMNS, linear_prediction
from barweave.models.moments import compute_moments
from barweave.models.pooled import fit_ridge_from_moments


class PooledRidgeModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted ridge model that adds a ``prediction`` column computed from the ``features`` vector."""

    center = Param(
        Params._dummy(), "center", "mean of each input", TypeConverters.toListFloat
    )
    scale = Param(
        Params._dummy(), "scale", "deviation of each input", TypeConverters.toListFloat
    )
    intercept = Param(
        Params._dummy(), "intercept", "mean label", TypeConverters.toFloat
    )
    coefficients = Param(
        Params._dummy(),
        "coefficients",
        "on the standardized scale",
        TypeConverters.toListFloat,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        model = struct(
            *(lit(self.getOrDefault(name)).alias(name) for name in LINEAR_MODEL_COLUMNS)
        )
        return dataset.withColumn(
            "prediction", linear_prediction(model, vector_to_array(col("features")))
        )


class PooledRidge(Estimator):
    """Minimizes the sum of squared errors plus ``alpha`` times the sum of squared standardized coefficients.

    Unlike ``regParam`` in MLlib's linear regression, this penalty does not scale with the row count or the label.
    """

    alpha = Param(
        Params._dummy(), "alpha", "weight of the penalty", TypeConverters.toFloat
    )

    def __init__(self, alpha: float = 1.0) -> None:
        super().__init__()
        self._set(alpha=alpha)

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, PooledRidgeModel]]:
        """Fit one model per param map and return an iterator of ``(index, model)`` pairs."""
        moments = compute_moments(
            dataset.withColumn("features", vector_to_array(col("features")))
        )
        if moments is None:
            raise ValueError("A ridge model needs at least one training row")
        fits = [
            fit_ridge_from_moments(moments, self.copy(params).getOrDefault("alpha"))
            for params in paramMaps
        ]
        models = [
            PooledRidgeModel()._set(
                **{name: fit[name] for name in LINEAR_MODEL_COLUMNS}
            )
            for fit in fits
        ]
        return enumerate(models)

    def _fit(self, dataset: DataFrame) -> PooledRidgeModel:
        return next(self.fitMultiple(dataset, [{}]))[1]
