"""Fit a grid of MLlib random forests or gradient-boosted trees on several training sets in shared Spark jobs.

MLlib fits one model at a time and aggregates every row at every tree level. Here all models share each job: shallower
forests are truncated from deeper ones, shorter boosting runs are prefixes of longer ones, and histograms are built
only for the smaller of two sibling nodes. Binning, bootstrap sampling, splitting and boosting steps follow MLlib's
rules, and unsupported configurations fall back to MLlib.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from barweave.models import compiled

# Each task shuffles fixed-size histograms, so use one task per core, within these bounds on rows per task.
_MIN_ROWS_PER_TASK = 100_000
_MAX_ROWS_PER_TASK = 2_000_000

# Bin indices must fit in a byte, and a tree's histograms double in size with every level.
_POSITIVE_INT_RANGE = range(1, 2**31)
_SUPPORTED_PARAM_VALUES = {
    "maxBins": range(2, 257),
    "maxDepth": range(1, 9),
    "featureSubsetStrategy": ["all"],
}
_SUPPORTED_PARAM_VALUES |= dict.fromkeys(
    ["numTrees", "maxIter", "minInstancesPerNode"], _POSITIVE_INT_RANGE
)
_UNRESTRICTED_PARAMS = ("seed", "stepSize", "maxMemoryInMB")


class PooledTreesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Ensemble of perfect binary trees that adds a ``prediction`` from ``features`` by summing one leaf per tree.

    Node 1 is the root. At node n, rows above the threshold go to node 2n + 1 and the rest go to node 2n.
    """

    inputs = Param(
        Params._dummy(), "inputs", "the input that is compared, by tree and inner node"
    )
    thresholds = Param(
        Params._dummy(),
        "thresholds",
        "what it is compared with, by tree and inner node",
    )
    leaves = Param(Params._dummy(), "leaves", "the weighted value, by tree and leaf")

    def prediction(self) -> Column:
        """Return the prediction expression for the ``features`` column."""
        trees = [
            np.array(self.getOrDefault(name))
            for name in ("inputs", "thresholds", "leaves")
        ]

        @arrow_udf("double")
        def sum_of_leaves(features: pa.Array) -> pa.Array:
            values = features.flatten().to_numpy()
            predictions = np.zeros(len(features))
            row_offsets = np.arange(len(features)) * (
                len(values) // max(len(features), 1)
            )
            for split_features, thresholds, leaves in zip(*trees):
                node = 1
                for _ in range(len(leaves).bit_length() - 1):
                    node = 2 * node + (
                        values.take(row_offsets + split_features.take(node))
                        > thresholds.take(node)
                    )
                predictions += leaves.take(node - len(leaves))
            return pa.array(predictions)

        return sum_of_leaves(vector_to_array(col("features")))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("prediction", self.prediction())


class _Shape(NamedTuple):
    """Hyperparameters of a tree ensemble. ``step`` is the learning rate, or 0 for a random forest."""

    trees: int
    depth: int
    min_leaf: int
    step: float

    @classmethod
    def of(cls, settings: dict) -> "_Shape":
        num_trees = settings.get("numTrees") or settings["maxIter"]
        return cls(
            num_trees,
            settings["maxDepth"],
            settings["minInstancesPerNode"],
            float(settings.get("stepSize", 0)),
        )

    def whole(self, shapes: Sequence["_Shape"]) -> "_Shape":
        """Return the largest of ``shapes`` that can be truncated to this one."""
        ignored_fields = {"trees" if self.step else "depth": 0}
        return max(
            shape
            for shape in shapes
            if shape._replace(**ignored_fields) == self._replace(**ignored_fields)
        )

    def model(self, nodes: np.ndarray) -> PooledTreesModel:
        internal, leaves = np.split(nodes[: self.trees, : 2 << self.depth], 2, axis=1)
        params = {
            "inputs": internal[..., 0].astype(int),
            "thresholds": internal[..., 1],
            "leaves": leaves[..., 2],
        }
        return PooledTreesModel()._set(
            **{name: values.tolist() for name, values in params.items()}
        )


def can_fit_jointly(
    spark: SparkSession, estimator: Estimator, param_maps: Sequence[dict]
) -> bool:
    """Return whether :func:`fit_jointly`, which requires a JDK, can fit the estimator with all these param maps."""
    if type(estimator) not in (RandomForestRegressor, GBTRegressor):
        return False
    defaults = _resolve_params(type(estimator)(), {})
    candidates = [_resolve_params(estimator, params) for params in param_maps]

    def is_supported(name: str, value: object) -> bool:
        allowed = _SUPPORTED_PARAM_VALUES.get(name, [defaults.get(name)])
        return type(value) is type(defaults.get(name)) and (
            name in _UNRESTRICTED_PARAMS or value in allowed
        )

    return (
        all(
            is_supported(*entry)
            for hyperparams in candidates
            for entry in hyperparams.items()
        )
        and all(0 < hyperparams.get("stepSize", 1) <= 1 for hyperparams in candidates)
        and len(
            {
                (hyperparams["maxBins"], hyperparams["seed"])
                for hyperparams in candidates
            }
        )
        == 1
        and compiled.build_jar(spark) is not None
    )


def fit_jointly(
    estimator: Estimator, train_dfs: Sequence[DataFrame], param_maps: Sequence[dict]
) -> list[list[Model]]:
    """Fit and return models indexed by training set, then param map. Every tree is trained on its full set."""
    spark = train_dfs[0].sparkSession
    candidates = [_resolve_params(estimator, params) for params in param_maps]
    shapes = list(map(_Shape.of, candidates))
    trainer = compiled.new_java_instance(spark, "PooledTrees")
    shapes_to_fit = sorted({shape.whole(shapes) for shape in shapes})
    for shape in shapes_to_fit:
        trainer.addShape(*shape)

    stats = [df.agg(F.count("*"), F.max(F.abs("label"))).first() for df in train_dfs]
    if not all(count for count, _ in stats):
        raise ValueError("Trees need at least one training row")
    rows_per_core = (
        sum(count for count, _ in stats) // spark.sparkContext.defaultParallelism
    )
    rows_per_task = min(max(rows_per_core, _MIN_ROWS_PER_TASK), _MAX_ROWS_PER_TASK)
    for df, (count, max_abs_label) in zip(train_dfs, stats):
        jdf = df.select("features", "label")._jdf
        num_tasks = max(count // rows_per_task, 1)
        trainer.addSet(
            jdf,
            count,
            float(max_abs_label),
            num_tasks,
            candidates[0]["maxBins"],
            candidates[0]["seed"],
        )

    buffers = iter(trainer.fit())
    nodes = [
        {
            shape: np.frombuffer(next(buffers), ">f8").reshape(shape.trees, -1, 3)
            for shape in shapes_to_fit
        }
        for _ in train_dfs
    ]
    return [
        [shape.model(nodes_by_shape[shape.whole(shapes)]) for shape in shapes]
        for nodes_by_shape in nodes
    ]


def _resolve_params(estimator: Estimator, params: dict) -> dict:
    return {
        param.name: value for param, value in estimator.extractParamMap(params).items()
    }
