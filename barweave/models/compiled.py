"""Tune tree learners with Java UDFs, which produce the same trees as the NumPy implementation but run much faster.

The sources in ``java/`` are compiled once per application. Grid search falls back to Python if the Spark driver has
no JDK or the learner has no Java implementation.
"""

import logging
import subprocess
import tempfile
import threading
import zipfile
from collections.abc import Mapping, Sequence
from functools import cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaGateway, JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, call_udf, col, lit, map_from_arrays, struct
from pyspark.sql.pandas.types import from_arrow_type

from barweave.models.folds import FoldPlan
from barweave.models.search import SEARCHED, Learner, StorableLearner, expand_grid
from barweave.models.stored_trees import TREE_MODEL, tree_prediction
from barweave.models.trees import BoostedTrees, RandomForest

log = logging.getLogger(__name__)

_JAVA_SOURCE_DIR = Path(__file__).with_name("java")
_LOAD_LOCK = threading.Lock()
_RESULT_TYPE = pa.struct(
    {
        "errors": pa.list_(pa.float64()),
        "predictions": pa.list_(pa.float64()),
        "model": TREE_MODEL,
    }
)

# A row index and the rank of its value must fit in a single Java int.
_MAX_WINDOW_SIZE = 2**15 - 1


class _GridSearchSpec(NamedTuple):
    """A Java class name, each candidate's (tree count, max depth, min leaf size), and class-specific options."""

    name: str
    shapes: list[tuple]
    options: Mapping[str, object]


def with_grid_search_results(
    samples: DataFrame,
    learners: Sequence[Learner],
    plan: FoldPlan,
    num_features: int,
    as_models: bool = False,
) -> DataFrame:
    """Add the :data:`SEARCHED` struct column to fold samples, with one field per learner that a Java UDF can tune.

    Each field holds the ``errors`` of all candidates, and either the ``predictions`` or the ``model`` of the
    refitted best candidate.
    """
    common_options = {
        "inputs": num_features,
        "window": plan.window,
        "first_scored": plan.first_scored,
        "step": plan.step,
        "training_sizes": list(plan.training_sizes),
        "validation_rows": plan.validation_rows,
        "as_model": as_models,
    }
    results = []
    for learner in learners:
        spec = (
            _build_search_spec(learner, plan)
            if num_features and plan.window <= _MAX_WINDOW_SIZE
            else None
        )
        if spec and (
            udf_name := _register_java_udf(
                samples.sparkSession, spec.name, _RESULT_TYPE
            )
        ):
            candidates = array(*(struct(*map(lit, params)) for params in spec.shapes))
            merged_options = {
                **common_options,
                **spec.options,
                "candidates": candidates,
            }
            options = struct(
                *(lit(value).alias(name) for name, value in merged_options.items())
            )
            fold = struct(col("cells").cast("array<double>"))
            results.append(call_udf(udf_name, fold, options).alias(learner.name))
    return samples.withColumn(SEARCHED, struct(*results)) if results else samples


def predict_with_trees(
    spark: SparkSession, learner: StorableLearner, model: Column, entries: Column
) -> Column | None:
    """Score an array of structs with ``features`` using a stored model. Return ``None`` if no Java UDF is available."""
    udf_name = learner.prediction is tree_prediction and _register_java_udf(
        spark, "TreeForecasts", pa.list_(pa.float64())
    )
    return call_udf(udf_name, model, struct(entries)) if udf_name else None


def _build_search_spec(learner: Learner, plan: FoldPlan) -> _GridSearchSpec | None:
    """Build the Java grid search spec for a learner, or return ``None`` if it is unsupported.

    Subclasses may override fitting, and grids with invalid values must fail per fold, so both fall back to Python.
    """
    if type(learner) is RandomForest:
        candidates = [
            (params.get("trees"), params.get("max_depth"), params.get("min_leaf"))
            for params in expand_grid(learner.grid)
        ]
        if _are_positive_ints(*candidates):
            sizes = sorted({*plan.training_sizes, plan.window})
            max_trees = max(learner.grid["trees"])
            draws = [
                lit(learner.draws(size, max_trees).astype(np.int8).tobytes())
                for size in sizes
            ]
            return _GridSearchSpec(
                "ForestSearch",
                candidates,
                {"draws": map_from_arrays(lit(sizes), array(*draws))},
            )
    if type(learner) is BoostedTrees:
        candidates = [
            (params.get("rounds"), params.get("max_depth"), learner.min_leaf)
            for params in expand_grid(learner.grid)
        ]
        if _are_positive_ints(*candidates) and _are_positive_ints([learner.max_bins]):
            if not learner.may_outgrow(plan.window, max(learner.grid["max_depth"])):
                options = {
                    "learning_rate": float(learner.learning_rate),
                    "max_bins": learner.max_bins,
                }
                return _GridSearchSpec("BoostingSearch", candidates, options)
    return None


def _are_positive_ints(*groups: Sequence) -> bool:
    return bool(groups) and all(
        type(value) is int and 0 < value < 2**31 for group in groups for value in group
    )


def _register_java_udf(
    spark: SparkSession, name: str, result: pa.DataType
) -> str | None:
    """Register a Java class's UDF in this session if needed. Return its name, or ``None`` if compilation fails."""
    udf_name = f"barweave_{name.lower()}"
    jar = build_jar(spark)
    if jar and not spark.catalog.functionExists(udf_name):
        spark.sql(f'ADD JAR "{jar.as_uri()}"')
        spark.udf.registerJavaFunction(
            udf_name, f"barweave.{name}$Function", from_arrow_type(result)
        )
    return jar and udf_name


def build_jar(spark: SparkSession) -> Path | None:
    """Compile the Java sources and return the JAR path, or ``None`` if there is no JDK or compilation fails."""
    get_property = spark._jvm.java.lang.System.getProperty
    with _LOAD_LOCK:
        return _jar(get_property("java.home"), get_property("java.class.path"))


def new_java_instance(spark: SparkSession, name: str) -> JavaObject:
    """Instantiate a compiled class on the driver and distribute the JAR so executors can run its jobs."""
    jar_uri = build_jar(spark).as_uri()
    spark._jsc.addJar(jar_uri)
    with _LOAD_LOCK:
        return (
            _get_class_loader(spark.sparkContext._gateway, jar_uri)
            .loadClass(f"barweave.{name}")
            .newInstance()
        )


@cache
def _get_class_loader(gateway: JavaGateway, address: str) -> JavaObject:
    """Return a cached class loader. Py4J caches methods by class name, so a class must not be loaded twice."""
    urls = gateway.new_array(gateway.jvm.java.net.URL, 1)
    urls[0] = gateway.jvm.java.net.URL(address)
    return gateway.jvm.java.net.URLClassLoader(urls)


@cache
def _get_build_dir() -> tempfile.TemporaryDirectory:
    """Return the build directory, kept for the life of the process because new executors fetch the JAR on startup."""
    return tempfile.TemporaryDirectory(prefix="barweave-java-")


@cache
def _jar(java_home: str, class_path: str) -> Path | None:
    compiler = Path(java_home, "bin", "javac")
    classes_dir = tempfile.mkdtemp(prefix="barweave-", dir=_get_build_dir().name)
    command = [
        compiler,
        "-proc:none",
        "--release",
        "17",
        "-cp",
        class_path,
        "-d",
        classes_dir,
        *_JAVA_SOURCE_DIR.glob("*.java"),
    ]
    try:
        subprocess.run(command, check=True, capture_output=True, text=True)
    except (OSError, subprocess.CalledProcessError) as error:
        log.warning(
            "Trees are tuned in Python, which is slower, as javac failed: %s",
            getattr(error, "stderr", error),
        )
        return None
    with zipfile.ZipFile(jar := Path(f"{classes_dir}.jar"), "w") as archive:
        for class_file in Path(classes_dir).rglob("*.class"):
            archive.write(class_file, class_file.relative_to(classes_dir))
    return jar
