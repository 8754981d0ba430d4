"""Spark session setup for the CLI, and defaults for externally created sessions."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from barweave.storage import is_local

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing a Python call site for every column expression dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``.

    Local sessions use one shuffle partition per core unless configured otherwise.
    """
    builder = SparkSession.builder.appName("barweave").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_if_unset(spark, local_defaults(spark))
    return spark


def local_defaults(spark: SparkSession) -> dict[str, str]:
    """Return a default of one shuffle partition per core in local mode. Cluster tuning is left to the user."""
    return (
        {SHUFFLE_PARTITIONS: str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )


def set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not explicitly configured in the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
