"""Readers for the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from barweave import storage
from barweave.functions.checks import require_columns


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id`` and ``text``, usually with ``lang``, ``source`` and ``n_chars``."""
    return _read_table(spark, data_dir, "documents", "doc_id", "text")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per vector: ``vec_id`` and ``embedding``."""
    return _read_table(spark, data_dir, "embeddings", "vec_id", "embedding")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read toxicity labels for a subset of documents: ``doc_id`` and ``toxic`` (0 or 1)."""
    return _read_table(spark, data_dir, "labels", "doc_id", "toxic")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the items of an evaluation set: ``item_id`` and ``text``."""
    return _read_table(spark, data_dir, "benchmark", "item_id", "text")


def _read_table(
    spark: SparkSession, data_dir: str, table_name: str, *required_columns: str
) -> DataFrame:
    df = spark.read.parquet(storage.join(data_dir, f"{table_name}.parquet"))
    require_columns(df, required_columns, table_name)
    return df
