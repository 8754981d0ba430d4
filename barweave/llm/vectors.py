"""Helpers for validating embedding columns and converting them to matrices within a task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exists, forall, when

from barweave.llm.arrays import flatten_list_array
from barweave.llm.frames import named


def select_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Select ``id`` and ``vector``, nulling out vectors that are empty, all zero or have a null or non-finite component.

    Single-precision vectors keep their type, which halves the shuffle size with no loss of precision.
    """
    is_single_precision = (
        df.schema[vector_column].dataType.simpleString() == "array<float>"
    )
    vector = named(vector_column).cast(
        "array<float>" if is_single_precision else "array<double>"
    )
    return df.select(
        named(id_column).cast("long").alias("id"),
        when(_is_valid_vector(vector), vector).alias("vector"),
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as the rows of a double-precision matrix."""
    values, lengths = flatten_list_array(vectors)
    return values.astype(np.float64).reshape(len(lengths), lengths.max(initial=0))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling first to avoid overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.square(scaled).sum(axis=1, keepdims=True))


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & exists(vector, lambda value: value != 0)
