"""Sufficient statistics for linear least-squares models: means and cross-products of the features and label.

They are computed in a single pass, and their size is independent of the row count.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, col, lit, spark_partition_id

_SCHEMA = "block long, count long, mean array<double>, scatter array<double>"
_NUM_MERGE_BUCKETS = 1024


@dataclass(frozen=True)
class Moments:
    """Row count, mean vector and scatter matrix. The label is the last variable.

    Centered values are used instead of raw sums, so large means cause no loss of precision and a constant
    feature has exactly zero variance.
    """

    count: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> "Moments":
        """Compute the moments of a matrix with one observation per row."""
        mean = rows[0] + (rows - rows[0]).mean(axis=0)
        deviations = rows - mean
        return cls(len(rows), mean, deviations.T @ deviations)

    def __add__(self, other: "Moments") -> "Moments":
        """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque."""
        count = self.count + other.count
        delta = other.mean - self.mean
        correction = np.outer(delta, delta) * (self.count * other.count / count)
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            self.scatter + other.scatter + correction,
        )

    @property
    def scale(self) -> np.ndarray:
        """Population standard deviation of each feature, or 1 for a constant feature."""
        std = np.sqrt(np.diag(self.scatter)[:-1] / self.count)
        return np.where(std > 0, std, 1.0)

    def standardized(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the covariance matrix of the standardized features and their covariances with the label."""
        covariance = self.scatter / self.count
        return (
            covariance[:-1, :-1] / np.outer(self.scale, self.scale),
            covariance[:-1, -1] / self.scale,
        )

    def model(
        self, intercept: float, coefficients: Sequence[float]
    ) -> dict[str, object]:
        """Build the stored record for a linear model fitted on features standardized with these moments."""
        return {
            "train_rows": self.count,
            "center": self.mean[:-1],
            "scale": self.scale,
            "intercept": intercept,
            "coefficients": coefficients,
        }


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a NumPy matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def merge_moments(partials: Iterable[Moments]) -> Moments | None:
    """Merge partial moments, or return ``None`` if there are none."""
    partials = list(partials)
    return reduce(Moments.__add__, partials) if partials else None


def compute_moments(df: DataFrame) -> Moments | None:
    """Compute the moments of ``features`` and ``label``, or return ``None`` if the DataFrame is empty."""
    return compute_moments_by_block(df, lit(0)).get(0)


def compute_moments_by_block(df: DataFrame, block: Column) -> dict[int, Moments]:
    """Compute the moments of ``features`` and ``label`` by a low-cardinality block key, such as calendar quarter.

    As with a built-in aggregate, each task emits one partial result per block. Only these are shuffled and
    merged, first within buckets of partitions and then globally. One row per block is collected to the driver.
    """
    vectors = df.select(
        block.cast("long").alias("block"),
        array_append("features", col("label")).alias("row"),
    )
    partials = vectors.mapInArrow(
        lambda batches: _merge_by_block(_compute_partial_moments(batches)), _SCHEMA
    )
    for keys in (["block", spark_partition_id() % _NUM_MERGE_BUCKETS], ["block"]):
        partials = partials.repartition(*keys).mapInArrow(
            lambda batches: _merge_by_block(_read_partial_moments(batches)), _SCHEMA
        )
    return dict(_deserialize_moments(row.asDict()) for row in partials.collect())


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Moments]]:
    for batch in filter(len, batches):
        blocks = batch["block"].to_numpy()
        order = np.argsort(blocks, kind="stable")
        block_ids, starts = np.unique(blocks[order], return_index=True)
        rows = to_matrix(batch["row"])[order]
        yield from zip(block_ids.tolist(), map(Moments.of, np.split(rows, starts[1:])))


def _read_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Moments]]:
    for batch in batches:
        yield from map(_deserialize_moments, batch.to_pylist())


def _deserialize_moments(row: dict) -> tuple[int, Moments]:
    mean = np.array(row["mean"])
    return row["block"], Moments(
        row["count"], mean, np.reshape(row["scatter"], (len(mean), len(mean)))
    )


def _merge_by_block(
    partials: Iterator[tuple[int, Moments]],
) -> Iterator[pa.RecordBatch]:
    totals: dict[int, Moments] = {}
    for block, moments in partials:
        totals[block] = totals[block] + moments if block in totals else moments
    if totals:
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "block": block,
                    "count": total.count,
                    "mean": total.mean,
                    "scatter": total.scatter.ravel(),
                }
                for block, total in totals.items()
            ]
        )
