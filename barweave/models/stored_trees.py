"""Regression tree ensembles as flat node arrays: serialization and inference with Spark expressions."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    get,
    lit,
    sequence,
    transform,
    when,
)

from barweave.functions.numeric import clip
from barweave.models.tree_growth import Trees

# The prediction is ``level + weight * sum(leaf values)``, with one leaf per tree, clipped to ``[lowest, highest]``.
# Root nodes come first. An internal node's value is its split threshold; rows above it go to the right child, which is
# stored directly after the left child in ``children``. A leaf has input -1 and points to itself as its child.
TREE_MODEL = pa.struct(
    {
        "level": pa.float64(),
        "weight": pa.float64(),
        "lowest": pa.float64(),
        "highest": pa.float64(),
        "trees": pa.int32(),
        "depth": pa.int32(),
        "inputs": pa.list_(pa.int32()),
        "values": pa.list_(pa.float64()),
        "children": pa.list_(pa.int32()),
    }
)


def concat_trees(batches: Sequence[Trees]) -> tuple[Trees, np.ndarray]:
    """Concatenate batches of trees and return the result with each batch's node offset."""
    offsets = np.cumsum([0, *(len(batch.value) for batch in batches[:-1])])
    reindexed = [
        batch._replace(children=batch.children + offset)
        for batch, offset in zip(batches, offsets)
    ]
    return Trees(*map(np.concatenate, zip(*reindexed))), offsets


def serialize_nodes(trees: Trees, roots: np.ndarray) -> dict[str, object]:
    """Serialize the nodes reachable from ``roots`` in breadth-first order."""
    levels = [roots]
    is_internal = trees.children[:, 0] != np.arange(len(trees.children))
    while len(parents := levels[-1][is_internal[levels[-1]]]):
        levels.append(trees.children[parents].ravel())
    nodes = np.concatenate(levels)
    is_split = is_internal[nodes]
    return {
        "trees": len(roots),
        "depth": len(levels) - 1,
        "inputs": np.where(is_split, trees.input[nodes], -1).astype(np.int32),
        "values": np.where(is_split, trees.threshold[nodes], trees.value[nodes]),
        "children": np.where(
            is_split, len(roots) + 2 * np.cumsum(is_split) - 2, np.arange(len(nodes))
        ).astype(np.int32),
    }


def tree_prediction(model: Column, features: Column) -> Column:
    """Evaluate a :data:`TREE_MODEL` on an array of finite ``features``. Return null if the model is null."""

    def next_node(node: Column, _: Column) -> Column:
        is_above = get(features, get(model["inputs"], node)) > get(
            model["values"], node
        )
        return get(model["children"], node) + when(is_above, 1).otherwise(0)

    def add_leaf_value(acc: Column, root: Column) -> Column:
        return acc + get(
            model["values"],
            aggregate(array_repeat(lit(0), model["depth"]), root, next_node),
        )

    leaf_sum = aggregate(sequence(lit(0), model["trees"] - 1), lit(0.0), add_leaf_value)
    # Wrap the prediction in an array so the sum is evaluated once, even though clip references it twice.
    prediction = array(model["level"] + model["weight"] * leaf_sum)
    return get(
        transform(
            prediction, lambda value: clip(value, model["lowest"], model["highest"])
        ),
        0,
    )
