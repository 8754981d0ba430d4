"""Connected components of an edge list, computed by randomised contraction.

Each iteration merges every node into the node with the lowest hash among itself and its neighbours. This removes a
constant fraction of the nodes regardless of topology, so both chains and hubs take a logarithmic number of
iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). An iteration runs one
aggregation, which combines a hub's edges map-side, and two salted joins, which spread them across many tasks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from barweave.llm.frames import salted_lookup_join, materialize

EDGES_PER_TASK = 250_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the connected ``component`` label of every ``node`` that has an edge to another node.

    ``edges_df`` has long columns ``a`` and ``b``. Duplicate edges, self-loops and edges with a null endpoint
    are ignored. The graph is contracted until at most ``edges_per_task`` edges remain, then solved in a single
    task. Each iteration is materialized to shared storage, so executor loss costs at most part of one iteration.
    """
    edges_df = materialize(_deduplicate_edges(edges_df))
    mapping_dfs = []
    while edges_df.count() > edges_per_task:
        mapping_dfs.append(
            materialize(_choose_merge_targets(edges_df, seed=len(mapping_dfs)))
        )
        partly_relabelled_df = materialize(
            _relabel_endpoint(edges_df, mapping_dfs[-1], "a", "b").distinct()
        )
        edges_df = materialize(
            _deduplicate_edges(
                _relabel_endpoint(partly_relabelled_df, mapping_dfs[-1], "b", "a")
            )
        )

    labels_df = edges_df.coalesce(1).mapInArrow(
        _label_remaining_components, "node long, component long"
    )
    for mapping_df in reversed(mapping_dfs):
        joined_df = salted_lookup_join(
            mapping_df,
            labels_df.toDF("target", "component"),
            "target",
            spread_by="node",
            how="left",
        )
        labels_df = materialize(
            joined_df.select("node", coalesce("component", "target").alias("component"))
        )
    return labels_df if mapping_dfs else materialize(labels_df)


def assign_component_ids(
    nodes_df: DataFrame, edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's component. Expects one row per ``node``."""
    labels_df = connected_components(edges_df, edges_per_task)
    connected_df = labels_df.join(nodes_df.select("node", "first_id"), "node")
    min_ids_df = connected_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    joined_df = nodes_df.join(
        salted_lookup_join(labels_df, min_ids_df, "component", spread_by="node").drop(
            "component"
        ),
        "node",
        "left",
    )
    return joined_df.withColumn("component_id", coalesce("component_id", "first_id"))


def find_local_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component, using in-memory union-find."""
    parents = np.arange(num_nodes)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        a, b = parents[a], parents[b]
        is_unmerged = a != b
        a, b = a[is_unmerged], b[is_unmerged]
    return parents


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    valid_df = edges_df.where(col("a") != col("b"))
    return valid_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = least(
        *(
            struct(xxhash64(column, lit(seed)).alias("draw"), col(column).alias("end"))
            for column in "ab"
        )
    )
    candidates_df = edges_df.select(
        explode(array("a", "b")).alias("node"), min_hash_endpoint.alias("offer")
    )
    return candidates_df.groupBy("node").agg(
        min_by("offer.end", "offer.draw").alias("target")
    )


def _relabel_endpoint(
    edges_df: DataFrame, mapping_df: DataFrame, endpoint: str, other_endpoint: str
) -> DataFrame:
    joined_df = salted_lookup_join(
        edges_df,
        mapping_df.toDF(endpoint, "target"),
        endpoint,
        spread_by=other_endpoint,
    )
    return joined_df.select(col("target").alias(endpoint), other_endpoint)


def _label_remaining_components(batches):
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        nodes, indices = np.unique(np.hstack(endpoints), return_inverse=True)
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes[
                    find_local_roots(len(nodes), *indices.reshape(2, -1))
                ],
            }
        )
