"""Tests that connected components are the same with many contraction rounds or none."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barweave.llm.components import (
    connected_components,
    find_local_roots,
    assign_component_ids,
)
from tests.llm.brute_force import classes_of
from tests.llm.support import assert_same_multiset


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_local_roots_are_the_smallest_reachable_nodes(edges):
    a, b = np.array(edges, int).reshape(-1, 2).T
    assert find_local_roots(20, a, b).tolist() == [
        min(members) for members in classes_of(20, edges)
    ]


@pytest.mark.parametrize("links_per_task", [10_000, 20])
def test_assigns_component_ids_for_chain_star_and_pair_graphs(spark, links_per_task):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((599, leaf) for leaf in range(300, 599)),
        (600, 601),
        (601, 600),
        (602, 602),
    ]
    edges_df = spark.createDataFrame(
        [*edges, (None, 603), (604, None)], "a long, b long"
    )
    nodes_df = spark.range(605).selectExpr("id AS node", "-id AS first_id")
    actual = (
        assign_component_ids(nodes_df, edges_df, links_per_task)
        .select("node", "component_id")
        .collect()
    )
    assert_same_multiset(
        actual,
        [(node, -max(members)) for node, members in enumerate(classes_of(605, edges))],
    )


def test_empty_edge_list_returns_no_rows(spark):
    assert (
        connected_components(spark.createDataFrame([], "a long, b long")).collect()
        == []
    )
