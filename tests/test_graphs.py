import random

import numpy as np
import pytest

from landfall.operators.graphs import (
    connected_components,
    resolve_successor_chains,
    pagerank,
)
from landfall.reports.queries import state_flow_rank
from landfall.session import create_literal_df
from landfall.statements import load_sql_statement
from tests.helpers import assert_rows_equal, run_sql


def exact_pagerank(nodes: list, edges: list[tuple], damping: float = 0.85) -> dict:
    """Compute exact PageRank scores by solving the linear system."""
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix, np.ones(len(nodes))
    )
    return dict(zip(nodes, (scores / scores.sum()).tolist()))


def test_successor_chains_match_sequential_traversal(spark):
    rng = random.Random(3)
    successors = {code: rng.randrange(70) for code in range(60)}
    successors |= {code: code + 1 for code in range(100, 400)}
    successors |= {500: 500, 501: 502, 502: 503, 503: 502}

    def traverse_chain(code):
        for hops in range(len(successors) + 1):
            if code not in successors:
                return code, hops
            code = successors[code]
        return None, None

    edges_df = create_literal_df(spark, successors.items(), "code int, successor int")
    assert_rows_equal(
        resolve_successor_chains(edges_df),
        [(code, *traverse_chain(code)) for code in successors],
    )


@pytest.mark.parametrize("shape", ["random", "long path", "hub", "nothing"])
def test_connected_components_match_set_union_reference(spark, shape):
    rng = random.Random(5)
    path = rng.sample(range(200), 200)
    edges = {
        "random": [(rng.randrange(150), rng.randrange(150)) for _ in range(110)],
        "long path": list(zip(path, path[1:])),
        "hub": [(999, node) for node in range(300)] * 2,
        "nothing": [(4, 4)],
    }[shape]

    components = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = components[source] | components[target]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_rows_equal(
        connected_components(create_literal_df(spark, edges, "a int, b int")), expected
    )


@pytest.mark.parametrize(
    "edges",
    [
        [("A", "B", 3), ("A", "C", 1), ("B", "C", 2), ("C", "A", 1), ("C", "D", 9)],
        [("A", "B", 1), ("B", "A", 1), ("C", "A", 1), ("D", "A", 1), ("E", "A", 1)],
        [],
    ],
    ids=["dead ends", "slowly settling cycle", "no edges"],
)
def test_pagerank_solves_the_linear_system(spark, edges):
    nodes_df = create_literal_df(spark, "ABCDE", "node string")
    edges_df = create_literal_df(
        spark, edges, "source string, target string, weight long"
    )
    assert_rows_equal(
        pagerank(nodes_df, edges_df), exact_pagerank(list("ABCDE"), edges).items()
    )


@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
def test_state_flow_rank_matches_exact_pagerank(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    _, state_rows = run_sql(data_dir, "SELECT DISTINCT state_code FROM state_codes")
    states = [code for (code,) in state_rows if code is not None]
    _, flows = run_sql(data_dir, load_sql_statement("landfall.reports", "state_flows"))
    expected = [
        (
            state,
            sum(weight for _, target, weight in flows if target == state),
            sum(weight for source, _, weight in flows if source == state),
            score,
        )
        for state, score in exact_pagerank(states, flows).items()
    ]
    assert_rows_equal(state_flow_rank(spark, data_dir), expected)
