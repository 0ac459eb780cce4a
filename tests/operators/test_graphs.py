"""Tests comparing root finding and connected components with pure-Python reference implementations."""

import random
from itertools import pairwise

from deskmill.operators.graphs import connected_components, find_roots
from tests.support.frames import create_df, rows


def test_find_roots_handles_chains_stars_and_cycles():
    chain = {node: node - 1 for node in range(101, 135)}
    parents = {
        1: None,
        2: 2,
        3: 999,
        4: 3,
        5: 3,
        10: 11,
        11: 12,
        12: 10,
        13: 12,
        14: 13,
        100: 1,
        **chain,
    }

    def find_root_and_depth(node):
        for depth in range(len(parents)):
            if parents[node] == node or parents[node] not in parents:
                return node, depth
            node = parents[node]
        return None, None

    roots_df = find_roots(
        create_df("node int, parent int", *parents.items()), "node", "parent"
    )
    assert rows(roots_df) == [(node, *find_root_and_depth(node)) for node in parents]


def test_connected_components_of_shuffled_chain_and_random_edges():
    rng = random.Random(8)
    edges = list(pairwise(rng.sample(range(60), 60)))
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(70)] + [
        (300, 300),
        edges[0],
    ]
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        rows(connected_components(create_df("a int, b int", *edges), "a", "b"))
        == expected
    )


def test_empty_graph_has_no_components():
    assert rows(connected_components(create_df("a int, b int"), "a", "b")) == []
