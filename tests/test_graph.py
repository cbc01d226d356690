"""Test the graph algorithms against naive edge-by-edge reference implementations."""

import random
from itertools import pairwise

import pytest

from annals.operators.graph import connected_components, resolve_chains
from tests.helpers import to_multiset, create_df

EDGE_SCHEMA = "old string, new string"


def make_chain_edges(prefix, length):
    nodes = [f"{prefix}{i:04}" for i in range(length + 1)]
    return list(pairwise(nodes))


@pytest.mark.parametrize("ordered_passes", [0, 2])
def test_connected_components_handles_long_chains_hubs_cycles_and_nulls(
    spark, as_on_a_cluster, ordered_passes
):
    rng = random.Random(0)
    edges = make_chain_edges("long", 400) + [(f"alias{i}", "hub") for i in range(300)]
    edges += [(f"r{rng.randrange(200)}", f"r{rng.randrange(200)}") for _ in range(130)]
    edges += [
        ("self", "self"),
        ("a", ""),
        ("", "a"),
        ("a", ""),
        ("\uff21", "\U0001d400"),
    ]
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(endpoint, ()) for endpoint in edge))
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component, key=str.encode), len(component))
        for node, component in components.items()
    ]
    edges_df = create_df(spark, [*edges, ("half", None), (None, None)], EDGE_SCHEMA)
    assert to_multiset(
        connected_components(edges_df, "old", "new", ordered_passes)
    ) == to_multiset(expected)


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark, as_on_a_cluster):
    successors = dict(
        make_chain_edges("long", 130)
        + make_chain_edges("ring", 7)
        + make_chain_edges("tail", 40)
        + make_chain_edges("short", 1)
    )
    successors |= {"ring0007": "ring0000", "tail0040": "ring0003", "self": "self"}
    successors |= {f"alias{i}": "long0100" for i in range(100)}

    def traverse_chain(start):
        path = [start]
        while path[-1] in successors and len(path) <= len(successors):
            path.append(successors[path[-1]])
        if path[-1] in successors:
            return (start, None, None, True)
        return (start, path[-1], len(path) - 1, False)

    resolved_df = resolve_chains(
        create_df(spark, successors.items(), EDGE_SCHEMA), "old", "new"
    )
    assert to_multiset(resolved_df) == to_multiset(map(traverse_chain, successors))


def test_empty_graph_returns_no_rows(spark):
    assert connected_components(
        create_df(spark, [], EDGE_SCHEMA), "old", "new"
    ).isEmpty()
    assert resolve_chains(create_df(spark, [], EDGE_SCHEMA), "old", "new").isEmpty()
