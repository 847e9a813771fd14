from __future__ import annotations

import random

from rollbook.operators.graphs import connected_components, hops_from_sources
from tests.support import create_df, collect_rows


def test_connected_components_on_chain_star_and_random_graphs(spark):
    randrange = random.Random(5).randrange
    chain = [(n, n + 1) for n in range(300)]
    star = [(1999, n) for n in range(1000, 1200)]
    edges = (
        chain
        + star
        + [(randrange(-90, -1), randrange(-90, -1)) for _ in range(60)]
        + [(5000, 5000)] * 2
    )
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    actual = connected_components(create_df(spark, edges, "one bigint, other bigint"))
    assert sorted(collect_rows(actual)) == sorted(
        (n, min(c), len(c)) for n, c in components.items()
    )


def test_hops_use_shortest_path_and_break_ties_by_lowest_source_id(spark):
    nodes_by_group = {
        "a": [7, 1],
        "b": [3, 1, 1],
        "c": [1, 2],
        "d": [2, 4, 9],
        "e": [4, 5],
        "f": [20, 21],
    }
    memberships = create_df(
        spark,
        [(n, group) for group, nodes in nodes_by_group.items() for n in nodes],
        "n int, m string",
    )
    sources = create_df(spark, [(7,), (3,), (9,), (9,), (30,)], "n int")
    assert sorted(collect_rows(hops_from_sources(sources, memberships, ["m"]))) == [
        (1, 1, 3),
        (2, 1, 9),
        (3, 0, 3),
        (4, 1, 9),
        (5, 2, 9),
        (7, 0, 7),
        (9, 0, 9),
        (30, 0, 30),
    ]
