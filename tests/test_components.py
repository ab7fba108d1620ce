"""Connected components equal a union-find, on a long chain, a hub and random edges."""

import random

from podtrail.operators.components import connected_components


def _expected(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            x, y = find(a), find(b)
            parent[max(x, y)] = min(x, y)
    return {x: find(x) for x in parent}


def test_components_equal_union_find(spark):
    rng = random.Random(3)
    names = rng.sample(range(10_000), 300)
    chain = list(zip(names, names[1:]))
    hub = [(20_000, 20_001 + k) for k in range(300)]
    loose = [(rng.randrange(30_000, 30_200), rng.randrange(30_000, 30_200)) for _ in range(120)]
    edges = chain + hub + loose + hub[:5] + [(7, 7), (None, 5), (5, None)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == _expected(edges)


def test_no_edges_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
