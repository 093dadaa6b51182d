"""Connected components against a union-find on small graphs."""

import random

from shelfwise.operators.components import connected_components
from shelfwise.plans.storage import stager


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(parent)}


def components(spark, pairs):
    links = spark.createDataFrame(pairs, "a long, b long")
    return {r.node: r.component for r in connected_components(links, stager(spark, "test")).collect()}


def test_chain_star_and_random_graph(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(1000)]
    star = [(5000, 5001 + i) for i in range(300)]
    loose = [(rng.randrange(10_000, 10_400), rng.randrange(10_000, 10_400)) for _ in range(220)]
    pairs = chain + star + loose + [(7, 7), (9000, 9000), (5001, 5000)]
    rng.shuffle(pairs)
    assert components(spark, pairs) == union_find(pairs)


def test_no_links_and_null_ends(spark):
    assert components(spark, []) == {}
    assert components(spark, [(1, None), (None, None)]) == {}
