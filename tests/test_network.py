"""Connected components against union-find on made-up graphs."""

import random

import pytest

from flightops.operators import network


def components(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {x: root(x) for x in parent}


def found(spark, links, one_task_links=0):
    df = spark.createDataFrame(links, "a bigint, b bigint")
    return {r["id"]: r["component"] for r in network.connected_components(df, "a", "b", one_task_links).collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_graphs(spark, seed):
    rng = random.Random(seed)
    links = [(rng.randrange(-100, 300), rng.randrange(-100, 300)) for _ in range(230)]
    links += [(5, 5), (None, 3), (10**18, -(10**18))]
    for one_task_links in (0, 60, 1000):
        assert found(spark, links, one_task_links) == components(links)


def test_no_links(spark):
    assert found(spark, []) == {} and found(spark, [(1, 1), (2, None)]) == {}


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    written = network.written
    monkeypatch.setattr(network, "written", lambda df, name: rounds.append(name) or written(df, name))
    order = [0, *range(300, 0, -1)]
    links = list(zip(order, order[1:]))
    assert set(found(spark, links).values()) == {0}
    assert rounds.count("merged") <= 20
