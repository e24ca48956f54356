"""Connected components against a union-find brute force."""

from __future__ import annotations

import random


from quillspark.operators import graph
from quillspark.plans import hashtag_graph as hg
from conftest import duck_for


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    nodes = [f"n{i:03d}" for i in range(300)]
    # A long path plus random edges and isolated nodes.
    edges = [(nodes[i], nodes[i + 1]) for i in range(0, 80)]
    edges += [(rnd.choice(nodes[100:250]), rnd.choice(nodes[100:250])) for _ in range(120)]
    got = dict(graph.connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "a string, b string")).collect())
    assert got == _union_find(nodes, edges)


def _component_rows(spark, nodes, edges):
    return sorted(map(tuple, graph.connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "a string, b string")).collect()))


def test_leaf_shared_by_two_roots_joins_one_component(spark):
    edges = [("a", "d"), ("c", "d"), ("b", "e"), ("c", "e")]
    assert _component_rows(spark, "abcde", edges) == [(n, "a") for n in "abcde"]


def test_random_sparse_graphs_give_one_row_per_node(spark):
    for seed in range(4):
        rnd = random.Random(seed)
        nodes = [f"n{i:02d}" for i in range(40)]
        edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(rnd.randint(15, 45))]
        assert _component_rows(spark, nodes, edges) == sorted(_union_find(nodes, edges).items())


def test_hashtag_components_match_union_find(spark, sf01):
    from quillspark.plans.post_text import _HASHTAG_LIST_SQL
    sets = [r[0] for r in duck_for(sf01).execute(
        f"SELECT list_distinct({_HASHTAG_LIST_SQL}) FROM tweet_text").fetchall() if r[0]]
    nodes = {h for s in sets for h in s}
    edges = [(s[0], h) for s in sets for h in s[1:]]
    want = _union_find(nodes, edges)
    sizes = {}
    for root in want.values():
        sizes[root] = sizes.get(root, 0) + 1
    got = {r[0]: (r[1], r[2]) for r in hg.hashtag_components(spark, sf01).collect()}
    assert got == {h: (want[h], sizes[want[h]]) for h in nodes}



def _power_iteration(groups, nodes, damping=0.85):
    import numpy as np
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for m, ms in groups:
        for a in ms:
            for b in ms:
                if a != b:
                    w[idx[a], idx[b]] += m
    n = len(nodes)
    x = np.full(n, 1.0 / n)
    out = w.sum(axis=1)
    inv = np.where(out > 0, 1.0 / np.where(out > 0, out, 1), 0)
    for _ in range(3000):
        x = (1 - damping) / n + damping * ((x * inv) @ w + x[out == 0].sum() / n)
    return {k: x[i] for k, i in idx.items()}


def test_group_pagerank_matches_power_iteration(spark):
    rnd = random.Random(2)
    names = [f"t{i}" for i in range(25)]
    groups = [(rnd.randint(1, 3), rnd.sample(names[:20], rnd.randint(1, 4))) for _ in range(40)]
    rows = [(f"g{g}", m, n) for g, (m, ms) in enumerate(groups) for n in ms] + [("solo", 1, "t24")]
    got = dict(graph.group_pagerank(spark.createDataFrame(rows, "grp string, m long, node string"),
                                    tol=1e-7).collect())
    want = _power_iteration(groups, sorted({r[2] for r in rows}))
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-4 * v


def test_hashtag_pagerank_matches_power_iteration(spark, sf01):
    from quillspark.plans.post_text import _HASHTAG_LIST_SQL
    sets = [r[0] for r in duck_for(sf01).execute(
        f"SELECT list_distinct({_HASHTAG_LIST_SQL}) FROM tweet_text").fetchall() if r[0]]
    want = _power_iteration([(1, s) for s in sets], sorted({h for s in sets for h in s}))
    got = dict(hg.hashtag_pagerank(spark, sf01).collect())
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-3 * v
