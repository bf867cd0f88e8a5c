"""Graph algorithms against brute force on small made-up graphs and the smallest tables."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerlens.operators import graph as gr
from ledgerlens.operators.ledger import address_universe, normalize_transfers
from ledgerlens.operators.skew import split_hot_join
from ledgerlens.sources.sinks import cut_lineage
from ledgerlens.sources.tables import read_transfers, table_path

# Made-up directed edges: a chain, a star, a two-way pair, a self-loop and a lone vertex.
EDGES = [("a", "b"), ("b", "c"), ("c", "d"), ("h", "s1"), ("h", "s2"), ("h", "s3"),
         ("s3", "h"), ("x", "y"), ("y", "x"), ("z", "z")]
VERTICES = sorted({v for e in EDGES for v in e} | {"lone"})


@pytest.fixture(scope="module")
def graph(spark):
    edges = spark.createDataFrame(EDGES, "src string, dst string")
    vertices = spark.createDataFrame([(v,) for v in VERTICES], "address string")
    return vertices, edges


def _components(vertices, edges):
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def _pagerank(vertices, edges, d=0.85):
    idx = {v: i for i, v in enumerate(vertices)}
    n = len(vertices)
    out = np.zeros(n)
    for s, _ in edges:
        out[idx[s]] += 1
    r = np.full(n, 1 / n)
    for _ in range(2000):
        c = np.zeros(n)
        for s, t in edges:
            c[idx[t]] += r[idx[s]] / out[idx[s]]
        r = (1 - d) / n + d * (c + r[out == 0].sum() / n)
    return dict(zip(vertices, r))


def test_components_small(graph):
    vertices, edges = graph
    got = {r["address"]: (r["component"], r["component_size"]) for r in gr.connected_components(vertices, edges).collect()}
    assert got == _components(VERTICES, EDGES)


def test_components_on_ledger(spark, sf0001):
    ledger = normalize_transfers(read_transfers(spark, table_path(sf0001, "transfers")))
    universe = address_universe(ledger)
    edges = gr.edge_list(ledger)
    got = {r["address"]: (r["component"], r["component_size"]) for r in gr.connected_components(universe, edges).collect()}
    want = _components([r[0] for r in universe.collect()], [(r[0], r[1]) for r in edges.select("src", "dst").collect()])
    assert got == want


def test_pagerank_small(graph):
    vertices, edges = graph
    got = {r["address"]: r["score"] for r in gr.pagerank(vertices, edges, tolerance=1e-9).collect()}
    want = _pagerank(VERTICES, EDGES)
    assert sum(got.values()) == pytest.approx(1.0)
    for v in VERTICES:
        assert got[v] == pytest.approx(want[v], rel=1e-3)


def test_hop_distance_small(graph, spark):
    vertices, edges = graph
    sources = spark.createDataFrame([("a",), ("s1",)], "address string")
    got = {r["address"]: r["hops"] for r in gr.hop_distance(edges, sources, 3).collect()}
    assert got == {"a": 0, "b": 1, "c": 2, "d": 3, "s1": 0, "h": 1, "s2": 2, "s3": 2}


def _core_numbers(vertices, edges):
    """Remove the address with the fewest neighbours left, one by one."""
    near = {v: set() for v in vertices}
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    core, k = {}, 0
    while near:
        v = min(near, key=lambda x: len(near[x]))
        k = max(k, len(near[v]))
        core[v] = k
        for other in near.pop(v):
            near[other].discard(v)
    return core


def test_core_numbers(graph, spark):
    vertices, edges = graph
    assert dict(map(tuple, gr.core_numbers(vertices, edges).collect())) == _core_numbers(VERTICES, EDGES)
    rng = random.Random(5)
    names = [f"v{i:02d}" for i in range(60)]
    # A dense middle, a thinner rest and repeated edges.
    pairs = [(rng.choice(names[:15]), rng.choice(names[:20])) for _ in range(150)]
    pairs += [(rng.choice(names), rng.choice(names)) for _ in range(80)] + pairs[:20]
    got = gr.core_numbers(
        spark.createDataFrame([(n,) for n in names], "address string"),
        spark.createDataFrame(pairs, "src string, dst string"),
    )
    assert dict(map(tuple, got.collect())) == _core_numbers(names, pairs)


def test_communities_equal_a_plain_version(spark):
    rng = random.Random(6)
    names = [f"v{i:02d}" for i in range(40)]
    # Made-up groups of ten that mostly deal with each other; the last address deals with nobody.
    pairs = [(names[g + rng.randrange(10)], names[g + rng.randrange(9)]) for g in (0, 10, 20) for _ in range(30)]
    pairs += [(rng.choice(names[:39]), rng.choice(names[:39])) for _ in range(12)]
    near = {v: {v} for v in names}
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    labels = {v: v for v in names}
    for _ in range(3):
        votes = {v: [labels[o] for o in near[v]] for v in names}
        labels = {v: min(set(votes[v]), key=lambda c: (-votes[v].count(c), c)) for v in names}
    members = list(labels.values())
    flagged = names[::7]
    want = {
        v: (c, members.count(c), sum(labels[f] == c for f in flagged)) for v, c in labels.items()
    }

    vertices = spark.createDataFrame([(n,) for n in names], "address string")
    found = gr.communities(vertices, spark.createDataFrame(pairs, "src string, dst string"))
    reported = spark.createDataFrame([(f,) for f in [*flagged, "elsewhere"]], "address string")
    got = gr.with_group_sizes(found, "community", reported)
    assert {r[0]: tuple(r)[1:] for r in got.select("address", "community", "community_size", "flagged_members").collect()} == want


def test_empty_graph(spark):
    none = spark.createDataFrame([], "address string")
    no_edges = spark.createDataFrame([], "src string, dst string")
    assert gr.pagerank(none, no_edges).count() == 0
    assert gr.connected_components(none, no_edges).count() == 0
    assert gr.core_numbers(none, no_edges).count() == 0
    assert gr.communities(none, no_edges).count() == 0
    lone = spark.createDataFrame([("a",)], "address string")
    assert [tuple(r) for r in gr.connected_components(lone, no_edges).collect()] == [("a", "a", 1)]
    assert [tuple(r) for r in gr.core_numbers(lone, no_edges).collect()] == [("a", 0)]


def test_pagerank_leaps_over_slow_rounds(spark, monkeypatch):
    """Addresses that only pay each other would take some 70 rounds to settle."""
    tables = []
    monkeypatch.setattr(gr, "cut_lineage", lambda df: tables.append(1) or cut_lineage(df))
    edges = [("a", "b"), ("b", "a"), ("c", "a"), ("d", "d"), ("e", "f"), ("f", "g"), ("g", "e"), ("h", "c")]
    names = sorted({x for e in edges for x in e} | {"i"})
    got = gr.pagerank(spark.createDataFrame([(x,) for x in names], "address string"), spark.createDataFrame(edges, "src string, dst string"))
    want = _pagerank(names, edges)
    assert {r["address"]: r["score"] for r in got.collect()} == pytest.approx(want, rel=1e-4)
    assert len(tables) < 45


def test_core_numbers_ask_only_where_support_fell(spark, monkeypatch):
    """On a chain the bounds fall from both ends, a step a round."""
    heard = []

    def counted(*args, **kwargs):
        joined = split_hot_join(*args, **kwargs)
        if args[2] == "b":
            heard.append(joined.count())
        return joined

    monkeypatch.setattr(gr, "split_hot_join", counted)
    names = [f"n{i:02d}" for i in range(24)]
    pairs = list(zip(names, names[1:]))
    got = gr.core_numbers(spark.createDataFrame([(x,) for x in names], "address string"), spark.createDataFrame(pairs, "src string, dst string"))
    assert {r["core"] for r in got.collect()} == {1}
    assert sum(heard) < 5 * 2 * len(pairs)
