"""Laws the jobs must keep whatever the input's letter case, row order or partitioning,
and the skew-splitting join path forced on small data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import features as feat
from ledgerlens.operators import graph as gr
from ledgerlens.operators import labels as lab
from ledgerlens.operators import watchlist as wl
from ledgerlens.operators.ledger import normalize_transfers
from ledgerlens.operators.skew import (
    BROADCAST_ROWS_CONF,
    ROWS_PER_TASK_CONF,
    split_hot_join,
)
from ledgerlens.sources.tables import read_transfers, read_watchlist, table_path


def same_rows(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return read_transfers(spark, table_path(sf001, "transfers"))


def test_case_of_addresses_does_not_matter(raw):
    shouted = raw.withColumns({c: F.upper(c) for c in ("sender", "receiver", "coin", "tx_hash")})
    a = feat.basic_features(normalize_transfers(raw))
    b = feat.basic_features(normalize_transfers(shouted))
    assert same_rows(a, b)


def test_partitioning_does_not_matter(raw):
    a = feat.time_features(normalize_transfers(raw))
    b = feat.time_features(normalize_transfers(raw.repartition(13, "tx_hash")))
    assert same_rows(a, b)


def test_totals_add_up(raw):
    f = feat.basic_features(normalize_transfers(raw))
    assert f.where(F.col("total_transactions") != F.col("received_count") + F.col("sent_count")).isEmpty()
    assert f.where((F.col("sent_min") > F.col("sent_avg")) | (F.col("sent_avg") > F.col("sent_max"))).isEmpty()


def test_flagged_and_unflagged_partition_features(spark, sf001, raw):
    ledger = normalize_transfers(raw)
    f = feat.basic_features(ledger)
    hexes = wl.watchlist_hexes(read_watchlist(spark, table_path(sf001, "watchlist")))
    active = wl.active_watchlist(wl.match_watchlist(ledger, hexes))
    flagged, unflagged = lab.flagged_features(f, active), lab.unflagged_features(f, active)
    assert same_rows(flagged.unionByName(unflagged), f)
    assert flagged.count() == active.count()


def test_sample_independent_of_partitioning(raw):
    f = feat.basic_features(normalize_transfers(raw))
    a = lab.seeded_smallest(f, 700)
    b = lab.seeded_smallest(f.repartition(17), 700)
    assert a.count() == 700 and same_rows(a, b)
    everything = lab.seeded_smallest(f, 10**9)
    assert same_rows(everything, f)


def test_sample_is_the_smallest_hashes(raw):
    f = feat.basic_features(normalize_transfers(raw))
    k = 321
    got = {r["address"] for r in lab.seeded_smallest(f, k).collect()}
    brute = sorted(
        ((r["h"], r["address"]) for r in f.select("address", F.md5(F.concat(F.lit("114514"), "address")).alias("h")).collect())
    )[:k]
    assert got == {a for _, a in brute}


@pytest.fixture()
def forced_split(spark):
    """Make every join take the salted path: nothing fits a broadcast, and a hot key of more
    than four rows is spread over several salts."""
    spark.conf.set(BROADCAST_ROWS_CONF, "0")
    spark.conf.set(ROWS_PER_TASK_CONF, "4")
    yield
    for conf in (BROADCAST_ROWS_CONF, ROWS_PER_TASK_CONF):
        spark.conf.unset(conf)


def test_split_join_equals_plain_join(spark, forced_split):
    big = spark.createDataFrame(
        [("hot", i) for i in range(50)] + [(f"k{i % 7}", i) for i in range(40)] + [("none", 1)],
        "k string, v int",
    )
    small = spark.createDataFrame([("hot", 1.0), ("k1", 2.0), ("k2", 3.0), ("k9", 4.0)], "key string, w double")
    got = split_hot_join(big, small, "k", "key")
    want = big.join(small, big.k == small.key).drop("key")
    assert same_rows(got, want)
    semi = split_hot_join(big, small, "k", "key", how="left_semi")
    assert same_rows(semi, big.join(small, big.k == small.key, "left_semi"))
    anti = split_hot_join(big, small, "k", "key", how="left_anti")
    assert same_rows(anti, big.join(small, big.k == small.key, "left_anti"))


def test_neighbor_means_same_with_split(spark, raw, forced_split):
    ledger = normalize_transfers(raw)
    f = feat.basic_features(ledger).cache()
    edges = gr.edge_list(ledger).cache()
    split = gr.neighbor_means(f, edges, ["total_transactions", "sent_total"], hot=gr.hot_vertices(f, "total_transactions"))
    spark.conf.unset(BROADCAST_ROWS_CONF)
    plain = gr.neighbor_means(f, edges, ["total_transactions", "sent_total"])
    try:
        means = {r["address"]: r[1:] for r in plain.collect()}
        got = {r["address"]: r[1:] for r in split.collect()}
        assert got.keys() == means.keys()
        # Sums of doubles differ in their last digits with the order of the addends.
        assert all(got[a] == pytest.approx(means[a], rel=1e-12) for a in means)
    finally:
        f.unpersist()
        edges.unpersist()


def test_graph_jobs_same_with_split(spark, forced_split):
    from tests.test_graph import EDGES, VERTICES, _components

    edges = spark.createDataFrame(EDGES, "src string, dst string")
    vertices = spark.createDataFrame([(v,) for v in VERTICES], "address string")
    got = {r["address"]: (r["component"], r["component_size"]) for r in gr.connected_components(vertices, edges).collect()}
    assert got == _components(VERTICES, EDGES)
    sources = spark.createDataFrame([("a",), ("s1",)], "address string")
    hops = {r["address"]: r["hops"] for r in gr.hop_distance(edges, sources, 3).collect()}
    assert hops == {"a": 0, "b": 1, "c": 2, "d": 3, "s1": 0, "h": 1, "s2": 2, "s3": 2}
    scores = {r["address"]: r["score"] for r in gr.pagerank(vertices, edges, tolerance=1e-9).collect()}
    assert sum(scores.values()) == pytest.approx(1.0)
