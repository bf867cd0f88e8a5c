"""Prices, daily partial results and pass-through pairs on small made-up ledgers: what the given
tables don't show, such as the edges of bins."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import flows, partials, prices, triangles
from ledgerlens.operators.features import window_basic_features
from ledgerlens.operators.ledger import normalize_transfers
from tests.builders import START, transfers

DAY = 86400


def test_latest_price_is_that_of_a_plain_search(spark):
    rng = random.Random(4)
    quotes = {(rng.choice("ab"), rng.randrange(0, 40 * 3600, 600)): rng.random() for _ in range(60)}
    rows = [dict(t=rng.randrange(0, 60 * 3600, 300), sender="x", coin=rng.choice("aabc"), value=2.0) for _ in range(400)]
    rows += [dict(sender="x", coin="a", value=1.0, block_time="soon"), dict(t=50 * 3600, sender="x", coin="b")]
    ledger = normalize_transfers(transfers(spark, rows)).select("ts", "coin", "value")
    listed = spark.createDataFrame([(c, t, p) for (c, t), p in quotes.items()], "coin string, t long, price double")
    start = int(START.timestamp())
    listed = listed.select("coin", F.timestamp_seconds(F.col("t") + start).alias("priced_at"), "price")
    got = prices.value_transfers(ledger, listed).withColumn("t", F.unix_seconds("ts") - start)
    got = got.withColumn("at", F.unix_seconds("priced_at") - start).select("coin", "t", "value", "price", "at", "worth")
    want = []
    for row in rows:
        t = None if "block_time" in row else row["t"]
        known = [at for c, at in quotes if c == row["coin"] and t is not None and at <= t]
        price = quotes[row["coin"], max(known)] if known else None
        worth = None if price is None or row.get("value") is None else price * row["value"]
        want.append((row["coin"], t, row.get("value"), price, max(known) if known else None, worth))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


@pytest.fixture(scope="module")
def ledger(spark):
    rng = random.Random(8)
    kinds = ["trx", "trx", "toContract", "createContract", "TRC20"]
    rows = []
    for _ in range(600):
        kind = rng.choice(kinds)
        rows.append(
            dict(t=rng.randrange(0, 70 * DAY, 1800), sender=rng.choice("abcdef"), tx_type=kind,
                 receiver=None if kind == "createContract" else rng.choice("abcdef"),
                 value=rng.choice([None, 0.1, 0.1, 7.5]))
        )
    return normalize_transfers(transfers(spark, rows)).cache()


def as_rounded(frame):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in frame.collect())


def test_partials_give_any_window_of_days(ledger):
    # Made-up late rows: those of odd values arrive after the first partial results were stored.
    late = F.coalesce(F.col("value") > 1, F.lit(False))
    stored = partials.daily_partials(ledger.where(~late)).unionByName(partials.daily_partials(ledger.where(late)))
    for start, end in [("2022-01-01", "2022-02-15"), ("2022-01-05", "2022-01-06"), ("2023-01-01", "2023-02-01")]:
        got = partials.features_between(stored, start, end)
        want = window_basic_features(ledger, start, end)
        assert got.columns == want.columns
        assert as_rounded(got) == as_rounded(want)
    with pytest.raises(ValueError):
        partials.features_between(stored, "2022-01-01 12:00", "2022-01-02")


def test_each_row_counts_for_four_mondays(ledger):
    weekly = partials.weekly_features(partials.daily_partials(ledger))
    assert weekly.agg(F.sum("sent_count")).first()[0] == 4 * ledger.count()
    assert {d.weekday() for (d,) in weekly.select("as_of").distinct().collect()} == {0}


def test_no_pair_is_lost_at_the_edges_of_bins(spark):
    rng = random.Random(2)
    amounts = [100.0, 95.0, 0.95 * 95.0, 94.99, 100.01, 1e-6, 0.95e-6, 1e12]
    rows = [
        dict(t=rng.choice([0, 1, 3599, 3600, 3601, 7199, 7200, 7201]), sender=rng.choice("abc"),
             receiver=rng.choice("abc"), coin=rng.choice(["trx", "k"]), value=rng.choice(amounts))
        for _ in range(500)
    ]
    rows += rows[:50] + [dict(sender="a", receiver="b", value=1.0, block_time=None)]
    moves = {
        (r["t"], r["sender"], r["receiver"], r["coin"], r["value"], f"{i:064x}")
        for i, r in enumerate(rows) if r.get("block_time", 1) and r["sender"] != r["receiver"]
    }
    want = sorted(
        (r[5], s[5]) for r in moves for s in moves
        if r[2] == s[1] and r[3] == s[3] and 0 <= s[0] - r[0] <= 3600 and 0.95 * r[4] <= s[4] <= r[4]
    )
    got = flows.pass_through_pairs(normalize_transfers(transfers(spark, rows)))
    assert sorted(map(tuple, got.select("received_hash", "sent_hash").collect())) == want


@pytest.mark.parametrize("at_once, per_cell", [(250_000, 5_000_000), (5, 40)])
def test_rings_are_those_of_a_plain_search(spark, monkeypatch, at_once, per_cell):
    monkeypatch.setattr(triangles, "PAIRS_AT_ONCE", at_once)
    monkeypatch.setattr(triangles, "EDGES_PER_CELL", per_cell)
    rng = random.Random(5)
    names = [f"{i:02x}" for i in range(30)]
    rows = [
        dict(sender=rng.choice(names), receiver=rng.choice(names[: rng.choice([4, 30])] + [None]),
             tx_type=rng.choice(["trx", "trx", "TRC20"]), value=rng.choice([None, 0.5, 2.0, 8.0]))
        for _ in range(500)
    ]
    sent = {}
    for r in rows:
        if r["receiver"] not in (None, r["sender"]):
            way = r["sender"], r["receiver"]
            sent[way] = sent.get(way, 0.0) + ((r["value"] or 0.0) if r["tx_type"] == "trx" else 0.0)
    want = sorted(
        (a, b, c, min(sent[a, b], sent[b, c], sent[c, a]))
        for a, b in sent for c in names if a < min(b, c) and (b, c) in sent and (c, a) in sent
    )
    got = flows.circular_transfers(normalize_transfers(transfers(spark, rows)))
    assert want and sorted(map(tuple, got.collect())) == want


def test_no_rings_without_transfers(spark):
    assert flows.circular_transfers(normalize_transfers(transfers(spark, []))).collect() == []


def test_pairs_of_partners_are_not_shuffled(ledger):
    plan = flows.circular_transfers(ledger)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange") == 1
