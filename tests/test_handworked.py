"""A ten-row ledger whose features were worked out by hand.

``0xd`` is a contract, ``0x01`` is a registered token (USDT) and ``0x99`` is not registered.
Times are seconds from 2022-01-01 00:00:00 UTC. All addresses are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import features as feat
from ledgerlens.operators import graph as gr
from ledgerlens.operators import tokens as tok
from ledgerlens.operators.ledger import normalize_transfers
from tests.builders import tokens, transfers

ROWS = [
    dict(t=0, sender="0xa", receiver="0xb", value=10.0),
    dict(t=10, sender="0xA", receiver="0xB", value=30.0),
    dict(t=25, sender="0xa", receiver="0xc", value=5.0, status=0),
    dict(t=100, sender="0xb", receiver="0xa", value=8.0),
    dict(t=200, sender="0xa", receiver="0xa", value=1.0, is_loop=1),
    dict(t=300, sender="0xa", receiver="0xd", value=4.0, receiver_type="contract", tx_type="toContract"),
    dict(t=400, sender="0xb", receiver=None, value=0.0, tx_type="createContract"),
    dict(t=500, sender="0xa", receiver="0xd", coin="0x01", value=100.0, receiver_type="contract", tx_type="TRC20"),
    dict(t=90507, sender="0xd", receiver="0xa", coin="0x01", value=40.0, sender_type="contract", tx_type="TRC20"),
    dict(t=90600, sender="0xa", receiver="0xb", coin="0x99", value=7.0, tx_type="TRC20"),
]

# Expected values per address, in the order 0xa, 0xb, 0xc, 0xd.
EXPECTED = {
    "total_transactions": [10, 5, 1, 3],
    "received_count": [3, 3, 1, 2],
    "sent_count": [7, 2, 0, 1],
    "contracts_created": [0, 1, 0, 0],
    "received_min": [1, 10, 5, 0],
    "received_max": [8, 30, 5, 0],
    "received_avg": [4.5, 20, 5, 0],
    "received_total": [9, 40, 5, 0],
    "sent_min": [1, 8, 0, 0],
    "sent_max": [30, 8, 0, 0],
    "sent_avg": [11.5, 8, 0, 0],
    "sent_total": [46, 8, 0, 0],
    "to_contract_min": [4, 0, 0, 0],
    "to_contract_total": [4, 0, 0, 0],
    "sent_gap_s": [66, 0, 0, 0],
    "received_gap_s": [100, 10, 0, 0],
    "active_span_s": [200, 100, 0, 0],
    "token_sent_gap_s": [90100, 0, 0, 0],
    "token_received_gap_s": [0, 0, 0, 0],
    "token_contract_gap_s": [90007, 0, 0, 0],
    "usdt_sent_to_contract": [100, 0, 0, 0],
    "usdt_sent": [100, 0, 0, 40],
    "usdt_received": [40, 0, 0, 100],
    "in_degree": [3, 3, 1, 2],
    "out_degree": [7, 2, 0, 1],
}
ADDRESSES = ["0xa", "0xb", "0xc", "0xd"]


@pytest.fixture(scope="module")
def ledger(spark):
    return normalize_transfers(transfers(spark, ROWS))


@pytest.fixture(scope="module")
def wide(spark, ledger):
    registry = tok.load_registry(tokens(spark, [("0x01", "USDT")]))
    rows = feat.wide_features(ledger, registry).collect()
    return {r["address"]: r for r in rows}


def test_every_address_once(wide):
    assert sorted(wide) == ADDRESSES


@pytest.mark.parametrize("column", sorted(EXPECTED))
def test_wide_table_column(wide, column):
    got = [wide[a][column] for a in ADDRESSES]
    assert got == pytest.approx(EXPECTED[column])


def test_distinct_peers(ledger):
    senders = {r["address"]: r["distinct_senders"] for r in feat.distinct_senders(ledger).collect()}
    receivers = {r["address"]: r["distinct_receivers"] for r in feat.distinct_receivers(ledger).collect()}
    assert senders == {"0xa": 3, "0xb": 1, "0xc": 1, "0xd": 1}
    assert receivers == {"0xa": 4, "0xb": 1, "0xd": 1}


def test_neighbour_mean_counts_every_message(ledger):
    features = feat.basic_features(ledger)
    means = gr.neighbor_means(features, gr.edge_list(ledger), ["total_transactions"])
    got = {r["address"]: r["mean_total_transactions"] for r in means.collect()}
    # 37 / 7 messages for 0xa: a two-way pair sends twice and the self-loop twice.
    assert got == pytest.approx({"0xa": 37 / 7, "0xb": 10.0, "0xc": 10.0, "0xd": 10.0})


def test_basic_equals_wide_prefix(ledger, wide):
    basic = {r["address"]: r for r in feat.basic_features(ledger).collect()}
    for a in ADDRESSES:
        for c in feat.BASIC_FEATURES:
            assert basic[a][c] == pytest.approx(wide[a][c])


def test_time_features_single_jobs_agree(ledger):
    combined = {r["address"]: r for r in feat.time_features(ledger).collect()}
    single = {r["address"]: r["sent_gap_s"] for r in feat.sent_gap(ledger).collect()}
    for a, v in single.items():
        assert combined[a]["sent_gap_s"] == v
    assert set(single) == {"0xa", "0xb"}
    assert feat.active_span(ledger).where(F.col("address") == "0xc").first()["active_span_s"] == 0


def test_assembled_single_features_equal_one_grouping(ledger):
    from ledgerlens.operators.ledger import address_universe

    assembled = feat.assemble_features(
        address_universe(ledger),
        feat.total_transactions(ledger),
        feat.received_count(ledger),
        feat.sent_count(ledger),
        feat.contracts_created(ledger),
        feat.received_value_stats(ledger),
        feat.sent_value_stats(ledger),
        feat.contract_value_stats(ledger),
    ).select("address", *feat.BASIC_FEATURES)
    one = feat.basic_features(ledger)
    assert sorted(map(tuple, assembled.collect())) == sorted(map(tuple, one.collect()))


def test_token_filters(spark, ledger):
    registry = tok.load_registry(tokens(spark, [("0x01", "USDT")]))
    assert tok.filter_tokens(ledger, registry).count() == 2
    coins = sorted(r["coin"] for r in tok.map_token_symbols(ledger, registry).collect())
    assert coins.count("USDT") == 2 and "0x99" in coins


def test_two_symbols_on_one_contract_both_get_its_transfers(spark, ledger):
    entries = tokens(spark, [("0x01", "ONE"), ("0X01", "TWO"), ("0xcd", "THREE")])
    sent = tok.token_sent(ledger, tok.load_registry(entries))
    assert sent.columns == ["address", "one_sent", "two_sent", "three_sent"]
    totals = sent.agg(F.sum("one_sent"), F.sum("two_sent"), F.sum("three_sent")).first()
    assert totals[0] == totals[1] > 0 and totals[2] == 0
    rows = tok.registered_token_transfers(ledger, tok.registry_symbols(entries))
    assert sorted(r["symbol"] for r in rows.collect()) == ["ONE", "ONE", "TWO", "TWO"]


def test_registry_of_any_size_for_row_outputs(spark, ledger):
    many = [("0x01", "USDT")] + [(f"0xf{i:05d}", f"T{i}") for i in range(1500)]
    symbols = tok.registry_symbols(tokens(spark, many))
    assert tok.registered_token_transfers(ledger, symbols).count() == 2
    assert {r["symbol"] for r in tok.token_daily_volume(ledger, symbols).collect()} == {"USDT"}
    unknown = {r["coin"] for r in tok.unregistered_token_activity(ledger, symbols).collect()}
    assert "0x99" in unknown and "0x01" not in unknown


def test_other_chain_type_names(spark, ledger):
    from ledgerlens.operators.ledger import Chain

    # The same made-up rows as an export that spells its types the Ethereum way.
    renamed = [
        {**r, "tx_type": {"trx": "ETH", "TRC20": "ERC20"}.get(r.get("tx_type", "trx"), r.get("tx_type", "trx"))}
        for r in ROWS
    ]
    other = normalize_transfers(transfers(spark, renamed))
    chain = Chain(native="ETH", token="ERC20")
    registry = tok.load_registry(tokens(spark, [("0x01", "USDT")]))
    mine = feat.wide_features(ledger, registry)
    theirs = feat.wide_features(other, registry, chain)
    assert sorted(map(tuple, mine.collect())) == sorted(map(tuple, theirs.collect()))
    default_on_other = {r["address"]: r["sent_total"] for r in feat.basic_features(other).collect()}
    assert default_on_other["0xa"] == 0  # no 'trx' rows under the default names


def test_generic_preview_and_edge_ids(spark, ledger):
    from ledgerlens.operators.ledger import preview

    top = preview(feat.total_transactions(ledger), 2, ["total_transactions"])
    assert [r["address"] for r in top.collect()] == ["0xc", "0xd"]
    ids = {(r["src"], r["dst"]): r["edge_id"] for r in gr.edge_list(ledger).collect()}
    import hashlib

    assert ids[("0xa", "0xb")] == hashlib.md5(b"0xa>0xb").hexdigest()
