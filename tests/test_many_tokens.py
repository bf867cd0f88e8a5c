"""A registry of more than a thousand tokens gives the columns that a small one gives."""

from __future__ import annotations

import pytest

from ledgerlens.operators import features, tokens
from ledgerlens.operators.ledger import normalize_transfers
from tests.builders import tokens as registry_rows
from tests.builders import transfers


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [
        dict(t=i, sender=f"0xA{i % 3}", receiver=f"0xb{i % 4}", coin=f"0xT{i % 5}", value=i + 0.5,
             tx_type="TRC20", receiver_type="contract" if i % 2 else "normal")
        for i in range(60)
    ]
    rows += [dict(sender="0xa1", receiver="0xc", value=3.0), dict(sender="0xd", coin="0xt1", tx_type="TRC20")]
    return normalize_transfers(transfers(spark, rows))


@pytest.mark.parametrize(
    "job",
    [tokens.token_sent_to_contract, tokens.token_sent, tokens.token_received, tokens.token_balances, features.wide_features],
)
def test_many_tokens(spark, ledger, job):
    known = [("0xT0", "NIL"), ("0xt1", "ONE"), ("0xt2", "TWO"), ("0xt3", "TWO")]
    unused = [(f"0xu{i}", f"U{i}") for i in range(997)]
    few = job(ledger, tokens.load_registry(registry_rows(spark, known)))
    many = job(ledger, tokens.load_registry(registry_rows(spark, known + unused)))
    assert [c for c in many.columns if c in few.columns] == few.columns
    assert len(many.columns) == len(few.columns) + 997 * (3 if job is features.wide_features else 1)
    assert sorted(many.select(few.columns).collect()) == sorted(few.collect())
