"""Reports on small made-up tables whose results can be worked out by hand."""

from __future__ import annotations

import random

import pytest

from ledgerlens.operators import reports
from ledgerlens.operators.ledger import normalize_transfers
from tests.builders import transfers


def test_feature_report(spark):
    schema = "address string, x double, y long"
    features = spark.createDataFrame([("a", 3.0, 0), ("b", 1.0, 0), ("c", 2.0, 0), ("d", 0.0, 5)], schema)
    flagged = spark.createDataFrame([("a",), ("b",)], "address string")
    later = spark.createDataFrame([("a", 3.0000001, 7), ("b", 0.5, 7)], schema)
    got = {r[0]: tuple(r)[1:] for r in reports.feature_report(features, flagged, features, later, ["x", "y"]).collect()}
    # x: 3 beats 2 and 0, 1 beats 0; y: both tie with c and lose to d.
    assert got == {"x": (0.75, 0.25, 0.25), "y": (0.25, 1.0, 0.75)}
    nothing = features.limit(0)
    got = reports.feature_report(nothing, flagged, nothing, later, ["x", "y"])
    assert sorted(map(tuple, got.collect())) == [("x", None, None, None), ("y", None, None, None)]


def test_exports_that_disagree(spark):
    def export(rows):
        return normalize_transfers(transfers(spark, rows))

    both = dict(t=10, sender="A", receiver="b", value=1.0)
    current = export([
        dict(both, tx_hash="SAME"), dict(both, tx_hash="same"), dict(both, tx_hash="other"),
        dict(both, tx_hash="new"), dict(both, tx_hash="late", t=10 * 86400),
    ])
    older = export([
        dict(both, tx_hash="same"), dict(both, tx_hash="other", value=None, status=0),
        dict(both, tx_hash="gone"), dict(both, tx_hash="other"), dict(both, tx_hash="late", t=11 * 86400),
    ])
    got = reports.reconcile_exports(current, older, "2022-01-01", "2022-01-08").collect()
    assert sorted(map(tuple, got)) == [
        ("gone", "legacy", 0, 1, []),
        ("new", "current", 1, 0, []),
        ("other", "both", 1, 2, ["status", "value"]),
        ("same", "both", 2, 1, []),
    ]
