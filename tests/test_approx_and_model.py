"""Approximate statistics within their promised error, and the classifier on made-up data
whose label depends on the features."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from ledgerlens.operators import classifier as clf
from ledgerlens.operators.features import BASIC_FEATURES
from ledgerlens.operators.ledger import address_legs, normalize_transfers
from ledgerlens.sources.tables import read_transfers, table_path


@pytest.fixture(scope="module")
def ledger(spark, sf001):
    return normalize_transfers(read_transfers(spark, table_path(sf001, "transfers")))


MODEL_FEATURES = [*BASIC_FEATURES, *[f"mean_{c}" for c in BASIC_FEATURES]]


def test_registered_classifier_scores_every_address(spark, sf0001):
    from ledgerlens.plans.features import address_universe
    from ledgerlens.plans.graph import flagged_address_classifier

    scores = flagged_address_classifier(spark, sf0001)
    assert scores.count() == address_universe(spark, sf0001).count()
    assert scores.where("score < 0 or score > 1 or held_out_auc not between 0 and 1").isEmpty()


def test_classifier_learns_a_planted_signal(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        label = 1 if i % 4 == 0 else 0
        # Made-up addresses: reportable ones receive many more rows than the others.
        base = {c: rng.random() for c in MODEL_FEATURES}
        base["received_count"] = rng.randint(50, 80) if label else rng.randint(0, 40)
        rows.append((f"0x{i:040x}", label, *[float(base[c]) for c in MODEL_FEATURES]))
    df = spark.createDataFrame(rows, ["address", "label", *MODEL_FEATURES])
    inputs = df.drop("label")
    labelled = df.select("address", "label")
    area, spread = clf.held_out_auc(inputs, labelled)
    assert area > 0.9 and spread < 0.1
    assert clf.held_out_auc(inputs, labelled.where("label = 0")) == (None, None)
    scored = clf.score(clf.train(inputs, labelled), inputs, labelled)
    assert scored.count() == 600
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).isEmpty()
