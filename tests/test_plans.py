"""Physical plan checks: one scan and one shuffle for the per-address tables, column
pruning at the scan, and no Python evaluation anywhere in the hot path."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import features as feat
from ledgerlens.operators import tokens as tok
from ledgerlens.operators import watchlist as wl
from ledgerlens.operators.ledger import normalize_transfers
from ledgerlens.operators.skew import BROADCAST_ROWS_CONF, ROWS_PER_TASK_CONF, heavy_values
from ledgerlens.plans import features as feature_jobs
from ledgerlens.plans import labels as label_jobs
from ledgerlens.plans import ledger as ledger_jobs
from ledgerlens.sources.tables import read_tokens, read_transfers, table_path


def _plan(df) -> str:
    df.sparkSession.catalog.clearCache()
    return df._jdf.queryExecution().executedPlan().toString()


def test_basic_features_one_scan_one_shuffle(spark, sf001):
    ledger = normalize_transfers(read_transfers(spark, table_path(sf001, "transfers")))
    plan = _plan(feat.basic_features(ledger))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("FileScan parquet") == 1
    assert "Python" not in plan
    assert "ingested_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_wide_features_one_shuffle(spark, sf001):
    ledger = normalize_transfers(read_transfers(spark, table_path(sf001, "transfers")))
    registry = tok.load_registry(read_tokens(spark, table_path(sf001, "tokens")))
    df = feat.wide_features(ledger, registry)
    assert len(df.columns) == 85
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning") == 1 and "Python" not in plan


def test_time_filter_reaches_scan_columns(spark, sf001):
    ledger = normalize_transfers(read_transfers(spark, table_path(sf001, "transfers")))
    plan = _plan(feat.contracts_created(ledger))
    assert "PushedFilters: [IsNotNull(tx_type), EqualTo(tx_type,createContract)]" in plan


@pytest.mark.parametrize(
    "job",
    [
        lambda spark, d: ledger_jobs.transfers_in_window(spark, d, "2022-01-03", "2022-01-04"),
        lambda spark, d: feature_jobs.window_basic_features(spark, d, "2022-01-03", "2022-01-04"),
        label_jobs.period_overlap,
    ],
    ids=["transfers_in_window", "window_basic_features", "period_overlap"],
)
def test_time_windows_reach_the_scan(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    pushed = plan.split("PushedFilters:")[1].split("ReadSchema")[0]
    assert "GreaterThanOrEqual(block_time,2022/01/0" in pushed
    assert plan.count("FileScan parquet") == 1


@pytest.mark.parametrize("job", [label_jobs.overlap_features, label_jobs.flagged_features])
def test_one_ledger_scan(spark, sf0001, job):
    assert _plan(job(spark, sf0001)).count("FileScan parquet") == 1


@pytest.mark.parametrize("job", [wl.watchlist_transactions, wl.flagged_counterparty_exposure])
def test_large_watchlist_reads_the_ledger_once_after_counting(spark, sf0001, job):
    ledger = normalize_transfers(read_transfers(spark, table_path(sf0001, "transfers")))
    hexes = ledger.select(F.col("src").alias("address")).distinct().limit(50).checkpoint()
    spark.conf.set(BROADCAST_ROWS_CONF, "0")
    try:
        assert _plan(job(ledger, hexes)).count("FileScan parquet") == 1
    finally:
        spark.conf.unset(BROADCAST_ROWS_CONF)


def test_every_heavy_key_is_found(spark):
    rows = spark.range(6000).select((F.col("id") % 1500).alias("k")).unionByName(
        spark.range(100_000, 100_500).select(F.col("id").alias("k"))
    )
    spark.conf.set(ROWS_PER_TASK_CONF, "3")
    try:
        assert heavy_values(rows, "k", "key").count() == 1500
    finally:
        spark.conf.unset(ROWS_PER_TASK_CONF)
