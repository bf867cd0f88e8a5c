"""Upserting jobs are idempotent: a rerun with the same inputs changes nothing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ledgerlens.plans import ledger as ledger_jobs
from ledgerlens.plans import watchlist as watchlist_jobs
from ledgerlens.sources.snapshots import SNAPSHOT, latest_snapshot_id


def test_watchlist_summary_rerun_writes_nothing(spark, sf001):
    table = os.path.join(tempfile.mkdtemp(prefix="ledgerlens-curated-"), "curated")
    first = sorted(watchlist_jobs.watchlist_summary(spark, sf001, table=table).collect())
    assert latest_snapshot_id(spark, table) == 0
    second = sorted(watchlist_jobs.watchlist_summary(spark, sf001, table=table).collect())
    assert latest_snapshot_id(spark, table) == 0
    assert first == second
    assert spark.read.parquet(table).select(SNAPSHOT).distinct().count() == 1


def test_watchlist_summary_keeps_unreplaced_entries(spark, sf001):
    from ledgerlens.sources.snapshots import upsert_snapshot

    table = os.path.join(tempfile.mkdtemp(prefix="ledgerlens-curated-"), "curated")
    full = watchlist_jobs.watchlist_summary(spark, sf001, table=table)
    one = full.orderBy("hex_address").limit(1).withColumn("reports", F.col("reports") + 1)
    merged = upsert_snapshot(one, table, ["hex_address"])
    assert latest_snapshot_id(spark, table) == 1
    assert merged.count() == full.count()
    assert merged.agg(F.sum("reports")).first()[0] == full.agg(F.sum("reports")).first()[0] + 1


def test_merge_rerun_adds_nothing(spark, sf001):
    table = os.path.join(tempfile.mkdtemp(prefix="ledgerlens-merged-"), "merged")
    first = ledger_jobs.merge_legacy_ledger(spark, sf001, table=table).count()
    second = ledger_jobs.merge_legacy_ledger(spark, sf001, table=table)
    assert second.count() == first
    # Each hash comes from one export only.
    origins = second.groupBy("tx_hash").agg(F.countDistinct("origin").alias("n"))
    assert origins.where("n > 1").count() == 0


def test_merge_follows_the_current_export(spark, tmp_path):
    from tests.builders import transfers

    from ledgerlens.operators.ledger import normalize_transfers

    def ledger(*hashes):
        return normalize_transfers(
            transfers(spark, [dict(sender="0xa", receiver="0xb", value=1.0, tx_hash=h) for h in hashes])
        )

    table = str(tmp_path / "merged")
    legacy = ledger("h1", "h2")
    first = ledger_jobs.upsert_legacy(spark, table, ledger("h3"), legacy)
    assert first.count() == 3
    later = ledger_jobs.upsert_legacy(spark, table, ledger("h3", "h4", "h1"), legacy)
    assert {(r.tx_hash, r.origin) for r in later.collect()} == {
        ("h1", "current"), ("h2", "legacy"), ("h3", "current"), ("h4", "current")
    }
    assert latest_snapshot_id(spark, table) == 1


def test_mean_of_equal_values_stays_between_them(spark):
    from tests.builders import transfers

    from ledgerlens.operators.features import received_value_stats
    from ledgerlens.operators.ledger import normalize_transfers

    rows = transfers(spark, [dict(sender="0xa", receiver="0xb", value=0.1)] * 3)
    stats = received_value_stats(normalize_transfers(rows)).where("address = '0xb'").first()
    assert stats.received_min == stats.received_avg == stats.received_max == 0.1
