"""Streaming jobs give the batch result however the input arrives and however often they
are stopped and restarted, and a restart without new input changes nothing."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerlens.operators import ledger as led
from ledgerlens.operators import watchlist as wl
from ledgerlens.sources.tables import read_transfers, read_watchlist, table_path
from ledgerlens.streaming import jobs
from ledgerlens.streaming.changelog import read_batches
from tests.sqlcheck import assert_same_rows
from ledgerlens.plans.common import BASE_WITH_FEATURES

PARTS = 4


def same_rows(a, b) -> bool:
    """Equal as multisets of rows (NULLs compare equal)."""
    return a.count() == b.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def landing(spark, sf001):
    """The export split into files by arrival order, plus a folder they land in one by one."""
    root = tempfile.mkdtemp(prefix="ledgerlens-stream-")
    raw = read_transfers(spark, table_path(sf001, "transfers"))
    order = Window.orderBy("ingested_at", "tx_hash", "sender")
    ranked = raw.withColumn("_part", F.ntile(PARTS).over(order))
    staged = os.path.join(root, "staged")
    for p in range(1, PARTS + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{staged}/{p}")
    return root, raw


def _arrive(root: str, p: int) -> str:
    """Move batch ``p``'s file into the landing folder (files arrive whole)."""
    src = os.path.join(root, "staged", str(p))
    dst = os.path.join(root, "landing")
    os.makedirs(dst, exist_ok=True)
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, name), os.path.join(dst, f"part{p}-{name}"))
    return dst


def test_features_ingest_alerts_and_hours_survive_restarts(spark, sf001, landing):
    root, raw = landing
    out = os.path.join(root, "out")
    hexes = wl.watchlist_hexes(read_watchlist(spark, table_path(sf001, "watchlist")))
    for p in range(1, PARTS + 1):
        source = _arrive(root, p)
        # Each arrival is a fresh run: a new stream object over the same checkpoints.
        stream = jobs.transfer_stream(spark, source, max_files_per_trigger=1)
        jobs.stream_basic_features(stream, f"{out}/features", f"{out}/ck/features")
        jobs.stream_ingest(stream, f"{out}/ledger", f"{out}/quarantine", f"{out}/ck/ingest")
        jobs.stream_watchlist_alerts(stream, hexes, f"{out}/alerts", f"{out}/ck/alerts")
        jobs.stream_hourly_type_counts(stream, f"{out}/hourly", f"{out}/ck/hourly")
    # A restart with nothing new must not change anything.
    stream = jobs.transfer_stream(spark, os.path.join(root, "landing"))
    jobs.stream_basic_features(stream, f"{out}/features", f"{out}/ck/features")
    jobs.stream_ingest(stream, f"{out}/ledger", f"{out}/quarantine", f"{out}/ck/ingest")

    assert_same_rows(
        jobs.current_features(spark, f"{out}/features"),
        BASE_WITH_FEATURES + "SELECT * FROM basic",
        sf001,
    )
    ledger = led.normalize_transfers(raw)
    assert same_rows(read_batches(spark, f"{out}/ledger"), ledger)
    assert same_rows(read_batches(spark, f"{out}/quarantine"), led.unparsed_block_times(raw))
    assert spark.read.parquet(f"{out}/alerts").count() > 0
    hourly = jobs.current_hourly_counts(spark, f"{out}/hourly")
    want = (
        ledger.where(F.col("ts").isNotNull())
        .groupBy(jobs.hour_of("ts").alias("hour_start"), "tx_type")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    got = hourly.select("hour_start", "tx_type", "rows")
    assert same_rows(got, want)


def test_alert_count_matches_rows_touching_reported(spark, sf001, landing):
    root, raw = landing
    out = tempfile.mkdtemp(prefix="ledgerlens-alerts-")
    hexes = wl.watchlist_hexes(read_watchlist(spark, table_path(sf001, "watchlist")))
    stream = jobs.transfer_stream(spark, table_path(sf001, "transfers"))
    jobs.stream_watchlist_alerts(stream, hexes, f"{out}/alerts", f"{out}/ck")
    ledger = led.normalize_transfers(raw)
    keys = [r["address"] for r in hexes.collect()]
    want = ledger.where(F.col("src").isin(keys) | F.col("dst").isin(keys)).count()
    alerts = spark.read.parquet(f"{out}/alerts")
    assert alerts.count() == want
    both = alerts.where(F.col("side") == "both").count()
    assert both == ledger.where(F.col("src").isin(keys) & F.col("dst").isin(keys)).count()


def test_batch_ingest_writes_ledger_and_quarantine(spark, sf0001):
    from ledgerlens.plans.ledger import ingest_transfers

    run = os.path.join(tempfile.mkdtemp(prefix="ledgerlens-ingest-"), "run")
    ledger = ingest_transfers(spark, sf0001, run=run)
    raw = read_transfers(spark, table_path(sf0001, "transfers"))
    assert same_rows(ledger, led.normalize_transfers(raw))
    assert same_rows(read_batches(spark, f"{run}/quarantine"), led.unparsed_block_times(raw))
    # A rerun over the same folder finds no new files and adds nothing.
    again = ingest_transfers(spark, sf0001, run=run)
    assert again.count() == ledger.count()


def test_hourly_counts_take_rows_three_days_late(spark):
    from tests.builders import transfers

    root = tempfile.mkdtemp(prefix="ledgerlens-late-")
    landing = os.path.join(root, "landing")
    day = 86400
    # Made-up rows: the second file brings a row whose block time is three days before the
    # newest block time already seen.
    first = transfers(spark, [dict(t=10 * day, sender="0xa", receiver="0xb", value=1.0),
                              dict(t=10 * day + 60, sender="0xa", receiver="0xb", value=2.0)])
    late = transfers(spark, [dict(t=7 * day, sender="0xc", receiver="0xd", value=5.0)])
    first.coalesce(1).write.parquet(os.path.join(root, "f1"))
    late.coalesce(1).write.parquet(os.path.join(root, "f2"))
    os.makedirs(landing)
    for i, name in enumerate(("f1", "f2")):
        folder = os.path.join(root, name)
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, f), os.path.join(landing, f"{i}-{f}"))
        stream = jobs.transfer_stream(spark, landing, max_files_per_trigger=1)
        jobs.stream_hourly_type_counts(stream, f"{root}/hourly", f"{root}/ck")
    got = {(r["rows"], r["native_value"]) for r in jobs.current_hourly_counts(spark, f"{root}/hourly").collect()}
    assert got == {(2, 3.0), (1, 5.0)}


def test_ingest_refuses_a_file_without_a_declared_column(spark, sf0001):
    from ledgerlens.plans.ledger import ingest_transfers

    folder = tempfile.mkdtemp(prefix="ledgerlens-late column-")
    export = os.path.join(folder, "transfers.parquet")
    rows = spark.read.parquet(f"{sf0001}/transfers.parquet").coalesce(1)
    run = os.path.join(folder, "run")
    rows.write.parquet(export)
    n = ingest_transfers(spark, folder, run=run).count()
    rows.withColumn("fee", F.lit(None).cast("double")).write.mode("append").parquet(export)
    assert ingest_transfers(spark, folder, run=run).count() == 2 * n  # all NULL, but there
    rows.drop("fee").write.mode("append").parquet(export)
    with pytest.raises(Exception, match="missing column 'fee'"):
        ingest_transfers(spark, folder, run=run)
    assert spark.read.parquet(f"{run}/ledger").count() == 2 * n
