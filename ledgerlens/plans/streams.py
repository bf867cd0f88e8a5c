"""Streaming jobs run over a data directory's transfer export.

Each run gets its own output and checkpoint folders; the underlying functions in
``ledgerlens.streaming.jobs`` take explicit paths, so a deployment points them at a
landing folder and keeps one checkpoint per query across runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import watchlist as wl
from ledgerlens.plans.common import BASE_WITH_FEATURES, LEDGER_CTE, raw_table, with_ctes
from ledgerlens.plans.watchlist import WATCH_BASE
from ledgerlens.sources.sinks import new_run_dir
from ledgerlens.sources.tables import table_path
from ledgerlens.streaming import jobs, late_reports
from ledgerlens.streaming.changelog import read_batches


def _source(data_dir: str) -> str:
    return table_path(data_dir, "transfers")


def stream_ingest_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export into the clean ledger table (and the quarantine), exactly once."""
    run = new_run_dir(spark, "stream_ingest_transfers")
    stream = jobs.transfer_stream(spark, _source(data_dir))
    jobs.stream_ingest(stream, run + "/ledger", run + "/quarantine", run + "/_checkpoints/ingest")
    return read_batches(spark, run + "/ledger")


def stream_basic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the basic feature table from the stream; returns it after the last batch."""
    run = new_run_dir(spark, "stream_basic_features")
    stream = jobs.transfer_stream(spark, _source(data_dir))
    jobs.stream_basic_features(stream, run + "/features", run + "/_checkpoints/features")
    return jobs.current_features(spark, run + "/features")


def stream_watchlist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on every streamed row touching a reported address."""
    run = new_run_dir(spark, "stream_watchlist_alerts")
    hexes = wl.watchlist_hexes(raw_table(spark, data_dir, "watchlist"))
    stream = jobs.transfer_stream(spark, _source(data_dir))
    jobs.stream_watchlist_alerts(stream, hexes, run + "/alerts", run + "/_checkpoints/alerts")
    return spark.read.parquet(run + "/alerts")


def stream_late_report_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on every streamed row with a party that is reported before it or up to 30 days
    after."""
    run = new_run_dir(spark, "stream_late_report_alerts")
    late_reports.stream_late_report_alerts(
        jobs.transfer_stream(spark, _source(data_dir)),
        jobs.report_stream(spark, table_path(data_dir, "watchlist")),
        run + "/alerts",
        run + "/_checkpoints/alerts",
    )
    return spark.read.schema(late_reports.ALERTS).parquet(run + "/alerts")


def stream_hourly_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rows and native value per type from the stream, late rows included."""
    run = new_run_dir(spark, "stream_hourly_type_counts")
    stream = jobs.transfer_stream(spark, _source(data_dir))
    jobs.stream_hourly_type_counts(stream, run + "/hourly", run + "/_checkpoints/hourly")
    return jobs.current_hourly_counts(spark, run + "/hourly")


# ------------------------------------------------------------------ expected-result SQL

STREAM_INGEST_TRANSFERS_SQL = with_ctes(LEDGER_CTE) + "SELECT * FROM ledger"

STREAM_BASIC_FEATURES_SQL = BASE_WITH_FEATURES + "SELECT * FROM basic"

STREAM_WATCHLIST_ALERTS_SQL = WATCH_BASE + (
    "SELECT ts, src, dst, coin, value, tx_hash, tx_type, ingested_at, "
    "CASE WHEN src IN (SELECT address FROM hexes) AND dst IN (SELECT address FROM hexes) "
    "THEN 'both' WHEN src IN (SELECT address FROM hexes) THEN 'sender' ELSE 'receiver' END "
    "AS side FROM ledger WHERE src IN (SELECT address FROM hexes) "
    "OR dst IN (SELECT address FROM hexes)"
)

STREAM_LATE_REPORT_ALERTS_SQL = WATCH_BASE.rstrip("\n") + """,
reports AS (
  SELECT c.hex_address AS address, min(w.reported_at) AS reported_at FROM watchlist w
  JOIN (SELECT DISTINCT address, hex_address FROM converted WHERE hex_address IS NOT NULL) c
    ON c.address = w.address
  WHERE w.reported_at IS NOT NULL GROUP BY c.hex_address
),
parties AS (
  SELECT src AS address, * FROM ledger
  UNION ALL SELECT dst, * FROM ledger WHERE dst IS NOT NULL AND dst <> src
)
SELECT p.address, reported_at, greatest(ingested_at, reported_at) AS alerted_at,
       ts, src, dst, coin, value, tx_hash, tx_type, ingested_at
FROM parties p JOIN reports r ON r.address = p.address
WHERE reported_at <= ingested_at + INTERVAL 30 DAY"""

STREAM_HOURLY_TYPE_COUNTS_SQL = with_ctes(LEDGER_CTE) + (
    "SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, tx_type, "
    "count(*) AS rows, "
    "CAST(coalesce(sum(CASE WHEN tx_type = 'trx' THEN value END), 0) AS DOUBLE) AS native_value "
    "FROM ledger WHERE ts IS NOT NULL GROUP BY ALL"
)
