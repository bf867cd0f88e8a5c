"""Ledger jobs: ingestion, legacy conversion and merge, de-duplication, lookups, filters
and activity reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import activity as act
from ledgerlens.operators import features as feat
from ledgerlens.operators import ledger as led
from ledgerlens.operators import reports
from ledgerlens.plans.common import BASE, LEDGER_CTE, clean_ledger, raw_table, with_ctes
from ledgerlens.sources.sinks import new_run_dir, write_table
from ledgerlens.sources.snapshots import replace_snapshot
from ledgerlens.sources.tables import read_transfers, table_path
from ledgerlens.streaming.changelog import read_batches
from ledgerlens.streaming.jobs import stream_ingest, transfer_stream

# Export files read per ingestion batch; each batch is persisted while it is written twice.
INGEST_FILES_PER_BATCH = 10_000


def ingest_transfers(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Read the raw export with its declared schema, write the clean ledger table and a
    quarantine table of the raw rows whose block time does not parse.

    The files' schema is checked first (footers only). The export is then read once, in
    bounded batches that are each persisted while both tables are written: an incremental
    run of the streaming ingestion that stops when the files are done, so a rerun over the
    same folder picks up only files that arrived since. The tables go under ``run`` (a new
    folder under the output root by default) as ``ledger`` and ``quarantine``.
    """
    run = run or new_run_dir(spark, "ingest_transfers")
    source = table_path(data_dir, "transfers")
    read_transfers(spark, source)
    stream = transfer_stream(spark, source, max_files_per_trigger=INGEST_FILES_PER_BATCH)
    stream_ingest(stream, run + "/ledger", run + "/quarantine", run + "/_checkpoints/ingest")
    return read_batches(spark, run + "/ledger")


def ingest_legacy_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the older 18-column export by name and write it in the ledger layout."""
    run = new_run_dir(spark, "ingest_legacy_transfers")
    legacy = led.normalize_legacy(raw_table(spark, data_dir, "legacy_transfers"))
    return write_table(legacy, run + "/ledger")


def upsert_legacy(spark: SparkSession, table: str, current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Merge legacy rows into the merged ledger table at ``table``; returns the table.

    The table holds every current row plus the legacy rows whose hash the current ones lack.
    Both exports are merged anew and stored as the next snapshot, so new current rows appear
    and a legacy row gives way once the current export has its hash. A rerun with the same
    inputs writes nothing.
    """
    return replace_snapshot(led.merge_legacy(current, legacy), table)


def merge_legacy_ledger(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The current ledger with the older export upserted: each hash from one export only,
    current rows winning; written as the merged ledger table."""
    path = table or new_run_dir(spark, "merge_legacy_ledger") + "/merged"
    current = clean_ledger(spark, data_dir)
    legacy = led.normalize_legacy(raw_table(spark, data_dir, "legacy_transfers"))
    return upsert_legacy(spark, path, current, legacy)


def dedupe_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per group of re-delivered copies with its first arrival, written as a table."""
    deduped = led.dedupe_transfers(raw_table(spark, data_dir, "transfers"))
    return write_table(deduped, new_run_dir(spark, "dedupe_transfers") + "/transfers")


def ledger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the transfer export."""
    return led.ledger_count(raw_table(spark, data_dir, "transfers"))


def tx_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exact transaction type."""
    return led.tx_type_counts(raw_table(spark, data_dir, "transfers"))


def repeated_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashes on more than one row, with their distinct-row count and types."""
    return led.repeated_hashes(raw_table(spark, data_dir, "transfers"))


def preview_transfers(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The earliest ``n`` ledger rows in a stable order."""
    return led.preview(clean_ledger(spark, data_dir), n)


def lookup_transaction(spark: SparkSession, data_dir: str, hashes: list[str] | None = None) -> DataFrame:
    """Every ledger row of the given hashes. Without a list, the hashes the export spells in
    upper case are looked up (as spelled), which also finds their lower-case partner rows."""
    ledger = clean_ledger(spark, data_dir)
    if hashes is not None:
        return led.lookup_transaction(ledger, hashes)
    raw = raw_table(spark, data_dir, "transfers")
    wanted = raw.where(F.col("tx_hash") != F.lower("tx_hash")).select("tx_hash")
    return led.lookup_transaction(ledger, wanted)


def busiest_address(ledger: DataFrame) -> str | None:
    """The address with most legs (ties by address): one row reaches the driver."""
    top = feat.top_active_addresses(feat.total_transactions(ledger), 1).first()
    return None if top is None else top["address"]


def address_history(
    spark: SparkSession, data_dir: str, address: str | None = None, direction: str = "both"
) -> DataFrame:
    """Rows an address sent, received or both. Without an address, the busiest one is used,
    written in upper case to show that case does not matter."""
    ledger = clean_ledger(spark, data_dir)
    if address is None:
        address = (busiest_address(ledger) or "").upper()
    return led.address_history(ledger, address, direction)


def transfers_of_type(
    spark: SparkSession,
    data_dir: str,
    tx_types: tuple[str, ...] = (led.TO_CONTRACT,),
    src_type: str | None = None,
    dst_type: str | None = None,
) -> DataFrame:
    """Ledger rows of given types and, optionally, party kinds."""
    return led.transfers_of_type(clean_ledger(spark, data_dir), tx_types, src_type, dst_type)


def transfers_in_window(
    spark: SparkSession, data_dir: str, start: str = "2022-02-10", end: str = "2022-02-11"
) -> DataFrame:
    """Ledger rows whose block time falls in a half-open UTC window."""
    return led.transfers_in_window(
        clean_ledger(spark, data_dir, (start, end)), start, end
    )


def drop_self_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows not flagged as self-transfers."""
    return led.drop_self_loops(clean_ledger(spark, data_dir))


def daily_type_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows, failures, distinct senders and native value per transaction type."""
    return act.daily_type_volume(clean_ledger(spark, data_dir))


def activity_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity by day, transaction type and kinds of party, with every subtotal."""
    return act.activity_subtotals(clean_ledger(spark, data_dir))


def activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of each address's activity, an hour or more apart."""
    return act.activity_sessions(clean_ledger(spark, data_dir))


def approx_distinct_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counterparties per address."""
    return act.approx_distinct_counterparties(clean_ledger(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate value quantiles per transaction type."""
    return act.approx_value_quantiles(clean_ledger(spark, data_dir))


def approx_daily_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active addresses per day."""
    return act.approx_daily_active_addresses(clean_ledger(spark, data_dir))


def gap_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of the time between each address's native transfers."""
    return act.gap_spread(clean_ledger(spark, data_dir))


def export_reconciliation(
    spark: SparkSession, data_dir: str, start: str = "2022-01-01", end: str = "2022-01-08"
) -> DataFrame:
    """What either export lacks and where they disagree, for transactions of the time that both
    cover."""
    legacy = led.normalize_legacy(raw_table(spark, data_dir, "legacy_transfers"))
    return reports.reconcile_exports(clean_ledger(spark, data_dir), legacy, start, end)


# ------------------------------------------------------------------ expected-result SQL

_LEDGER_ONLY = with_ctes(LEDGER_CTE)

INGEST_TRANSFERS_SQL = _LEDGER_ONLY + "SELECT * FROM ledger"

INGEST_LEGACY_TRANSFERS_SQL = (
    "SELECT id, to_timestamp(epoch_seconds) AS ts, lower(sender) AS src, lower(receiver) AS dst, "
    "lower(coin) AS coin, value, lower(tx_hash) AS tx_hash, gas_used, gas_limit, fee, "
    "sender_type AS src_type, receiver_type AS dst_type, tx_type, is_loop, status "
    "FROM legacy_transfers"
)

MERGE_LEGACY_LEDGER_SQL = _LEDGER_ONLY + (
    "SELECT ts, src, dst, coin, value, tx_hash, tx_type, src_type, dst_type, is_loop, status, "
    "'current' AS origin FROM ledger UNION ALL "
    "SELECT to_timestamp(epoch_seconds), lower(sender), lower(receiver), lower(coin), value, "
    "lower(tx_hash), tx_type, sender_type, receiver_type, is_loop, status, 'legacy' "
    "FROM legacy_transfers WHERE lower(tx_hash) NOT IN (SELECT tx_hash FROM ledger)"
)

_IDENTITY = (
    "block_time, lower(sender) AS sender, lower(receiver) AS receiver, lower(coin) AS coin, "
    "value, lower(tx_hash) AS tx_hash, gas_used, gas_limit, fee, sender_type, receiver_type, "
    "tx_type, is_loop, status"
)

DEDUPE_TRANSFERS_SQL = (
    f"SELECT * EXCLUDE (first_at), first_at AS ingested_at FROM ("
    f"SELECT {_IDENTITY}, min(ingested_at) AS first_at FROM transfers GROUP BY ALL)"
)

LEDGER_COUNT_SQL = "SELECT count(*) AS rows FROM transfers"

TX_TYPE_COUNTS_SQL = "SELECT tx_type, count(*) AS rows FROM transfers GROUP BY tx_type"

REPEATED_HASHES_SQL = (
    f"SELECT tx_hash, count(*) AS rows, count(DISTINCT row_key) AS distinct_rows, "
    f"list_sort(list_distinct(list(tx_type))) AS tx_types FROM ("
    f"SELECT {_IDENTITY}, "
    f"md5(concat_ws('|', block_time, lower(sender), lower(receiver), lower(coin), value, "
    f"lower(tx_hash), gas_used, gas_limit, fee, sender_type, receiver_type, tx_type, is_loop, "
    f"status, "
    f"CAST(block_time IS NULL AS INT) || CAST(receiver IS NULL AS INT) || "
    f"CAST(value IS NULL AS INT) || CAST(sender_type IS NULL AS INT) || "
    f"CAST(receiver_type IS NULL AS INT) || CAST(is_loop IS NULL AS INT) || "
    f"CAST(status IS NULL AS INT) || CAST(gas_used IS NULL AS INT) || "
    f"CAST(gas_limit IS NULL AS INT) || CAST(fee IS NULL AS INT))) AS row_key "
    f"FROM transfers) GROUP BY tx_hash HAVING count(*) >= 2"
)

PREVIEW_TRANSFERS_SQL = _LEDGER_ONLY + (
    "SELECT ts, src, dst, coin, value, tx_hash, tx_type, ingested_at FROM ledger "
    "ORDER BY ts NULLS LAST, tx_hash, src, dst NULLS LAST, value NULLS LAST, ingested_at "
    "LIMIT 20"
)

LOOKUP_TRANSACTION_SQL = _LEDGER_ONLY + (
    "SELECT ts, src, dst, coin, value, tx_hash, tx_type, status, ingested_at FROM ledger "
    "WHERE tx_hash IN (SELECT lower(tx_hash) FROM transfers WHERE tx_hash <> lower(tx_hash))"
)

ADDRESS_HISTORY_SQL = BASE + (
    "SELECT ts, src, dst, coin, value, tx_hash, tx_type, status FROM ledger "
    "WHERE src = (SELECT address FROM legs GROUP BY address ORDER BY count(*) DESC, address "
    "LIMIT 1) OR dst = (SELECT address FROM legs GROUP BY address "
    "ORDER BY count(*) DESC, address LIMIT 1)"
)

_FILTER_COLUMNS = (
    "ts, src, dst, coin, value, tx_hash, src_type, dst_type, tx_type, is_loop, status"
)

TRANSFERS_OF_TYPE_SQL = _LEDGER_ONLY + (
    f"SELECT {_FILTER_COLUMNS} FROM ledger WHERE tx_type IN ('toContract')"
)

TRANSFERS_IN_WINDOW_SQL = _LEDGER_ONLY + (
    f"SELECT {_FILTER_COLUMNS} FROM ledger WHERE ts >= TIMESTAMPTZ '2022-02-10 00:00:00+00' "
    "AND ts < TIMESTAMPTZ '2022-02-11 00:00:00+00'"
)

DROP_SELF_LOOPS_SQL = _LEDGER_ONLY + (
    f"SELECT {_FILTER_COLUMNS} FROM ledger WHERE is_loop IS NOT NULL AND is_loop <> 1"
)

DAILY_TYPE_VOLUME_SQL = _LEDGER_ONLY + (
    "SELECT CAST(timezone('UTC', ts) AS DATE) AS day, tx_type, count(*) AS rows, "
    "count(*) FILTER (WHERE status = 0) AS failed, count(DISTINCT src) AS senders, "
    "CAST(coalesce(sum(CASE WHEN tx_type = 'trx' THEN value END), 0) AS DOUBLE) AS native_value "
    "FROM ledger WHERE ts IS NOT NULL GROUP BY ALL"
)


ACTIVITY_SUBTOTALS_SQL = _LEDGER_ONLY + (
    "SELECT concat_ws(',', CASE WHEN grouping(day) = 0 THEN 'day' END, "
    "CASE WHEN grouping(tx_type) = 0 THEN 'tx_type' END, "
    "CASE WHEN grouping(sender_type) = 0 THEN 'sender_type' END, "
    "CASE WHEN grouping(receiver_type) = 0 THEN 'receiver_type' END) AS level, "
    "day, tx_type, sender_type, receiver_type, count(*) AS rows, "
    "count(*) FILTER (WHERE status = 0) AS failed, count(DISTINCT src) AS senders, "
    "CAST(coalesce(sum(native), 0) AS DOUBLE) AS native_value FROM ("
    "SELECT CAST(timezone('UTC', ts) AS DATE) AS day, tx_type, src_type AS sender_type, "
    "dst_type AS receiver_type, status, src, CASE WHEN tx_type = 'trx' THEN value END AS native "
    "FROM ledger) GROUP BY CUBE (day, tx_type, sender_type, receiver_type)"
)

ACTIVITY_SESSIONS_SQL = BASE + (
    "SELECT address, min(ts) AS started_at, max(ts) AS ended_at, "
    "count(*) FILTER (WHERE is_out) AS sent_count, count(*) FILTER (WHERE NOT is_out) AS received_count "
    "FROM (SELECT *, sum(starts) OVER (PARTITION BY address ORDER BY ts) AS session FROM ("
    "SELECT address, ts, is_out, CASE WHEN epoch(ts) - epoch(lag(ts) OVER (PARTITION BY address ORDER BY ts)) "
    "<= 3600 THEN 0 ELSE 1 END AS starts FROM legs WHERE ts IS NOT NULL)) GROUP BY address, session"
)


def _gap_columns_sql(name: str, side: str) -> str:
    percentiles = ", ".join(
        f"min(gap) FILTER ({side} AND 10 * place >= {tenths} * n) AS {name}_gap_p{tenths}0" for tenths in (5, 9)
    )
    return f"count(*) FILTER ({side}) AS {name}_gaps, {percentiles}"


GAP_SPREAD_SQL = BASE + (
    f"SELECT address, {_gap_columns_sql('sent', 'is_out')}, {_gap_columns_sql('received', 'NOT is_out')} FROM ("
    "SELECT *, row_number() OVER (PARTITION BY address, is_out ORDER BY gap) AS place, "
    "count(*) OVER (PARTITION BY address, is_out) AS n FROM (SELECT address, is_out, "
    "CAST(epoch(ts) - epoch(lag(ts) OVER (PARTITION BY address, is_out ORDER BY ts)) AS BIGINT) AS gap "
    "FROM legs WHERE tx_type = 'trx' AND ts IS NOT NULL) WHERE gap IS NOT NULL) GROUP BY address"
)


def _values_sql(column: str, origin: str) -> str:
    value = f"coalesce(CAST({column} AS VARCHAR), '(null)')"
    return f"list_sort(list(DISTINCT {value}) FILTER (origin = '{origin}'))"


_DIFFERENCES_SQL = ", ".join(
    f"CASE WHEN {_values_sql(c, 'current')} <> {_values_sql(c, 'legacy')} THEN '{c}' END"
    for c in reports.COMPARED_COLUMNS
)

EXPORT_RECONCILIATION_SQL = _LEDGER_ONLY.rstrip("\n") + f""",
both_exports AS (
  SELECT *, 'current' AS origin FROM ledger
  UNION ALL BY NAME SELECT * EXCLUDE (id), 'legacy' AS origin FROM ({INGEST_LEGACY_TRANSFERS_SQL})
)
SELECT tx_hash,
       CASE WHEN count(DISTINCT origin) = 2 THEN 'both' ELSE min(origin) END AS found_in,
       count(*) FILTER (origin = 'current') AS current_rows,
       count(*) FILTER (origin = 'legacy') AS legacy_rows,
       CASE WHEN count(DISTINCT origin) = 2 THEN list_filter([{_DIFFERENCES_SQL}], lambda c: c IS NOT NULL)
            ELSE [] END AS differences
FROM both_exports GROUP BY tx_hash
HAVING bool_or(ts >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2022-01-08 00:00:00+00')"""
