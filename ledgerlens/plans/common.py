"""Shared inputs of the end-to-end jobs, and the SQL stating the results they must give.

Each job takes ``(spark, data_dir)``: ``data_dir`` holds one Parquet export per table
(``transfers``, ``legacy_transfers``, ``watchlist``, ``tokens``). The SQL constants restate
what a job returns in plain, independent SQL (DuckDB dialect, over views named after those
tables); tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.ledger import normalize_transfers, raw_rows_within
from ledgerlens.sources.tables import load


def raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw export, read with its declared schema."""
    return load(spark, data_dir, name)


def clean_ledger(spark: SparkSession, data_dir: str, *periods: tuple) -> DataFrame:
    """The transfer export as a clean ledger (case folded, block time parsed as UTC). With
    periods, files and row groups that hold nothing of them are skipped."""
    raw = load(spark, data_dir, "transfers")
    return normalize_transfers(raw_rows_within(raw, *periods) if periods else raw)


# The clean ledger: case folded, block time parsed only when it is exactly the export form.
LEDGER_CTE = r"""
ledger AS (
  SELECT CASE WHEN regexp_full_match(block_time, '\d{4}/\d{2}/\d{2}, \d{2}:\d{2}:\d{2}')
              THEN try_strptime(block_time || ' +0000', '%Y/%m/%d, %H:%M:%S %z') END AS ts,
         lower(sender) AS src, lower(receiver) AS dst, lower(coin) AS coin, value,
         lower(tx_hash) AS tx_hash, gas_used, gas_limit, fee,
         sender_type AS src_type, receiver_type AS dst_type, tx_type, is_loop, status,
         ingested_at
  FROM transfers
)"""

# Legs: one per party per row, written as a plain UNION ALL of the two sides.
LEGS_CTE = r"""
legs AS (
  SELECT src AS address, dst AS peer, true AS is_out, src_type AS own_type,
         dst_type AS peer_type, ts, tx_type, coin, value, tx_hash
  FROM ledger
  UNION ALL
  SELECT dst, src, false, dst_type, src_type, ts, tx_type, coin, value, tx_hash
  FROM ledger WHERE dst IS NOT NULL
)"""

# Every address at either end.
UNIVERSE_CTE = r"""
universe AS (
  SELECT src AS address FROM ledger
  UNION
  SELECT dst FROM ledger WHERE dst IS NOT NULL
)"""

# The sixteen basic features, from separate aggregates left-joined onto the universe.
BASIC_FEATURES_CTE = r"""
f_total AS (SELECT address, count(*) AS n FROM legs GROUP BY address),
f_recv AS (SELECT dst AS address, count(*) AS n FROM ledger WHERE dst IS NOT NULL GROUP BY dst),
f_sent AS (SELECT src AS address, count(*) AS n FROM ledger GROUP BY src),
f_created AS (SELECT src AS address, count(*) AS n FROM ledger
              WHERE tx_type = 'createContract' GROUP BY src),
f_rv AS (SELECT dst AS address, min(value) AS mn, max(value) AS mx, avg(value) AS av,
                sum(value) AS tot
         FROM ledger WHERE tx_type = 'trx' AND dst IS NOT NULL GROUP BY dst),
f_sv AS (SELECT src AS address, min(value) AS mn, max(value) AS mx, avg(value) AS av,
                sum(value) AS tot
         FROM ledger WHERE tx_type = 'trx' GROUP BY src),
f_cv AS (SELECT src AS address, min(value) AS mn, max(value) AS mx, avg(value) AS av,
                sum(value) AS tot
         FROM ledger WHERE tx_type = 'toContract' GROUP BY src),
basic AS (
  SELECT u.address,
         CAST(coalesce(t.n, 0) AS BIGINT) AS total_transactions,
         CAST(coalesce(r.n, 0) AS BIGINT) AS received_count,
         CAST(coalesce(s.n, 0) AS BIGINT) AS sent_count,
         CAST(coalesce(c.n, 0) AS BIGINT) AS contracts_created,
         CAST(coalesce(rv.mn, 0) AS DOUBLE) AS received_min,
         CAST(coalesce(rv.mx, 0) AS DOUBLE) AS received_max,
         CAST(coalesce(rv.av, 0) AS DOUBLE) AS received_avg,
         CAST(coalesce(rv.tot, 0) AS DOUBLE) AS received_total,
         CAST(coalesce(sv.mn, 0) AS DOUBLE) AS sent_min,
         CAST(coalesce(sv.mx, 0) AS DOUBLE) AS sent_max,
         CAST(coalesce(sv.av, 0) AS DOUBLE) AS sent_avg,
         CAST(coalesce(sv.tot, 0) AS DOUBLE) AS sent_total,
         CAST(coalesce(cv.mn, 0) AS DOUBLE) AS to_contract_min,
         CAST(coalesce(cv.mx, 0) AS DOUBLE) AS to_contract_max,
         CAST(coalesce(cv.av, 0) AS DOUBLE) AS to_contract_avg,
         CAST(coalesce(cv.tot, 0) AS DOUBLE) AS to_contract_total
  FROM universe u
  LEFT JOIN f_total t ON t.address = u.address
  LEFT JOIN f_recv r ON r.address = u.address
  LEFT JOIN f_sent s ON s.address = u.address
  LEFT JOIN f_created c ON c.address = u.address
  LEFT JOIN f_rv rv ON rv.address = u.address
  LEFT JOIN f_sv sv ON sv.address = u.address
  LEFT JOIN f_cv cv ON cv.address = u.address
)"""


def with_ctes(*ctes: str) -> str:
    """A WITH clause joining the given CTE bodies."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


BASE = with_ctes(LEDGER_CTE, LEGS_CTE, UNIVERSE_CTE)
BASE_WITH_FEATURES = with_ctes(LEDGER_CTE, LEGS_CTE, UNIVERSE_CTE, BASIC_FEATURES_CTE)
