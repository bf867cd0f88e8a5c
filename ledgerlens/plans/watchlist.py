"""Watchlist jobs: decode reports, find them in the ledger, and curate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.base58 import ALPHABET, LENGTH
from ledgerlens.operators import watchlist as wl
from ledgerlens.plans.common import BASE, clean_ledger, raw_table
from ledgerlens.sources.sinks import new_run_dir, write_table
from ledgerlens.sources.snapshots import upsert_snapshot


def reported_hexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct decodable reported addresses, in the ledger's hex form."""
    return wl.watchlist_hexes(raw_table(spark, data_dir, "watchlist"))


def convert_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report's address with its hex form and checksum flag, written as a table."""
    converted = wl.convert_watchlist(raw_table(spark, data_dir, "watchlist"))
    return write_table(converted, new_run_dir(spark, "convert_watchlist") + "/converted")


def match_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported addresses found in the ledger and on which side; writes the flagged
    senders and flagged receivers lists."""
    run = new_run_dir(spark, "match_watchlist")
    matches = write_table(
        wl.match_watchlist(clean_ledger(spark, data_dir), reported_hexes(spark, data_dir)),
        run + "/matches",
    )
    write_table(wl.flagged_senders(matches), run + "/flagged_senders")
    write_table(wl.flagged_receivers(matches), run + "/flagged_receivers")
    return matches


def _matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return wl.match_watchlist(clean_ledger(spark, data_dir), reported_hexes(spark, data_dir))


def flagged_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported addresses that sent at least one ledger row."""
    return wl.flagged_senders(_matches(spark, data_dir))


def flagged_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported addresses that received at least one ledger row."""
    return wl.flagged_receivers(_matches(spark, data_dir))


def active_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported addresses active in either direction."""
    return wl.active_watchlist(_matches(spark, data_dir))


def watchlist_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ledger rows touching a reported address."""
    return wl.watchlist_transactions(clean_ledger(spark, data_dir), reported_hexes(spark, data_dir))


def flagged_counterparty_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unreported address's direct dealings with reported ones."""
    return wl.flagged_counterparty_exposure(
        clean_ledger(spark, data_dir), reported_hexes(spark, data_dir)
    )


def watchlist_summary(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """One curated entry per valid reported address, upserted into the curated watchlist
    table keyed by ``hex_address`` (a new table under the output folder unless ``table``
    names an existing one). A rerun with no new reports writes nothing."""
    path = table or new_run_dir(spark, "watchlist_summary") + "/curated"
    summary = wl.watchlist_summary(raw_table(spark, data_dir, "watchlist"))
    return upsert_snapshot(summary, path, key=["hex_address"])


# ------------------------------------------------------------------ expected-result SQL

def _hugeint(n: int) -> str:
    return f"CAST('{n}' AS HUGEINT)"


def _base58_sql() -> tuple[str, str]:
    """DuckDB expressions for the two 100-bit halves of the decoded number of column ``t``:
    the same number as the library's, built with a different split of the place values."""
    half = 100
    mask = (1 << half) - 1
    lo_terms, hi_terms = [], []
    for i in range(LENGTH):
        weight = 58 ** (LENGTH - 1 - i)
        digit = f"(instr('{ALPHABET}', substr(t, {i + 1}, 1)) - 1)"
        if weight & mask:
            lo_terms.append(f"{digit} * {_hugeint(weight & mask)}")
        if weight >> half:
            hi_terms.append(f"{digit} * {_hugeint(weight >> half)}")
    return " + ".join(lo_terms), " + ".join(hi_terms)


_LO, _HI = _base58_sql()
_MASK100 = _hugeint((1 << 100) - 1)

CONVERTED_CTE = rf"""
wl_text AS (
  SELECT *, regexp_replace(address, '^\s+|\s+$', '', 'g') AS t FROM watchlist
),
wl_num AS (
  SELECT *, coalesce(regexp_full_match(t, '[{ALPHABET}]{{{LENGTH}}}'), false) AS valid,
         CASE WHEN coalesce(regexp_full_match(t, '[{ALPHABET}]{{{LENGTH}}}'), false)
              THEN {_LO} END AS lo_sum,
         CASE WHEN coalesce(regexp_full_match(t, '[{ALPHABET}]{{{LENGTH}}}'), false)
              THEN {_HI} END AS hi_sum
  FROM wl_text
),
wl_hex AS (
  SELECT *, lpad(lower(hex(hi_sum + (lo_sum >> 100))), 25, '0')
            || lpad(lower(hex(lo_sum & {_MASK100})), 25, '0') AS h50
  FROM wl_num
),
converted AS (
  SELECT address, category, source, reported_at,
         CASE WHEN valid THEN '0x' || substr(h50, 3, 40) END AS hex_address,
         CASE WHEN valid THEN substr(sha256(unhex(sha256(unhex(substr(h50, 1, 42))))), 1, 8)
                              = substr(h50, 43, 8)
              ELSE false END AS checksum_ok
  FROM wl_hex
),
hexes AS (SELECT DISTINCT hex_address AS address FROM converted WHERE hex_address IS NOT NULL)"""

WATCH_BASE = BASE.rstrip("\n") + "," + CONVERTED_CTE + "\n"

CONVERT_WATCHLIST_SQL = WATCH_BASE + "SELECT address, hex_address, checksum_ok FROM converted"

FLAGGED_SENDERS_SQL = WATCH_BASE + (
    "SELECT DISTINCT h.address FROM hexes h JOIN ledger l ON l.src = h.address"
)

FLAGGED_RECEIVERS_SQL = WATCH_BASE + (
    "SELECT DISTINCT h.address FROM hexes h JOIN ledger l ON l.dst = h.address"
)

ACTIVE_WATCHLIST_SQL = WATCH_BASE + (
    "SELECT address FROM hexes WHERE address IN (SELECT src FROM ledger) "
    "OR address IN (SELECT dst FROM ledger WHERE dst IS NOT NULL)"
)

MATCH_WATCHLIST_SQL = WATCH_BASE + (
    "SELECT address, address IN (SELECT src FROM ledger) AS as_sender, "
    "coalesce(address IN (SELECT dst FROM ledger WHERE dst IS NOT NULL), false) AS as_receiver "
    "FROM hexes WHERE address IN (SELECT src FROM ledger) "
    "OR address IN (SELECT dst FROM ledger WHERE dst IS NOT NULL)"
)

WATCHLIST_TRANSACTIONS_SQL = WATCH_BASE + (
    "SELECT DISTINCT ts, src, dst, coin, value, tx_hash, tx_type, status FROM ledger "
    "WHERE src IN (SELECT address FROM hexes) OR dst IN (SELECT address FROM hexes)"
)

FLAGGED_COUNTERPARTY_EXPOSURE_SQL = WATCH_BASE + (
    "SELECT address, count(DISTINCT peer) AS flagged_peers, count(*) AS rows, "
    "CAST(coalesce(sum(CASE WHEN NOT is_out AND tx_type = 'trx' THEN value END), 0) AS DOUBLE) "
    "AS native_in, "
    "CAST(coalesce(sum(CASE WHEN is_out AND tx_type = 'trx' THEN value END), 0) AS DOUBLE) "
    "AS native_out "
    "FROM legs WHERE peer IN (SELECT address FROM hexes) "
    "AND address NOT IN (SELECT address FROM hexes) GROUP BY address"
)

WATCHLIST_SUMMARY_SQL = WATCH_BASE + r"""SELECT hex_address, count(*) AS reports,
  min(reported_at) AS first_reported_at,
  coalesce(list_sort(list_distinct(list(lower(regexp_replace(category, '^\s+|\s+$', '', 'g')))
    FILTER (WHERE category IS NOT NULL
            AND lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) <> ''))), []) AS categories,
  coalesce(list_sort(list_distinct(list(source) FILTER (WHERE source IS NOT NULL))), [])
    AS sources
FROM converted WHERE checksum_ok GROUP BY hex_address"""
