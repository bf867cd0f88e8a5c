"""Jobs that follow money: what transfers were worth and where they went on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import flows
from ledgerlens.operators import ledger as led
from ledgerlens.operators import prices
from ledgerlens.plans.common import LEDGER_CTE, clean_ledger, raw_table, with_ctes
from ledgerlens.plans.ledger import MERGE_LEGACY_LEDGER_SQL
from ledgerlens.sources.sinks import new_run_dir, write_table

VALUED_COLUMNS = ["ts", "src", "dst", "coin", "value", "tx_hash", "tx_type", "origin"]


def valued_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transfer of both exports at the last price known for its coin, written as the valued
    ledger. Prices are those that the older export quotes."""
    run = new_run_dir(spark, "valued_transfers")
    legacy = raw_table(spark, data_dir, "legacy_transfers")
    merged = led.merge_legacy(clean_ledger(spark, data_dir), led.normalize_legacy(legacy))
    ledger = write_table(merged.select(*VALUED_COLUMNS), run + "/merged")
    return write_table(prices.value_transfers(ledger, prices.quoted_prices(legacy)), run + "/valued")


def pass_through_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts and the onward transfers of nearly the same amount within the hour."""
    return flows.pass_through_pairs(clean_ledger(spark, data_dir))


def circular_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings of three addresses that pass transfers round in a circle."""
    return flows.circular_transfers(clean_ledger(spark, data_dir))


# ------------------------------------------------------------------ expected-result SQL

VALUED_TRANSFERS_SQL = f"""WITH merged AS ({MERGE_LEGACY_LEDGER_SQL}),
prices AS (
  SELECT lower(coin) AS coin, to_timestamp(epoch_seconds) AS priced_at, arg_max(rate, id) AS price
  FROM legacy_transfers WHERE epoch_seconds IS NOT NULL AND rate IS NOT NULL GROUP BY ALL
)
SELECT m.ts, src, dst, m.coin, value, tx_hash, tx_type, origin, price, priced_at,
       value * price AS worth
FROM merged m ASOF LEFT JOIN prices p ON p.coin = m.coin AND p.priced_at <= m.ts"""

PASS_THROUGH_PAIRS_SQL = with_ctes(
    LEDGER_CTE,
    "moves AS (SELECT DISTINCT ts, src, dst, coin, value, tx_hash FROM ledger "
    "WHERE ts IS NOT NULL AND dst IS NOT NULL AND value > 0 AND src <> dst)",
) + (
    "SELECT r.src AS source, r.dst AS via, s.dst AS target, r.coin, r.ts AS received_at, "
    "s.ts AS sent_at, r.value AS received_value, s.value AS sent_value, "
    "r.tx_hash AS received_hash, s.tx_hash AS sent_hash "
    "FROM moves r JOIN moves s ON s.src = r.dst AND s.coin = r.coin "
    "WHERE epoch(s.ts) - epoch(r.ts) BETWEEN 0 AND 3600 "
    "AND s.value BETWEEN CAST(0.95 AS DOUBLE) * r.value AND r.value"
)

CIRCULAR_TRANSFERS_SQL = with_ctes(
    LEDGER_CTE,
    "e AS (SELECT src, dst, CAST(coalesce(sum(CASE WHEN tx_type = 'trx' THEN value END), 0) AS DOUBLE) AS v "
    "FROM ledger WHERE dst IS NOT NULL AND src <> dst GROUP BY src, dst)",
) + (
    "SELECT x.src AS address_a, y.src AS address_b, z.src AS address_c, least(x.v, y.v, z.v) AS circulated "
    "FROM e x JOIN e y ON y.src = x.dst JOIN e z ON z.src = y.dst AND z.dst = x.src "
    "WHERE x.src < y.src AND x.src < z.src"
)
