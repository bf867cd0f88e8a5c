"""Token jobs: per-token sums and balances, token activity and the wide feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import features as feat
from ledgerlens.operators import tokens as tok
from ledgerlens.operators.features import BASIC_FEATURES
from ledgerlens.plans.common import (
    BASE,
    BASIC_FEATURES_CTE,
    LEDGER_CTE,
    LEGS_CTE,
    UNIVERSE_CTE,
    clean_ledger,
    raw_table,
    with_ctes,
)
from ledgerlens.plans.features import GAP_CONDITIONS, SPAN_CTE, gap_cte
from ledgerlens.sources.sinks import new_run_dir, write_table


def registry(spark: SparkSession, data_dir: str) -> list[tok.Token]:
    """The token registry of a data directory, in rank order."""
    return tok.load_registry(raw_table(spark, data_dir, "tokens"))


def symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """The symbol or symbols of each registered contract."""
    return tok.registry_symbols(raw_table(spark, data_dir, "tokens"))


def token_sent_to_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender, the total of each registered token sent to a contract."""
    return tok.token_sent_to_contract(clean_ledger(spark, data_dir), registry(spark, data_dir))


def token_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender, the total of each registered token sent."""
    return tok.token_sent(clean_ledger(spark, data_dir), registry(spark, data_dir))


def token_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receiver, the total of each registered token received."""
    return tok.token_received(clean_ledger(spark, data_dir), registry(spark, data_dir))


def token_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net flow per address of each registered token and of the native coin."""
    return tok.token_balances(clean_ledger(spark, data_dir), registry(spark, data_dir))


def registered_token_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers of registered tokens, named by symbol."""
    return tok.registered_token_transfers(clean_ledger(spark, data_dir), symbols(spark, data_dir))


def unregistered_token_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity of token contracts missing from the registry."""
    return tok.unregistered_token_activity(clean_ledger(spark, data_dir), symbols(spark, data_dir))


def token_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows, volume and distinct holders per registered token."""
    return tok.token_daily_volume(clean_ledger(spark, data_dir), symbols(spark, data_dir))


def address_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily net flow and running balance per address, in the native coin and each token."""
    return tok.balance_history(clean_ledger(spark, data_dir), symbols(spark, data_dir))


def wide_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 85-column table (basic, per-token, timing and degree features), written out."""
    table = feat.wide_features(clean_ledger(spark, data_dir), registry(spark, data_dir))
    return write_table(table, new_run_dir(spark, "wide_features") + "/features")


# ------------------------------------------------------------------ expected-result SQL

# Lower-cased symbols of the registry in the given tables, in rank order; the SQL below
# matches rows to them through the tokens table itself.
REGISTRY_SYMBOLS = (
    "nusd plat qrvx vela moth kirb zola tumi obra fenx "
    "lumo gryt havi jolt wren yari cimo dorn eska ibro"
).split()

_REGISTERED = (
    BASE.rstrip("\n")
    + ",\nreg AS (SELECT lower(contract_address) AS address, lower(symbol) AS sym, symbol, rank "
    "FROM tokens),\n"
    "treg AS (SELECT l.*, r.sym, r.symbol FROM ledger l JOIN reg r ON r.address = l.coin)\n"
)


def _pivot(value: str, suffix: str) -> str:
    return ", ".join(
        f"CAST(coalesce(sum(CASE WHEN sym = '{s}' THEN {value} END), 0) AS DOUBLE) "
        f"AS {s}_{suffix}"
        for s in REGISTRY_SYMBOLS
    )


TOKEN_SENT_TO_CONTRACT_SQL = _REGISTERED + (
    f"SELECT src AS address, {_pivot('value', 'sent_to_contract')} FROM treg "
    "WHERE dst_type = 'contract' GROUP BY src"
)

TOKEN_SENT_SQL = _REGISTERED + (
    f"SELECT src AS address, {_pivot('value', 'sent')} FROM treg GROUP BY src"
)

TOKEN_RECEIVED_SQL = _REGISTERED + (
    f"SELECT dst AS address, {_pivot('value', 'received')} FROM treg "
    "WHERE dst IS NOT NULL GROUP BY dst"
)

TOKEN_BALANCES_SQL = _REGISTERED.rstrip("\n") + (
    ",\nflows AS ("
    "SELECT dst AS address, sym, tx_type, value AS v FROM ledger LEFT JOIN reg ON reg.address = coin "
    "WHERE dst IS NOT NULL "
    "UNION ALL SELECT src, sym, tx_type, -value FROM ledger LEFT JOIN reg ON reg.address = coin)\n"
    f"SELECT address, {_pivot('v', 'balance')}, "
    "CAST(coalesce(sum(CASE WHEN tx_type IN ('trx', 'toContract') THEN v END), 0) AS DOUBLE) "
    "AS native_balance FROM flows WHERE sym IS NOT NULL OR tx_type IN ('trx', 'toContract') "
    "GROUP BY address"
)

REGISTERED_TOKEN_TRANSFERS_SQL = _REGISTERED + (
    "SELECT ts, src, dst, symbol, value, tx_hash, tx_type FROM treg"
)

UNREGISTERED_TOKEN_ACTIVITY_SQL = _REGISTERED + (
    "SELECT coin, count(*) AS rows, count(DISTINCT src) AS senders, "
    "count(DISTINCT dst) AS receivers, CAST(coalesce(sum(value), 0) AS DOUBLE) AS total_value, "
    "min(ts) AS first_ts, max(ts) AS last_ts FROM ledger "
    "WHERE tx_type = 'TRC20' AND coin NOT IN (SELECT address FROM reg) GROUP BY coin"
)

TOKEN_DAILY_VOLUME_SQL = _REGISTERED + (
    "SELECT CAST(timezone('UTC', ts) AS DATE) AS day, symbol, count(*) AS rows, "
    "sum(value) AS volume, count(DISTINCT src) AS senders, count(DISTINCT dst) AS receivers "
    "FROM treg WHERE ts IS NOT NULL GROUP BY ALL"
)


ADDRESS_BALANCE_HISTORY_SQL = _REGISTERED.rstrip("\n") + (
    ",\nassets AS (SELECT ts, src, dst, value, symbol AS asset FROM treg "
    "UNION ALL SELECT ts, src, dst, value, 'native' FROM ledger "
    "WHERE tx_type IN ('trx', 'toContract')),\n"
    "flows AS (SELECT dst AS address, asset, ts, value AS v FROM assets WHERE dst IS NOT NULL "
    "UNION ALL SELECT src, asset, ts, -value FROM assets),\n"
    "days AS (SELECT address, asset, CAST(timezone('UTC', ts) AS DATE) AS day, "
    "coalesce(sum(v), 0) AS net FROM flows WHERE ts IS NOT NULL GROUP BY ALL)\n"
    "SELECT address, asset, day, round(net, 6) AS change, "
    "round(sum(net) OVER (PARTITION BY address, asset ORDER BY day), 6) AS balance FROM days"
)


def _wide_sql() -> str:
    pivots = {
        "stc": ("src", "dst_type = 'contract'", "sent_to_contract"),
        "snt": ("src", "true", "sent"),
        "rcv": ("dst", "dst IS NOT NULL", "received"),
    }
    ctes = [
        LEDGER_CTE, LEGS_CTE, UNIVERSE_CTE, BASIC_FEATURES_CTE,
        "reg AS (SELECT lower(contract_address) AS address, lower(symbol) AS sym FROM tokens)",
        "treg AS (SELECT l.*, r.sym FROM ledger l JOIN reg r ON r.address = l.coin)",
    ]
    for alias, (party, cond, suffix) in pivots.items():
        ctes.append(
            f"{alias} AS (SELECT {party} AS address, {_pivot('value', suffix)} FROM treg "
            f"WHERE {cond} GROUP BY {party})"
        )
    ctes += [gap_cte(f"g_{k}", v) for k, v in GAP_CONDITIONS.items()]
    ctes.append(SPAN_CTE)
    token_cols = [
        f"CAST(coalesce({alias}.{s}_{suffix}, 0) AS DOUBLE) AS {s}_{suffix}"
        for alias, (_, _, suffix) in pivots.items()
        for s in REGISTRY_SYMBOLS
    ]
    time_cols = [
        "CAST(coalesce(g_sent_gap_s.g, 0) AS BIGINT) AS sent_gap_s",
        "CAST(coalesce(g_received_gap_s.g, 0) AS BIGINT) AS received_gap_s",
        "CAST(coalesce(span.g, 0) AS BIGINT) AS active_span_s",
        "CAST(coalesce(g_token_sent_gap_s.g, 0) AS BIGINT) AS token_sent_gap_s",
        "CAST(coalesce(g_token_received_gap_s.g, 0) AS BIGINT) AS token_received_gap_s",
        "CAST(coalesce(g_token_contract_gap_s.g, 0) AS BIGINT) AS token_contract_gap_s",
    ]
    joins = " ".join(
        [f"LEFT JOIN {a} ON {a}.address = b.address" for a in pivots]
        + [f"LEFT JOIN g_{k} ON g_{k}.address = b.address" for k in GAP_CONDITIONS]
        + ["LEFT JOIN span ON span.address = b.address"]
    )
    return with_ctes(*ctes) + (
        "SELECT b.address, "
        + ", ".join(f"b.{c}" for c in BASIC_FEATURES)
        + ", "
        + ", ".join(token_cols)
        + ", "
        + ", ".join(time_cols)
        + ", b.received_count AS in_degree, b.sent_count AS out_degree "
        + f"FROM basic b {joins}"
    )


# The wide table from plain pieces: separate aggregates, each left-joined onto the universe.
WIDE_FEATURES_SQL = _wide_sql()
