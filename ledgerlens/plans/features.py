"""Feature jobs: per-address counts, values, degrees and timing over the whole ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import features as feat
from ledgerlens.operators import ledger as led
from ledgerlens.operators import partials
from ledgerlens.plans.common import (
    BASE,
    BASE_WITH_FEATURES,
    BASIC_FEATURES_CTE,
    LEDGER_CTE,
    LEGS_CTE,
    UNIVERSE_CTE,
    clean_ledger,
    with_ctes,
)
from ledgerlens.sources.csv import write_csv_headerless
from ledgerlens.sources.sinks import new_run_dir, write_table


def address_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One leg per party per ledger row: the shape behind every per-address aggregate."""
    return led.address_legs(clean_ledger(spark, data_dir))


ADDRESS_LEGS_SQL = BASE + "SELECT * FROM legs"


def address_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct address at either end of a ledger row."""
    return led.address_universe(clean_ledger(spark, data_dir))


ADDRESS_UNIVERSE_SQL = BASE + "SELECT address FROM universe"


def basic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen count and value features of every address, written as the feature table."""
    features = feat.basic_features(clean_ledger(spark, data_dir))
    return write_table(features, new_run_dir(spark, "basic_features") + "/features")


BASIC_FEATURES_SQL = BASE_WITH_FEATURES + "SELECT * FROM basic"


def forwarding_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon each address sends native coin on after receiving some."""
    return feat.forwarding_delay(clean_ledger(spark, data_dir))


def window_basic_features(
    spark: SparkSession, data_dir: str, start: str = "2022-01-01", end: str = "2022-02-15"
) -> DataFrame:
    """Basic features over a half-open UTC window, e.g. a training period."""
    return feat.window_basic_features(
        clean_ledger(spark, data_dir, (start, end)), start, end
    )


WINDOW_BASIC_FEATURES_SQL = with_ctes(
    LEDGER_CTE.replace("ledger AS (", "all_rows AS (", 1),
    "ledger AS (SELECT * FROM all_rows WHERE ts >= TIMESTAMPTZ '2022-01-01 00:00:00+00' "
    "AND ts < TIMESTAMPTZ '2022-02-15 00:00:00+00')",
    LEGS_CTE,
    UNIVERSE_CTE,
    BASIC_FEATURES_CTE,
) + "SELECT * FROM basic"


def daily_feature_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of daily partial results that ``operators.partials`` gives features from, one
    folder per day, so that a window reads only its own days."""
    days = partials.daily_partials(clean_ledger(spark, data_dir)).hint("rebalance", "day")
    run = new_run_dir(spark, "daily_feature_partials")
    return write_table(days, run + "/days", partition_by=["day"])


def weekly_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basic features of every address over the four weeks before each Monday, from the
    stored daily partial results."""
    return partials.weekly_features(daily_feature_partials(spark, data_dir))


def _kind_sql(kind: str, condition: str) -> str:
    value = f"CASE WHEN {condition} THEN value END"
    names = {"min": "min", "max": "max", "avg": "avg", "total": "sum"}
    return ", ".join(
        f"CAST(coalesce({agg}({value}), 0) AS DOUBLE) AS {kind}_{name}" for name, agg in names.items()
    )


# Every leg joined to each Monday within four weeks after it.
WEEKLY_FEATURE_HISTORY_SQL = with_ctes(
    LEDGER_CTE,
    LEGS_CTE,
    "timed AS (SELECT *, CAST(timezone('UTC', ts) AS DATE) AS day FROM legs WHERE ts IS NOT NULL)",
    "mondays AS (SELECT CAST(unnest(generate_series(CAST(date_trunc('week', min(day)) AS TIMESTAMP), "
    "CAST(max(day) AS TIMESTAMP) + INTERVAL 28 DAY, INTERVAL 7 DAY)) AS DATE) AS as_of FROM timed)",
) + (
    "SELECT as_of, address, count(*) AS total_transactions, "
    "count(*) FILTER (WHERE NOT is_out) AS received_count, count(*) FILTER (WHERE is_out) AS sent_count, "
    "count(*) FILTER (WHERE is_out AND tx_type = 'createContract') AS contracts_created, "
    + ", ".join(
        (
            _kind_sql("received", "NOT is_out AND tx_type = 'trx'"),
            _kind_sql("sent", "is_out AND tx_type = 'trx'"),
            _kind_sql("to_contract", "is_out AND tx_type = 'toContract'"),
        )
    )
    + " FROM timed JOIN mondays ON day < as_of AND day >= as_of - 28 GROUP BY as_of, address"
)


def total_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs per address, all types and statuses; a self-transfer counts twice."""
    return feat.total_transactions(clean_ledger(spark, data_dir))


TOTAL_TRANSACTIONS_SQL = BASE + (
    "SELECT address, count(*) AS total_transactions FROM legs GROUP BY address"
)


def received_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows received per receiver."""
    return feat.received_count(clean_ledger(spark, data_dir))


RECEIVED_COUNT_SQL = BASE + (
    "SELECT dst AS address, count(*) AS received_count FROM ledger "
    "WHERE dst IS NOT NULL GROUP BY dst"
)


def sent_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows sent per sender."""
    return feat.sent_count(clean_ledger(spark, data_dir))


SENT_COUNT_SQL = BASE + "SELECT src AS address, count(*) AS sent_count FROM ledger GROUP BY src"


def distinct_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct senders per receiver."""
    return feat.distinct_senders(clean_ledger(spark, data_dir))


DISTINCT_SENDERS_SQL = BASE + (
    "SELECT dst AS address, count(DISTINCT src) AS distinct_senders FROM ledger "
    "WHERE dst IS NOT NULL GROUP BY dst"
)


def distinct_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct receivers per sender."""
    return feat.distinct_receivers(clean_ledger(spark, data_dir))


DISTINCT_RECEIVERS_SQL = BASE + (
    "SELECT src AS address, count(DISTINCT dst) AS distinct_receivers FROM ledger GROUP BY src"
)


def contracts_created(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract creations per creator."""
    return feat.contracts_created(clean_ledger(spark, data_dir))


CONTRACTS_CREATED_SQL = BASE + (
    "SELECT src AS address, count(*) AS contracts_created FROM ledger "
    "WHERE tx_type = 'createContract' GROUP BY src"
)


def _stats_sql(party: str, tx_type: str, prefix: str) -> str:
    return BASE + (
        f"SELECT {party} AS address, "
        f"CAST(coalesce(min(value), 0) AS DOUBLE) AS {prefix}_min, "
        f"CAST(coalesce(max(value), 0) AS DOUBLE) AS {prefix}_max, "
        f"CAST(coalesce(avg(value), 0) AS DOUBLE) AS {prefix}_avg, "
        f"CAST(coalesce(sum(value), 0) AS DOUBLE) AS {prefix}_total "
        f"FROM ledger WHERE tx_type = '{tx_type}' AND {party} IS NOT NULL GROUP BY {party}"
    )


def received_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max, mean and total native value per receiver."""
    return feat.received_value_stats(clean_ledger(spark, data_dir))


RECEIVED_VALUE_STATS_SQL = _stats_sql("dst", "trx", "received")


def sent_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max, mean and total native value per sender."""
    return feat.sent_value_stats(clean_ledger(spark, data_dir))


SENT_VALUE_STATS_SQL = _stats_sql("src", "trx", "sent")


def contract_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max, mean and total value sent to contracts per sender."""
    return feat.contract_value_stats(clean_ledger(spark, data_dir))


CONTRACT_VALUE_STATS_SQL = _stats_sql("src", "toContract", "to_contract")


def degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In- and out-degree of every address; writes the degree table and the two headerless
    per-direction degree files older tools read."""
    run = new_run_dir(spark, "degrees")
    table = write_table(feat.degrees(clean_ledger(spark, data_dir)), run + "/degrees")
    write_csv_headerless(table.select("address", "out_degree"), run + "/out_degree")
    write_csv_headerless(table.select("address", "in_degree"), run + "/in_degree")
    return table


DEGREES_SQL = BASE + (
    "SELECT address, CAST(count_if(NOT is_out) AS BIGINT) AS in_degree, "
    "CAST(count_if(is_out) AS BIGINT) AS out_degree FROM legs GROUP BY address"
)


# ------------------------------------------------------------------ timing features

def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six timing features of every address, written as the timing feature table."""
    table = feat.time_features(clean_ledger(spark, data_dir))
    return write_table(table, new_run_dir(spark, "time_features") + "/features")


def gap_cte(name: str, cond: str) -> str:
    # The mean of sorted consecutive differences, taken literally with LAG.
    return (
        f"{name} AS (SELECT address, CAST(floor(avg(d)) AS BIGINT) AS g FROM ("
        f"SELECT address, t - lag(t) OVER (PARTITION BY address ORDER BY t) AS d FROM ("
        f"SELECT address, CAST(epoch(ts) AS BIGINT) AS t FROM legs "
        f"WHERE ts IS NOT NULL AND ({cond}))) GROUP BY address)"
    )


GAP_CONDITIONS = {
    "sent_gap_s": "is_out AND tx_type = 'trx'",
    "received_gap_s": "NOT is_out AND tx_type = 'trx'",
    "token_sent_gap_s": "is_out AND tx_type = 'TRC20'",
    "token_received_gap_s": "NOT is_out AND tx_type = 'TRC20'",
    "token_contract_gap_s": (
        "tx_type = 'TRC20' AND own_type = 'normal' AND peer_type = 'contract'"
    ),
}

SPAN_CTE = (
    "span AS (SELECT address, CAST(max(epoch(ts)) - min(epoch(ts)) AS BIGINT) AS g "
    "FROM legs WHERE ts IS NOT NULL AND tx_type = 'trx' GROUP BY address)"
)

TIME_FEATURES_SQL = (
    BASE.rstrip("\n")
    + ",\n"
    + ",\n".join(gap_cte(f"g_{k}", v) for k, v in GAP_CONDITIONS.items())
    + ",\n"
    + SPAN_CTE
    + "\nSELECT u.address, "
    + "CAST(coalesce(g_sent_gap_s.g, 0) AS BIGINT) AS sent_gap_s, "
    + "CAST(coalesce(g_received_gap_s.g, 0) AS BIGINT) AS received_gap_s, "
    + "CAST(coalesce(span.g, 0) AS BIGINT) AS active_span_s, "
    + "CAST(coalesce(g_token_sent_gap_s.g, 0) AS BIGINT) AS token_sent_gap_s, "
    + "CAST(coalesce(g_token_received_gap_s.g, 0) AS BIGINT) AS token_received_gap_s, "
    + "CAST(coalesce(g_token_contract_gap_s.g, 0) AS BIGINT) AS token_contract_gap_s "
    + "FROM universe u "
    + " ".join(
        f"LEFT JOIN g_{k} ON g_{k}.address = u.address" for k in GAP_CONDITIONS
    )
    + " LEFT JOIN span ON span.address = u.address"
)


def _single_gap_sql(column: str) -> str:
    return (
        BASE.rstrip("\n")
        + ",\n"
        + gap_cte("gaps", GAP_CONDITIONS[column])
        + f"\nSELECT address, CAST(coalesce(g, 0) AS BIGINT) AS {column} FROM gaps"
    )


def sent_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean whole seconds between native sends."""
    return feat.sent_gap(clean_ledger(spark, data_dir))


SENT_GAP_SQL = _single_gap_sql("sent_gap_s")


def received_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean whole seconds between native receipts."""
    return feat.received_gap(clean_ledger(spark, data_dir))


RECEIVED_GAP_SQL = _single_gap_sql("received_gap_s")


def token_sent_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean whole seconds between token sends."""
    return feat.token_sent_gap(clean_ledger(spark, data_dir))


TOKEN_SENT_GAP_SQL = _single_gap_sql("token_sent_gap_s")


def token_received_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean whole seconds between token receipts."""
    return feat.token_received_gap(clean_ledger(spark, data_dir))


TOKEN_RECEIVED_GAP_SQL = _single_gap_sql("token_received_gap_s")


def token_contract_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean whole seconds between a normal account's token transfers with contracts."""
    return feat.token_contract_gap(clean_ledger(spark, data_dir))


TOKEN_CONTRACT_GAP_SQL = _single_gap_sql("token_contract_gap_s")


def active_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from first to last native transfer."""
    return feat.active_span(clean_ledger(spark, data_dir))


ACTIVE_SPAN_SQL = (
    BASE.rstrip("\n") + ",\n" + SPAN_CTE + "\nSELECT address, g AS active_span_s FROM span"
)


# ------------------------------------------------------------------ derived lookups

def nonzero_feature_addresses(
    spark: SparkSession, data_dir: str, feature: str = "contracts_created"
) -> DataFrame:
    """Addresses whose chosen basic feature is not zero."""
    features = feat.basic_features(clean_ledger(spark, data_dir))
    return feat.nonzero_feature_addresses(features, feature)


NONZERO_FEATURE_ADDRESSES_SQL = BASE_WITH_FEATURES + (
    "SELECT address, CAST(contracts_created AS DOUBLE) AS value FROM basic "
    "WHERE contracts_created <> 0"
)


def top_active_addresses(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most active addresses by legs."""
    totals = feat.total_transactions(clean_ledger(spark, data_dir))
    return feat.top_active_addresses(totals, n)


TOP_ACTIVE_ADDRESSES_SQL = BASE + (
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, address) AS INTEGER) AS position, "
    "address, n AS total_transactions FROM ("
    "SELECT address, count(*) AS n FROM legs GROUP BY address) "
    "ORDER BY n DESC, address LIMIT 100"
)

FORWARDING_DELAY_SQL = with_ctes(LEDGER_CTE) + (
    ", moves AS (SELECT src, dst, CAST(epoch(ts) AS BIGINT) AS t FROM ledger WHERE tx_type = 'trx' "
    "AND ts IS NOT NULL AND dst IS NOT NULL AND src <> dst), "
    "sends AS (SELECT DISTINCT src, t FROM moves), "
    "followed AS (SELECT r.dst AS address, r.t, s.t AS sent FROM moves r "
    "ASOF LEFT JOIN sends s ON r.dst = s.src AND r.t <= s.t) "
    "SELECT address, count(*) AS receipts, count(sent) AS forwarded, "
    "CAST(coalesce(floor(sum(sent - t) / nullif(count(sent), 0)), 0) AS BIGINT) AS avg_delay_s "
    "FROM followed GROUP BY address"
)
