"""Alerts on transfers with reported parties, also when the report comes after the transfer.

Two streams are joined. Transfers wait in the state store for reports of their parties, at most
``WAIT``; the first report of an address stays for good, as later transfers count too. A busy
address is spread over ``SALTS`` keys, each with a copy of its report.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerlens.functions.base58 import with_base58check
from ledgerlens.operators.ledger import normalize_transfers
from ledgerlens.streaming.jobs import run_query

WAIT = "30 days"
# How far rows may lag behind newer ones of their stream.
LATENESS = "1 hour"
SALTS = 32
ALERTS = (
    "address string, reported_at timestamp, alerted_at timestamp, ts timestamp, src string, "
    "dst string, coin string, value double, tx_hash string, tx_type string, ingested_at timestamp"
)


def _mark_first(
    key: tuple[str], reports: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """The earliest report of an address when it is first heard of, and the newest of every
    batch, which is no alert but tells how far the reports have come."""
    micros = pd.concat([r["micros"] for r in reports])
    rows = [(key[0], int(micros.max()), False)]
    if not state.exists:
        state.update((int(micros.min()),))
        rows.append((key[0], int(micros.min()), True))
    yield pd.DataFrame(rows, columns=["address", "micros", "is_first"])


def first_reports(reports: DataFrame) -> DataFrame:
    """``address, reported_at`` of each address's first report, from a stream of the watchlist.
    Reports without a time or a readable address are left out."""
    timed = with_base58check(reports.where(F.col("reported_at").isNotNull()), "address")
    marked = (
        timed.where(F.col("hex_address").isNotNull())
        .select(F.col("hex_address").alias("address"), F.unix_micros("reported_at").alias("micros"))
        .groupBy("address")
        .applyInPandasWithState(
            _mark_first,
            "address string, micros long, is_first boolean",
            "first long",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return (
        marked.select("address", F.timestamp_micros("micros").alias("reported_at"), "is_first")
        .withWatermark("reported_at", LATENESS)
        .where("is_first")
        .drop("is_first")
    )


def stream_late_report_alerts(
    transfers: DataFrame, reports: DataFrame, alerts_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append one alert (``ALERTS``) per streamed row and party of it that is reported by
    ``WAIT`` after the row was ingested, however long before it.

    ``reported_at`` is the address's earliest report; files of reports have to come in order of
    time. A transfer to oneself has one party, and a repeated row alerts again. Restarts go on
    from ``checkpoint`` and neither repeat nor miss an alert. Spark lets go of transfers that
    waited long enough when newer rows of both streams have come since the last start.
    """
    parties = F.array_distinct(F.array("src", "dst"))
    ledger = normalize_transfers(transfers).withWatermark("ingested_at", LATENESS)
    legs = ledger.select(
        F.explode(parties).alias("address"),
        "ts", "src", "dst", "coin", "value", "tx_hash", "tx_type", "ingested_at",
        F.pmod(F.xxhash64("tx_hash"), F.lit(SALTS)).alias("salt"),
    ).where(F.col("address").isNotNull())
    salts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long")))
    known = first_reports(reports).select(F.col("address").alias("_reported"), "reported_at", salts.alias("_salt"))
    in_time = F.col("reported_at") <= F.col("ingested_at") + F.expr(f"INTERVAL {WAIT}")
    alerts = legs.join(
        known, (F.col("address") == F.col("_reported")) & (F.col("salt") == F.col("_salt")) & in_time
    ).select(
        "address", "reported_at", F.greatest("ingested_at", "reported_at").alias("alerted_at"),
        "ts", "src", "dst", "coin", "value", "tx_hash", "tx_type", "ingested_at",
    )
    writer = (
        alerts.writeStream.format("parquet")
        .option("path", alerts_path)
        .option("checkpointLocation", checkpoint)
    )
    return run_query(writer, trigger)
