"""Small made-up inputs in the raw export layouts, for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schema as S

START = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)


def block_time(seconds: int) -> str:
    return (START + dt.timedelta(seconds=seconds)).strftime("%Y/%m/%d, %H:%M:%S")


def transfers(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw export rows; unspecified columns are filled with plausible defaults."""
    full = []
    for i, r in enumerate(rows):
        full.append(
            (
                r.get("block_time", block_time(r.get("t", 0))),
                r["sender"],
                r.get("receiver"),
                r.get("coin", "trx"),
                r.get("value"),
                r.get("tx_hash", f"{i:064x}"),
                r.get("gas_used", 0.0),
                r.get("gas_limit", 0.0),
                r.get("fee", 0.0),
                r.get("sender_type", "normal"),
                r.get("receiver_type", "normal" if r.get("receiver") else None),
                r.get("tx_type", "trx"),
                r.get("is_loop", 0),
                r.get("status", 1),
                r.get("ingested_at", START + dt.timedelta(seconds=r.get("t", 0) + 5)),
            )
        )
    return spark.createDataFrame(full, S.TRANSFERS)


def tokens(spark: SparkSession, entries: list[tuple[str, str]]) -> DataFrame:
    """Registry rows from (contract_address, symbol) pairs, ranked in the given order."""
    rows = [
        (addr, sym, sym.title(), 6, i + 1, START) for i, (addr, sym) in enumerate(entries)
    ]
    return spark.createDataFrame(rows, S.TOKENS)
