"""Ledger-level operators: normalisation, legs, row filters, lookups and de-duplication.

The clean ledger (``schema.LEDGER``) folds the case of addresses, coins and hashes once, at
ingestion, and parses block time as UTC; every later operator relies on that.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import (
    block_time_text,
    fold_case,
    parse_block_time,
    utc_instant,
)

@dataclass(frozen=True)
class Chain:
    """Transaction type names of a chain's ledger, compared exactly (case-sensitive).

    ``native`` marks transfers of the chain's own coin and ``token`` token transfers; the
    defaults are those of the transfer export (an Ethereum-typed export would use
    ``Chain(native="ETH", token="ERC20")``).
    """

    native: str = "trx"
    token: str = "TRC20"
    to_contract: str = "toContract"
    call_contract: str = "callContract"
    create_contract: str = "createContract"


DEFAULT_CHAIN = Chain()
NATIVE = DEFAULT_CHAIN.native
TOKEN = DEFAULT_CHAIN.token
TO_CONTRACT = DEFAULT_CHAIN.to_contract
CALL_CONTRACT = DEFAULT_CHAIN.call_contract
CREATE_CONTRACT = DEFAULT_CHAIN.create_contract

# Columns of the row-level outputs of filters and lookups.
FILTER_COLUMNS = [
    "ts", "src", "dst", "coin", "value", "tx_hash",
    "src_type", "dst_type", "tx_type", "is_loop", "status",
]
LOOKUP_COLUMNS = ["ts", "src", "dst", "coin", "value", "tx_hash", "tx_type", "status", "ingested_at"]
HISTORY_COLUMNS = ["ts", "src", "dst", "coin", "value", "tx_hash", "tx_type", "status"]
PREVIEW_COLUMNS = ["ts", "src", "dst", "coin", "value", "tx_hash", "tx_type", "ingested_at"]


def normalize_transfers(raw: DataFrame) -> DataFrame:
    """Raw export to the clean ledger: one row per input row, repeats kept.

    Addresses, coin and hash are lower-cased (not trimmed); block time becomes a UTC
    timestamp, NULL when it is not exactly the export format.
    """
    return raw.select(
        parse_block_time("block_time").alias("ts"),
        fold_case("sender").alias("src"),
        fold_case("receiver").alias("dst"),
        fold_case("coin").alias("coin"),
        "value",
        fold_case("tx_hash").alias("tx_hash"),
        "gas_used",
        "gas_limit",
        "fee",
        F.col("sender_type").alias("src_type"),
        F.col("receiver_type").alias("dst_type"),
        "tx_type",
        "is_loop",
        "status",
        "ingested_at",
    )


def raw_rows_within(raw: DataFrame, *periods: tuple) -> DataFrame:
    """Raw rows that can fall into one of the half-open periods ``(start, end)``.

    Block times in the export's form sort as text like the times they stand for, so this
    range reaches the scan, where a filter on the parsed time can't. Text in any other form
    may pass; the filter on the parsed time still has to follow.
    """
    within = F.lit(False)
    for start, end in periods:
        within = within | F.col("block_time").between(block_time_text(start), block_time_text(end))
    return raw.where(within)


def unparsed_block_times(raw: DataFrame) -> DataFrame:
    """Quarantine: raw rows, original columns, whose block time does not parse."""
    return raw.where(parse_block_time("block_time").isNull())


def normalize_legacy(raw_legacy: DataFrame) -> DataFrame:
    """Older export to the ledger layout, keeping its export ``id``.

    Block time comes from epoch seconds; export metadata (use_price, rate, rank) is dropped.
    """
    return raw_legacy.select(
        "id",
        F.timestamp_seconds(F.col("epoch_seconds").cast("bigint")).alias("ts"),
        fold_case("sender").alias("src"),
        fold_case("receiver").alias("dst"),
        fold_case("coin").alias("coin"),
        "value",
        fold_case("tx_hash").alias("tx_hash"),
        "gas_used",
        "gas_limit",
        "fee",
        F.col("sender_type").alias("src_type"),
        F.col("receiver_type").alias("dst_type"),
        "tx_type",
        "is_loop",
        "status",
    )


def address_legs(ledger: DataFrame) -> DataFrame:
    """One leg per party per ledger row: a sending leg, and a receiving leg when there is a
    receiver. A self-transfer gives both.

    Built with a single scan: each row becomes an array of two structs and ``inline``
    expands it, so no union re-reads the ledger; everything stays in generated code.
    """
    out_leg = F.struct(
        F.col("src").alias("address"),
        F.col("dst").alias("peer"),
        F.lit(True).alias("is_out"),
        F.col("src_type").alias("own_type"),
        F.col("dst_type").alias("peer_type"),
    )
    # A row without a receiver yields a receiving leg with a NULL address, dropped below.
    in_leg = F.struct(
        F.col("dst").alias("address"),
        F.col("src").alias("peer"),
        F.lit(False).alias("is_out"),
        F.col("dst_type").alias("own_type"),
        F.col("src_type").alias("peer_type"),
    )
    return ledger.select(
        F.inline(F.array(out_leg, in_leg)),
        "ts",
        "tx_type",
        "coin",
        "value",
        "tx_hash",
    ).where(F.col("address").isNotNull())


def address_universe(ledger: DataFrame) -> DataFrame:
    """Every distinct non-NULL address at either end of a ledger row."""
    return address_legs(ledger).select("address").distinct()


def project_endpoints(ledger: DataFrame) -> DataFrame:
    """Only the two parties of each row."""
    return ledger.select("src", "dst")


def ledger_count(frame: DataFrame) -> DataFrame:
    """One row: the number of rows, repeats and NULLs included."""
    return frame.agg(F.count(F.lit(1)).alias("rows"))


def tx_type_counts(frame: DataFrame) -> DataFrame:
    """Rows per exact transaction type; a NULL type forms its own row."""
    return frame.groupBy("tx_type").agg(F.count(F.lit(1)).alias("rows"))


def transfers_of_type(
    ledger: DataFrame,
    tx_types: Iterable[str] = (TO_CONTRACT,),
    src_type: str | None = None,
    dst_type: str | None = None,
) -> DataFrame:
    """Rows of the given exact types and, optionally, party kinds."""
    cond = F.col("tx_type").isin(list(tx_types))
    if src_type is not None:
        cond = cond & (F.col("src_type") == F.lit(src_type))
    if dst_type is not None:
        cond = cond & (F.col("dst_type") == F.lit(dst_type))
    return ledger.where(cond).select(*FILTER_COLUMNS)


def transfers_in_window(ledger: DataFrame, start, end) -> DataFrame:
    """Rows with ``start <= ts < end``; rows without a time are never kept."""
    return ledger.where(
        (F.col("ts") >= utc_instant(start)) & (F.col("ts") < utc_instant(end))
    ).select(*FILTER_COLUMNS)


def drop_self_loops(ledger: DataFrame) -> DataFrame:
    """Rows whose loop flag is set and is not 1; a NULL flag is dropped too."""
    return ledger.where(F.col("is_loop") != 1).select(*FILTER_COLUMNS)


def lookup_transaction(ledger: DataFrame, hashes: Iterable[str] | DataFrame) -> DataFrame:
    """Every ledger row carrying one of the given hashes, compared lower-cased.

    A short list becomes an IN predicate; a DataFrame of hashes (column ``tx_hash``) is
    matched with a semi join, so a lookup batch of any size stays distributed.
    """
    if isinstance(hashes, DataFrame):
        wanted = hashes.select(fold_case("tx_hash").alias("tx_hash")).distinct()
        rows = ledger.join(wanted, "tx_hash", "left_semi")
    else:
        rows = ledger.where(F.col("tx_hash").isin([h.lower() for h in hashes]))
    return rows.select(*LOOKUP_COLUMNS)


def address_history(ledger: DataFrame, address: str, direction: str = "both") -> DataFrame:
    """Rows an address sent, received, or either; a self-transfer appears once."""
    who = F.lit(address).cast("string")
    a = F.lower(who)
    conds: dict[str, Column] = {
        "sent": F.col("src") == a,
        "received": F.col("dst") == a,
        "both": (F.col("src") == a) | (F.col("dst") == a),
    }
    if direction not in conds:
        raise ValueError(f"direction must be one of {sorted(conds)}, not {direction!r}")
    return ledger.where(conds[direction]).select(*HISTORY_COLUMNS)


def preview(frame: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a stable order, a bounded top-k.

    Without ``order_by``, ``frame`` is a clean ledger, shown by time (missing last), hash,
    parties, value and arrival. With it, any frame is ordered by those columns (missing
    values last) and shown whole.
    """
    if order_by is not None:
        return frame.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)
    return (
        frame.select(*PREVIEW_COLUMNS)
        .orderBy(
            F.col("ts").asc_nulls_last(),
            F.col("tx_hash").asc_nulls_last(),
            F.col("src").asc_nulls_last(),
            F.col("dst").asc_nulls_last(),
            F.col("value").asc_nulls_last(),
            F.col("ingested_at").asc_nulls_last(),
        )
        .limit(n)
    )


# Raw columns that identify a delivered row; ``ingested_at`` only records its arrival.
ROW_IDENTITY = [
    "block_time", "sender", "receiver", "coin", "value", "tx_hash", "gas_used", "gas_limit",
    "fee", "sender_type", "receiver_type", "tx_type", "is_loop", "status",
]


def _fold_raw(raw: DataFrame) -> DataFrame:
    return raw.withColumns({c: fold_case(c) for c in ("sender", "receiver", "coin", "tx_hash")})


def dedupe_transfers(raw: DataFrame) -> DataFrame:
    """One row per group of re-delivered copies, keeping the first arrival.

    Copies are equal in every column but ``ingested_at`` (NULL equals NULL, as in any
    grouping). ``min`` is algebraic, so a group of many copies is pre-aggregated on the
    map side and never gathered in one task.
    """
    return (
        _fold_raw(raw)
        .groupBy(*ROW_IDENTITY)
        .agg(F.min("ingested_at").alias("ingested_at"))
    )


def repeated_hashes(raw: DataFrame) -> DataFrame:
    """Hashes on two or more rows, with how many of those rows are distinct and their types.

    Two aggregations: rows are first counted per (hash, row identity), which is also the
    distinct-row count; then per hash. ``tx_types`` holds at most the handful of types.
    """
    per_row = _fold_raw(raw).groupBy(*ROW_IDENTITY).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_row.groupBy("tx_hash")
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.array_sort(F.collect_set("tx_type")).alias("tx_types"),
        )
        .where(F.col("rows") >= 2)
    )


MERGED_COLUMNS = [
    "ts", "src", "dst", "coin", "value", "tx_hash", "tx_type",
    "src_type", "dst_type", "is_loop", "status",
]


def merge_legacy(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Current ledger rows plus legacy rows whose hash the current ledger lacks.

    ``current`` is a clean ledger, or an earlier merge result carrying ``origin``; either
    way its rows keep their origin, so merging again adds nothing. Each hash thus comes
    from one export only.
    """
    if "origin" in current.columns:
        base = current.select(*MERGED_COLUMNS, "origin")
    else:
        base = current.select(*MERGED_COLUMNS, F.lit("current").alias("origin"))
    return base.unionByName(legacy_additions(base, legacy))


def legacy_additions(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Legacy rows whose hash occurs nowhere in ``current``, tagged ``origin='legacy'``."""
    return legacy.join(current.select("tx_hash"), "tx_hash", "left_anti").select(
        *MERGED_COLUMNS, F.lit("legacy").alias("origin")
    )
