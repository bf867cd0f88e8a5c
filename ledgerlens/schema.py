"""Declared schemas of the raw exports and of the clean ledger."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw current export: one row per transfer or contract call.
TRANSFERS = T.StructType(
    [
        T.StructField("block_time", T.StringType()),
        T.StructField("sender", T.StringType()),
        T.StructField("receiver", T.StringType()),
        T.StructField("coin", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("tx_hash", T.StringType()),
        T.StructField("gas_used", T.DoubleType()),
        T.StructField("gas_limit", T.DoubleType()),
        T.StructField("fee", T.DoubleType()),
        T.StructField("sender_type", T.StringType()),
        T.StructField("receiver_type", T.StringType()),
        T.StructField("tx_type", T.StringType()),
        T.StructField("is_loop", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# Older export in its reordered 18-column layout; always bound by name.
LEGACY_TRANSFERS = T.StructType(
    [
        T.StructField("sender", T.StringType()),
        T.StructField("receiver_type", T.StringType()),
        T.StructField("tx_hash", T.StringType()),
        T.StructField("fee", T.DoubleType()),
        T.StructField("is_loop", T.IntegerType()),
        T.StructField("use_price", T.DoubleType()),
        T.StructField("gas_limit", T.DoubleType()),
        T.StructField("gas_used", T.DoubleType()),
        T.StructField("sender_type", T.StringType()),
        T.StructField("tx_type", T.StringType()),
        T.StructField("rate", T.DoubleType()),
        T.StructField("rank", T.DoubleType()),
        T.StructField("receiver", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("epoch_seconds", T.IntegerType()),
        T.StructField("coin", T.StringType()),
        T.StructField("status", T.IntegerType()),
    ]
)

WATCHLIST = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("note", T.StringType()),
    ]
)

TOKENS = T.StructType(
    [
        T.StructField("contract_address", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("decimals", T.IntegerType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("listed_at", T.TimestampType()),
    ]
)

# Clean ledger: the shape every operator after ingestion works on.
LEDGER = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("src", T.StringType()),
        T.StructField("dst", T.StringType()),
        T.StructField("coin", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("tx_hash", T.StringType()),
        T.StructField("gas_used", T.DoubleType()),
        T.StructField("gas_limit", T.DoubleType()),
        T.StructField("fee", T.DoubleType()),
        T.StructField("src_type", T.StringType()),
        T.StructField("dst_type", T.StringType()),
        T.StructField("tx_type", T.StringType()),
        T.StructField("is_loop", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

LEDGER_COLUMNS = [f.name for f in LEDGER.fields]
