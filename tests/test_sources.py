"""Readers and writers: declared schemas, CSV layouts and round trips."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.ledger import normalize_transfers
from ledgerlens.sources.tables import SchemaMismatch, read_transfers
from tests.builders import transfers

ROWS = [
    dict(t=0, sender="0xA1", receiver="0xb2", value=1.5),
    dict(t=60, sender="0xb2", receiver=None, value=0.0, tx_type="createContract"),
    dict(t=120, sender="0xc3", receiver="0xa1", value=None, status=None),
]


def _fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="ledgerlens-io-"), name)


def test_declared_schema_fails_on_missing_or_mistyped(spark):
    base = transfers(spark, ROWS)
    missing = _fresh("missing.parquet")
    base.drop("fee").write.parquet(missing)
    with pytest.raises(SchemaMismatch, match="fee"):
        read_transfers(spark, missing)
    mistyped = _fresh("mistyped.parquet")
    base.withColumn("status", F.col("status").cast("string")).write.parquet(mistyped)
    with pytest.raises(SchemaMismatch, match="status"):
        read_transfers(spark, mistyped)


def test_reordered_columns_bind_by_name(spark):
    base = transfers(spark, ROWS)
    path = _fresh("reordered.parquet")
    base.select(*reversed(base.columns)).write.parquet(path)
    assert read_transfers(spark, path).collect() == base.collect()


def _as_csv_layout(ledger):
    return ledger.select(
        F.date_format("ts", "yyyy/MM/dd, HH:mm:ss").alias("timestamp"),
        F.col("src").alias("from"), F.col("dst").alias("to"), "coin", "value",
        F.col("tx_hash").alias("transHash"), F.col("gas_used").alias("gasUsed"),
        F.col("gas_limit").alias("gaslimit"), "fee", F.col("src_type").alias("fromType"),
        F.col("dst_type").alias("toType"), F.col("tx_type").alias("transType"),
        F.col("is_loop").alias("isLoop"), "status",
    )
