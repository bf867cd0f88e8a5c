"""Settings sized for the data."""

from __future__ import annotations

from ledgerlens.session import TARGET_PARTITION_BYTES, input_bytes, recommended_settings


def test_partitions_grow_with_the_input():
    small = recommended_settings(10 * 1024**2, total_cores=8)
    big = recommended_settings(100 * 1024**4, total_cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    # A tenth of 100 TB at 256 MB per partition: tens of thousands, which a driver can track.
    assert int(big["spark.sql.shuffle.partitions"]) == 10 * 1024**4 // TARGET_PARTITION_BYTES
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_input_bytes_of_an_export(spark, sf0001):
    assert input_bytes(spark, f"{sf0001}/transfers.parquet") > 0
