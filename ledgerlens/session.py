"""Session settings sized for the data, for jobs that build their own session.

The jobs themselves never change session settings; a deployment can start from these.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

# Aim for shuffle partitions of about this many bytes (after adaptive coalescing).
TARGET_PARTITION_BYTES = 256 * 1024 * 1024
# Shuffle bytes per input byte: jobs read few columns and aggregate before they shuffle.
SHUFFLE_SHARE = 0.1
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def recommended_settings(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Settings for jobs over ``input_bytes`` of Parquet on ``total_cores`` executor cores.

    Shuffle partitions are sized so each holds about ``TARGET_PARTITION_BYTES`` of the
    largest shuffle (at least two per core); adaptive execution merges the small ones and
    splits skewed join partitions. Scan splits match the shuffle target. Streaming state
    goes to RocksDB, since the feature state holds one row per address.
    """
    shuffle_bytes = input_bytes * SHUFFLE_SHARE
    partitions = max(2 * total_cores, math.ceil(shuffle_bytes / TARGET_PARTITION_BYTES))
    size = f"{TARGET_PARTITION_BYTES // (1024 * 1024)}m"
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    }


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``, from the file system's content summary."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def apply_missing(spark: SparkSession, settings: dict[str, str]) -> dict[str, str]:
    """Set each setting the session does not already have; returns the ones applied."""
    applied = {}
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
            applied[key] = value
    return applied
