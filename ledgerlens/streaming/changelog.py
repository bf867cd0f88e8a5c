"""An exactly-once changelog sink for streaming aggregations in update mode.

Each micro-batch's changed rows are written under ``<table>/batch_id=<n>``. Spark replays a
batch with the same id and the same data after a failure, so a batch whose folder already
exists is skipped. The folder appears whole, by renaming a finished attempt, so a write that
broke off leaves nothing to readers or to the replay, and restarts neither lose nor duplicate
rows. The file system's rename must be atomic. The current table is the newest row per key, read
with one grouping.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.sinks import write_whole

BATCH = "batch_id"


def changelog_writer(table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's rows to the changelog at ``table``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch, table, batch_id)

    return write


def write_batch_once(frame: DataFrame, table: str, batch_id: int) -> None:
    """Append ``frame`` as batch ``batch_id`` of ``table`` unless that batch is committed."""
    write_whole(frame, table, f"{table}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """Every row written to a batch-foldered table, without the batch column."""
    return spark.read.parquet(table).drop(BATCH)


def read_current(spark: SparkSession, table: str, key: list[str]) -> DataFrame:
    """The newest row per key of a changelog table (without the batch column)."""
    log = spark.read.parquet(table)
    values = [c for c in log.columns if c not in key and c != BATCH]
    latest = log.groupBy(*key).agg(
        F.max_by(F.struct(*values), F.col(BATCH)).alias("_row")
    )
    return latest.select(*key, *[F.col(f"_row.{c}").alias(c) for c in values])
