"""Table sinks and the shared folders jobs write to.

Jobs never overwrite or delete: every run writes into a fresh folder of its own, so a path
that came from a setting or an argument is only ever added to.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.fs import exists, publish

# Session setting naming the shared folder job outputs go to; falls back to the warehouse.
OUTPUT_DIR_CONF = "spark.ledgerlens.output.dir"


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: the session's setting, else its SQL warehouse."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get(
        "spark.sql.warehouse.dir"
    )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, under the output root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{output_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Only when the session names none is one set, under the output root, so that
    ``DataFrame.checkpoint`` can cut lineage in iterative jobs.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{output_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Write ``df`` as a new table at ``path`` and return the table as read back.

    The write fails if ``path`` already exists; the returned DataFrame has no lineage
    back to the inputs, so later stages start from the stored table.
    """
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(fmt).load(path)


def write_whole(frame: DataFrame, table: str, target: str) -> None:
    """Write ``frame`` as the folder ``target`` inside ``table``, unless it is there already.

    Each attempt gets a hidden folder of its own and is renamed when complete, so readers of
    the table never see part of a write.
    """
    spark = frame.sparkSession
    if not exists(spark, target):
        attempt = f"{table}/_attempts/{uuid.uuid4().hex}"
        frame.write.parquet(attempt)
        publish(spark, attempt, target)


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` checkpointed into the shared checkpoint folder, computed once.

    A reliable checkpoint otherwise computes its input twice (once for the action, once to
    write it), so the input is persisted while it is written and released afterwards.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist()
    try:
        return cached.checkpoint()
    finally:
        cached.unpersist()
