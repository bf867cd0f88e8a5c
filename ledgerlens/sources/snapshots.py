"""Keyed tables kept as append-only snapshots, for upserts without rewriting files.

A snapshot table is a folder partitioned by ``snapshot=<n>``. An upsert reads the newest
snapshot, lets incoming rows replace stored rows with the same key, and appends the result as
snapshot ``n + 1`` only when something changed. Readers take the newest snapshot, which
partition pruning reduces to a listing plus one partition's files. Nothing is ever deleted,
so an interrupted upsert leaves the previous snapshot intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.fs import exists
from ledgerlens.sources.sinks import checkpoint_dir, cut_lineage, write_whole

SNAPSHOT = "snapshot"


def latest_snapshot_id(spark: SparkSession, path: str) -> int | None:
    """Number of the newest snapshot at ``path``, or None if there is no table yet."""
    if not exists(spark, path):
        return None
    row = spark.read.parquet(path).select(F.max(SNAPSHOT)).first()
    return None if row is None or row[0] is None else int(row[0])


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest snapshot's rows (without the snapshot column), or None."""
    latest = latest_snapshot_id(spark, path)
    if latest is None:
        return None
    return spark.read.parquet(path).where(F.col(SNAPSHOT) == latest).drop(SNAPSHOT)


def upsert_snapshot(incoming: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Merge ``incoming`` into the keyed table at ``path``; returns the table's newest rows.

    Rows of ``incoming`` replace stored rows with the same key; other stored rows stay. If
    the merged table equals the stored one, nothing is written.
    """
    spark = incoming.sparkSession
    latest = latest_snapshot_id(spark, path)
    columns = incoming.columns
    if latest is None:
        merged = incoming
        next_id = 0
    else:
        current = read_latest(spark, path).select(*columns)
        kept = current.join(incoming.select(*key), key, "left_anti")
        merged = kept.unionByName(incoming)
        changed = not (
            merged.exceptAll(current).isEmpty() and current.exceptAll(merged).isEmpty()
        )
        if not changed:
            return current
        next_id = latest + 1
        # Materialise before appending, so the write never reads the folder it adds to.
        checkpoint_dir(spark)
        merged = merged.transform(cut_lineage)
    write_whole(merged, path, f"{path}/{SNAPSHOT}={next_id}")
    return read_latest(spark, path).select(*columns)


def replace_snapshot(frame: DataFrame, path: str) -> DataFrame:
    """Make ``frame`` the newest snapshot at ``path``, unless it equals the present one by row
    count and sum of row hashes; returns the table's newest rows."""
    spark = frame.sparkSession

    def mark(rows: DataFrame) -> tuple:
        hashes = F.xxhash64(*frame.columns).cast("decimal(20,0)")
        return tuple(rows.agg(F.count(F.lit(1)), F.sum(hashes)).first())

    latest = latest_snapshot_id(spark, path)
    if latest is None or mark(frame) != mark(read_latest(spark, path)):
        write_whole(frame, path, f"{path}/{SNAPSHOT}={0 if latest is None else latest + 1}")
    return read_latest(spark, path).select(*frame.columns)
