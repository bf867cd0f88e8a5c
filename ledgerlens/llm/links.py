"""Groups of linked rows: comparing the members of hash buckets, and connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.sinks import cut_lineage

# Members of a bucket compared at once; a larger bucket is dealt out in pairs of blocks.
BLOCK_ROWS = 256


def deal_buckets(members: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal the members of each bucket into tasks in which every needed pair meets once.

    ``members`` has ``key``, ``id`` and ``settled``. Pairs of two settled members need no
    comparison. Each bucket is cut into blocks of settled and of open members, and a task,
    named by ``first`` and ``second``, gets two blocks of which the first is open; ``block``
    is the member's own. Buckets without a needed pair are left out.
    """
    size = members.groupBy("key").agg(
        F.ceil(F.count_if(~F.col("settled")) / block_rows).cast("int").alias("open_blocks"),
        F.ceil(F.count_if("settled") / block_rows).cast("int").alias("settled_blocks"),
        F.count(F.lit(1)).alias("rows"),
    )
    place = F.pmod(F.xxhash64("id"), F.when(F.col("settled"), F.col("settled_blocks")).otherwise(F.col("open_blocks"))).cast("int")
    return (
        members.join(size.where("rows > 1 AND open_blocks > 0"), "key")
        .withColumn("block", place + F.when(F.col("settled"), F.col("open_blocks")).otherwise(0))
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.col("open_blocks") - 1 + F.when(F.col("settled"), 0).otherwise(F.col("settled_blocks")),
                )
            ),
        )
        .withColumn("first", F.least("block", "other"))
        .withColumn("second", F.greatest("block", "other"))
        .drop("rows", "open_blocks", "settled_blocks", "other")
    )


def gather(dealt: DataFrame) -> DataFrame:
    """Bring the rows of each task of ``deal_buckets`` together, one task after the other."""
    task = ["key", "first", "second"]
    return dealt.repartition(*task).sortWithinPartitions(*task, "id")


def tasks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each task, from partitions sorted by ``gather``."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        name = np.stack([batch[c].to_numpy() for c in ("key", "first", "second")], axis=1)
        cuts = np.flatnonzero((name[1:] != name[:-1]).any(axis=1)) + 1
        if held and not np.array_equal(last, name[0]):
            yield pa.Table.from_batches(held)
            held = []
        for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
            if start:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
        last = name[-1]
    if held:
        yield pa.Table.from_batches(held)


def to_compare(task: pa.Table) -> np.ndarray:
    """Which pairs of a task's rows are its own to compare: those of two different blocks, or
    all if it has one block."""
    block = task["block"].to_numpy()
    pairs = block[:, None] != block[None, :]
    if task["first"][0] == task["second"][0]:
        pairs = ~np.eye(len(block), dtype=bool)
    return pairs


def lowest_linked(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For each row the lowest id that it reaches through a symmetric link matrix."""
    lowest = ids.copy()
    near = linked | np.eye(len(ids), dtype=bool)
    while True:
        reached = np.where(near, lowest[None, :], np.iinfo(np.int64).max).min(axis=1)
        if np.array_equal(reached, lowest):
            return lowest
        lowest = reached


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component``: for every end of ``edges`` (columns ``a`` and ``b``) the lowest id
    that it is connected with.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) end when every member
    hangs on the lowest one. Each round is a few joins and groupings, written to the shared
    checkpoint folder; its edges never leave the cluster.
    """
    e = cut_lineage(
        edges.where("a <> b").select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).distinct()
    )
    before = None
    while True:
        mark = e.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v") % 2**40)).first()
        if mark == before:
            return e.select(F.col("v").alias("id"), F.col("u").alias("component")).unionByName(
                e.select(F.col("u").alias("id"), F.col("u").alias("component")).distinct()
            )
        before = mark
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        large = e.join(low, "u").select(F.col("low").alias("u"), "v").where("u <> v").distinct()
        low = large.groupBy("v").agg(F.min("u").alias("low"))
        small = large.join(low, "v").select(F.col("low").alias("u"), F.explode(F.array("u", "v")).alias("v"))
        e = cut_lineage(small.where("u <> v").distinct())
