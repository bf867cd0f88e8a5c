"""Near-duplicate embeddings by random-hyperplane hashing.

The signs of a vector's products with random hyperplanes are its bucket in a table. Vectors
that share a bucket in one of several tables are compared exactly, in blocks of bounded size,
and the links found are joined into components.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.links import (
    connected_components,
    deal_buckets,
    gather,
    lowest_linked,
    tasks,
    to_compare,
)
from ledgerlens.sources.sinks import cut_lineage

LEAST_COSINE = 0.98
MISSED_SHARE = 1e-5
SEED = 7


def table_shape(rows: int, least_cosine: float, missed: float = MISSED_SHARE) -> tuple[int, int]:
    """Hyperplanes per table and number of tables for ``rows`` vectors.

    Buckets keep a few dozen vectors as the input grows, and a pair at exactly
    ``least_cosine`` shares no bucket with probability ``missed``.
    """
    planes = min(max(round(math.log2(max(rows, 1))) - 5, 4), 40)
    together = (1 - math.acos(least_cosine) / math.pi) ** planes
    return planes, math.ceil(math.log(missed) / math.log(1 - together))


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding, label``.

    Two vectors are linked if their labels are equal and their cosine, in double precision,
    is at least ``least_cosine``. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the lowest ``vec_id`` reached by links and ``kept`` marks that one.

    A vector that is null, zero or has null or non-finite components, and one without a
    label, is linked with nothing. Vectors of different length are never linked.
    """
    usable = F.expr(
        "label IS NOT NULL AND size(embedding) > 0 AND exists(embedding, x -> x <> 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND x = x AND abs(x) < double('infinity'))"
    )
    classes = cut_lineage(
        vectors.where(usable)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    )
    planes, tables = table_shape(classes.count(), least_cosine)

    def hash_signs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["embedding"].to_pylist()
            codes = np.zeros((len(rows), tables), np.int64)
            for size in set(map(len, rows)):
                own = [i for i, r in enumerate(rows) if len(r) == size]
                normals = np.random.default_rng([SEED, size]).standard_normal((size, tables * planes))
                signs = np.array([rows[i] for i in own], float) @ normals > 0
                codes[own] = signs.reshape(-1, tables, planes) @ (1 << np.arange(planes, dtype=np.int64))
            yield pa.record_batch(
                [*batch.columns, pa.array(codes.tolist(), pa.list_(pa.int64()))],
                [*batch.schema.names, "codes"],
            )

    hashed = classes.mapInArrow(
        hash_signs, "label int, embedding array<float>, id long, copies long, codes array<long>"
    )
    members = hashed.select(
        "id",
        "embedding",
        "copies",
        "codes",
        F.lit(False).alias("settled"),
        F.posexplode("codes").alias("table", "code"),
        "label",
    ).withColumn("key", F.xxhash64("label", F.size("embedding"), "table", "code"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in tasks(batches):
            ids, copies = task["id"].to_numpy(), task["copies"].to_numpy()
            unit = np.array(task["embedding"].to_pylist(), float)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            linked = to_compare(task) & (unit @ unit.T >= least_cosine)
            low = lowest_linked(ids, linked)
            # A pair that already shared a bucket in an earlier table was counted there.
            one, other = np.nonzero(linked)
            codes, table = np.array(task["codes"].to_pylist()), task["table"][0].as_py()
            first = ~(codes[one, :table] == codes[other, :table]).any(axis=1)
            n = np.bincount(one[first], copies[other[first]], len(ids)).astype(np.int64)
            found = linked.any(axis=1)
            yield pa.record_batch([pa.array(x[found]) for x in (ids, low, n)], ["id", "low", "n"])

    links = cut_lineage(
        gather(deal_buckets(members)).mapInArrow(compare, "id long, low long, n long")
    )
    components = connected_components(links.select(F.col("id").alias("a"), F.col("low").alias("b")))
    classes = (
        classes.join(links.groupBy("id").agg(F.sum("n").alias("n")), "id", "left")
        .join(components, "id", "left")
        .select("label", "embedding", "id", "copies", "n", "component")
    )
    component = F.coalesce("component", "id", "vec_id")
    return vectors.select(
        "vec_id", F.when(usable, F.col("label")).alias("label"), "embedding"
    ).join(classes, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("n", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
