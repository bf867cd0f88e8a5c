"""Near-duplicate documents by min-max hashing.

Every random permutation of a document's shingle hashes gives two signature values, its
minimum and its maximum (Ji et al., 2013), so half the hash evaluations are needed. Bands of
signature values are bucket keys, and documents that share a bucket are candidates.

Links are confirmed on whole shingle sets. First each member of a bucket is compared with the
bucket's lowest document. Members that are still apart afterwards are compared with each
other, in bounded blocks; members already joined are not, so a large group of copies costs
in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.blocks import text_blocks, texts_of
from ledgerlens.llm.links import (
    connected_components,
    deal_buckets,
    gather,
    lowest_linked,
    tasks,
    to_compare,
)
from ledgerlens.llm.words import hash_runs, mix
from ledgerlens.operators.skew import broadcast_if_small
from ledgerlens.sources.sinks import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
# 28 bands of 5 values, two from each of 70 permutations: a pair at similarity 0.8 shares a
# bucket with probability 0.99998.
BANDS = 28
BAND_VALUES = 5

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, in order. Words are what ASCII white space separates."""
    symbols = np.frombuffer(text.strip(), np.uint8)
    if not len(symbols):
        return np.zeros(0, np.uint64)
    white = _WHITE[symbols]
    starts = np.flatnonzero(~white & np.concatenate([[True], white[:-1]]))
    return hash_runs(symbols, starts, white)


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words, with A-Z in lower case. A text
    with fewer words is one shingle; one without words has none."""
    hashes = word_hashes(text.encode().lower())
    words = min(words, len(hashes))
    found = np.zeros(len(hashes) - words + 1 if words else 0, np.uint64)
    for i in range(words):
        found = mix(found + hashes[i : len(hashes) - words + 1 + i])
    return np.unique(found)


def band_keys(sets: list[np.ndarray], bands: int = BANDS, values: int = BAND_VALUES) -> np.ndarray:
    """Bucket keys of non-empty shingle sets, a row for each: hashes of ``values`` signature
    values each, taken from the minimum and maximum of every permutation."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    seeds = mix(np.arange(1, bands * values // 2 + 1, dtype=np.uint64))
    signature = np.empty((bands * values, len(sets)), np.uint64)
    for i, seed in enumerate(seeds):
        permuted = mix(flat ^ seed)
        signature[2 * i] = np.minimum.reduceat(permuted, starts)
        signature[2 * i + 1] = np.maximum.reduceat(permuted, starts)
    keys = np.arange(bands, dtype=np.uint64)[:, None] + np.zeros(len(sets), np.uint64)
    # A band takes its values from different permutations.
    for part in signature.reshape(values, bands, len(sets)):
        keys = mix(keys ^ part)
    return keys.T.view(np.int64)


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, digest, bands``: the size and digest of every document's shingle
    set and its bucket keys."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets = [shingle_set(t, words) for t in texts_of(block)]
            full = [s for s in sets if len(s)]
            keys = iter(band_keys(full).tolist() if full else [])
            columns = [
                block["doc_id"],
                pa.array(map(len, sets), pa.int64()),
                pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.array([next(keys) if len(s) else [] for s in sets], pa.list_(pa.int64())),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "digest", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, bands array<long>"
    )


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """``id, shingles``: the whole shingle set of every document."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            sets = [shingle_set(t, words).tobytes() for t in texts_of(block)]
            yield pa.record_batch([block["doc_id"], pa.array(sets, pa.binary())], ["id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "id long, shingles binary")


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose shingle sets have at least ``percent`` in common."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch["one"].to_pylist(), batch["other"].to_pylist()):
                x, y = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return (
        pairs.join(sets.withColumnsRenamed({"id": "a", "shingles": "one"}), "a")
        .join(sets.withColumnsRenamed({"id": "b", "shingles": "other"}), "b")
        .mapInArrow(run, "a long, b long")
    )


def common_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many members each two of the sets have in common, by products of 0/1 matrices of
    at most ``columns`` members at a time."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, member, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[member] > 1
    member, owner = np.unique(member[shared], return_inverse=True)[1], owner[shared]
    order = np.argsort(member, kind="stable")
    member, owner = member[order], owner[order]
    counts = np.zeros((len(sets), len(sets)))
    for start in range(0, int(member[-1]) + 1 if len(member) else 0, columns):
        part = slice(*np.searchsorted(member, [start, start + columns]))
        holds = np.zeros((len(sets), columns), np.float32)
        holds[owner[part], member[part] - start] = 1
        counts += holds @ holds.T
    return counts


def near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Two documents are linked if their sets of ``words``-word shingles have at least
    ``percent`` of their union in common. ``component_id`` is the lowest ``doc_id`` that a
    document reaches by links, itself included, and ``kept`` marks that document.

    A text that is null or has no words has no shingles and is linked with nothing. Rows that
    repeat a ``doc_id`` are one document having the links of each; a row without ``doc_id``
    is linked with nothing and kept.
    """
    sketches = cut_lineage(sketch(docs, words))
    classes = (
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("c"))
        .select("digest", F.col("c.doc_id").alias("id"), F.col("c.n_shingles").alias("n"), "c.bands")
    )
    members = classes.select("id", "n", F.explode("bands").alias("key"))
    lowest = (
        members.groupBy("key")
        .agg(F.min(F.struct("id", "n")).alias("low"), F.count(F.lit(1)).alias("rows"))
        .where("rows > 1")
        .select("key", F.col("low.id").alias("low"), F.col("low.n").alias("low_n"))
    )
    shared = cut_lineage(members.join(lowest, "key"))
    sets = cut_lineage(
        full_sets(
            docs.join(
                broadcast_if_small(shared.select(F.col("id").alias("doc_id")).distinct()),
                "doc_id",
                "left_semi",
            ),
            words,
        )
    )
    near_size = f"100 * least(n, low_n) >= {percent} * greatest(n, low_n)"
    pairs = shared.where("id <> low").where(near_size).select(F.col("low").alias("a"), F.col("id").alias("b"))
    stars = connected_components(confirm(pairs.distinct(), sets, percent))

    # Members of a bucket that its lowest one didn't join are compared with all others.
    joined = shared.where("id <> low").join(stars, "id", "left").select(
        "key", "id", F.coalesce("component", "id").alias("component")
    )
    largest = (
        joined.groupBy("key", "component")
        .agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("key")
        .agg(F.max_by("component", F.struct("rows", "component")).alias("largest"))
    )
    apart = joined.join(largest, "key").select(
        "key", "id", (F.col("component") == F.col("largest")).alias("settled")
    )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in tasks(batches):
            ids = task["id"].to_numpy()
            own = [np.frombuffer(s, np.uint64) for s in task["shingles"].to_pylist()]
            both = common_counts(own)
            size = np.array([len(s) for s in own])
            every = size[:, None] + size[None, :] - both
            low = lowest_linked(ids, to_compare(task) & (100 * both >= percent * every))
            linked = low != ids
            yield pa.record_batch([pa.array(low[linked]), pa.array(ids[linked])], ["a", "b"])

    late = gather(deal_buckets(apart).join(sets, "id")).mapInArrow(compare, "a long, b long")
    components = connected_components(
        late.unionByName(stars.select(F.col("component").alias("a"), F.col("id").alias("b")))
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "id", "doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", "digest")
        .join(classes.select("digest", "id"), "digest", "left")
        .join(components, "id", "left")
        .select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            F.col("doc_id").eqNullSafe(component).alias("kept"),
        )
    )
