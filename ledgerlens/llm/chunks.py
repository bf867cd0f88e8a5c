"""Repeated passages by content-defined chunks.

A gear hash rolls over the bytes of a text, and a chunk ends wherever the hash is the lowest of
``WINDOW`` neighbouring ones. The ends depend on the bytes nearby alone, so an insertion shifts
no chunk behind it, and a passage gives the same chunks in every document. Chunks are compared
by digest, together with the bytes their start depends on. From the chunks that match, a passage
is followed byte by byte to its real edges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.blocks import text_blocks, texts_of
from ledgerlens.sources.sinks import cut_lineage

# The hash at a place covers the CONTEXT bytes up to it.
CONTEXT = 32
# Chunks hold up to WINDOW bytes, half of that on average. Any passage of CONTEXT + 4 * WINDOW
# bytes, about 50 short words, has a whole chunk that doesn't depend on what surrounds it.
WINDOW = 56
# A text that repeats itself at once, such as one repeated letter, is cut every LONGEST.
LONGEST = 256
# Bytes that count as a passage; shorter ones, common phrases, stay.
PASSAGE_BYTES = 160
# How far a passage may go on beyond its matching chunks.
REACH = LONGEST + CONTEXT + 2 * WINDOW

_GEAR = np.random.default_rng(32).integers(0, 2**32, 256, np.uint32)


def _slide(pick: np.ufunc, values: np.ndarray) -> np.ndarray:
    """``pick`` (minimum or maximum) of the ``WINDOW`` values from each place on."""
    width = 1
    while width < WINDOW:
        step = min(width, WINDOW - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def chunk_ends(text: bytes) -> list[int]:
    """Where the chunks of a text end, the end of the text included."""
    rolled = _GEAR[np.frombuffer(text, np.uint8)]
    width = 1
    while width < CONTEXT:  # afterwards each place holds the gear hash of the bytes up to it
        rolled[width:] += rolled[:-width] << np.uint32(width)
        width *= 2
    lowest = np.zeros(0, np.int64)
    if len(text) >= WINDOW:
        # The greatest minimum of the windows around a place is its own hash if it is one.
        minima = np.pad(_slide(np.minimum, rolled), WINDOW - 1)
        lowest = np.flatnonzero(_slide(np.maximum, minima) == rolled)
        new = np.ones(len(lowest), bool)
        new[1:] = rolled[lowest[1:]] != rolled[lowest[:-1]]
        lowest = lowest[new]
    ends = np.append(lowest + 1, len(text))
    gaps = np.flatnonzero(np.diff(ends, prepend=0) > LONGEST)
    forced = [np.arange(ends[i - 1] if i else 0, ends[i], LONGEST)[1:] for i in gaps]
    return np.unique(np.concatenate([ends, *forced])).tolist()


def text_chunks(docs: DataFrame) -> DataFrame:
    """``digest, doc_id, start, stop`` for every chunk of every non-empty text, in bytes, each
    with the ``CONTEXT`` bytes before it. A chance match of digests does no harm, as
    ``to_real_edges`` compares the matching ranges once more."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            digests, ids, starts, stops = [], [], [], []
            for doc_id, text in zip(block["doc_id"].to_pylist(), texts_of(block)):
                raw = text.encode()
                ends = chunk_ends(raw) if raw else []
                begins = [max(end - CONTEXT, 0) for end in [0, *ends[:-1]][: len(ends)]]
                digests += [blake2b(raw[a:b], digest_size=8).digest() for a, b in zip(begins, ends)]
                ids += [doc_id] * len(ends)
                starts += begins
                stops += ends
            yield pa.record_batch(
                [
                    pa.array(np.frombuffer(b"".join(digests), np.int64)),
                    pa.array(ids, pa.int64()),
                    pa.array(starts, pa.int32()),
                    pa.array(stops, pa.int32()),
                ],
                ["digest", "doc_id", "start", "stop"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "digest long, doc_id long, start int, stop int"
    )


def shared_start(a: bytes, b: bytes) -> int:
    """How many bytes two strings have in common from their start on."""
    size = min(len(a), len(b))
    differ = np.frombuffer(a[:size], np.uint8) != np.frombuffer(b[:size], np.uint8)
    return int(differ.argmax()) if differ.any() else size


def to_real_edges(matches: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc_id, start, stop``: the ranges of ``matches`` grown on both sides as long as the text
    goes on like that of document ``first``, which has the same bytes ``shift`` places on. Ranges
    that differ from it are left out."""
    raw = F.col("text").cast("binary")
    texts = docs.select("doc_id", raw.alias("raw"))
    around = [
        F.expr("xxhash64(substring(raw, start + 1, stop - start))").alias("body"),
        F.expr(f"substring(raw, greatest(start - {REACH}, 0) + 1, least(start, {REACH}))").alias("before"),
        F.expr(f"substring(raw, stop + 1, {REACH})").alias("after"),
    ]
    place = ["first", "first_start", "first_stop"]
    places = matches.withColumns(
        {"first_start": F.col("start") + F.col("shift"), "first_stop": F.col("stop") + F.col("shift")}
    )
    own = places.join(texts, "doc_id").select("doc_id", "start", "stop", *place, *around)
    firsts = (
        places.select(*place)
        .distinct()
        .toDF("doc_id", "start", "stop")
        .join(texts, "doc_id")
        .select("doc_id", "start", "stop", *around)
        .toDF(*place, "body", "first_before", "first_after")
    )

    def grow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, first_before, after, first_after = (
                batch[n].to_pylist() for n in ("before", "first_before", "after", "first_after")
            )
            left = [shared_start(a[::-1], b[::-1]) for a, b in zip(before, first_before)]
            right = [shared_start(a, b) for a, b in zip(after, first_after)]
            start = batch["start"].to_numpy() - np.array(left, np.int32)
            stop = batch["stop"].to_numpy() + np.array(right, np.int32)
            yield pa.record_batch(
                [batch["doc_id"], pa.array(start), pa.array(stop)], ["doc_id", "start", "stop"]
            )

    return own.join(firsts, [*place, "body"]).mapInArrow(grow, "doc_id long, start int, stop int")


def repeated_passages(docs: DataFrame, passage_bytes: int = PASSAGE_BYTES) -> DataFrame:
    """``doc_id, start, stop``: byte ranges that repeat a document with a lower ``doc_id``.

    Chunks that such a document has too are followed to the edges of what the text shares with
    the first document that has them. Ranges that touch make one passage, which counts if it
    holds ``passage_bytes`` or more.
    """
    chunks = text_chunks(docs)
    first = (
        chunks.groupBy("digest")
        .agg(F.min(F.struct("doc_id", "start")).alias("low"), F.max("doc_id").alias("last"))
        .where("low.doc_id < last")
        .select("digest", F.col("low.doc_id").alias("first"), F.col("low.start").alias("first_start"))
    )
    repeats = (
        chunks.join(first, "digest")
        .where("doc_id > first")
        .select("doc_id", "start", "stop", "first", (F.col("first_start") - F.col("start")).alias("shift"))
    )
    in_text = Window.partitionBy("doc_id").orderBy("start", "stop")
    goes_on = (
        (F.lag("stop").over(in_text) >= F.col("start"))
        & (F.lag("first").over(in_text) == F.col("first"))
        & (F.lag("shift").over(in_text) == F.col("shift"))
    )
    matches = cut_lineage(
        repeats.withColumn("opens", F.when(goes_on, 0).otherwise(1))
        .withColumn("run", F.sum("opens").over(in_text))
        .groupBy("doc_id", "run", "first", "shift")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("run")
    )
    reached = F.max("stop").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    return (
        to_real_edges(matches, docs)
        .withColumn("opens", F.when(reached >= F.col("start"), 0).otherwise(1))
        .withColumn("run", F.sum("opens").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .where(F.col("stop") - F.col("start") >= passage_bytes)
        .drop("run")
    )


def passage_report(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, spans`` for every document: what taking out its
    repeated passages would remove.

    A null or empty text has no passages. Rows that repeat a ``doc_id`` are one document.
    """
    spans = repeated_passages(docs).groupBy("doc_id").agg(
        F.sum(F.col("stop") - F.col("start")).alias("n_removed"),
        F.count(F.lit(1)).alias("n_spans"),
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"),
    )
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return (
        docs.select("doc_id", size.alias("n_bytes"))
        .groupBy("doc_id")
        .agg(F.max("n_bytes").alias("n_bytes"))
        .join(spans, "doc_id", "left")
        .select(
            "doc_id",
            "n_bytes",
            F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
            F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
            F.coalesce("spans", F.array().cast("array<struct<start:int,stop:int>>")).alias("spans"),
        )
    )
