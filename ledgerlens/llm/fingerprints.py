"""Document fingerprints: threshold-scaled sketches of word shingles.

A fingerprint keeps every shingle hash in the lower half of the hash range, so it grows with
the document. Two fingerprints can be merged by union, and the share of one that is in
the other estimates containment however unequal the documents are. Everything here is built
from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.sinks import cut_lineage

SHINGLE_WORDS = 5
# The same for all texts, so that any two fingerprints can be compared. A text of 30 words still
# has about 13 hashes; with a sixteenth it would have one or two, and its likeness be chance.
KEPT_FRACTION = 1 / 2

_HASHES = 2.0**64


def kept_hashes(text: Column, words: int = SHINGLE_WORDS, fraction: float = KEPT_FRACTION) -> Column:
    """The sorted hashes below ``fraction`` of the hash range, of all runs of ``words`` words.

    A text with fewer words is one shingle. So that a short text has a fingerprint too, its
    lowest hash is kept wherever it lies; a text without words has none.
    """
    cut = F.lit(int(-(2**63) + fraction * _HASHES))
    found = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def shingles(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(hashes) - (words - 1), F.lit(1)))
        return F.when(
            F.size(hashes) > 0, F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, words)))
        )

    def kept(every: Column) -> Column:
        lowest = F.array_compact(F.array(F.array_min(every)))
        low = F.coalesce(F.filter(every, lambda h: h < cut), lowest)
        return F.sort_array(F.array_union(lowest, low))

    return _bind(_bind(F.transform(found, lambda w: F.xxhash64(w)), shingles), kept)


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with the value computed once for a row however often the body
    uses it."""
    return F.transform(F.array(value), body)[0]


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of two texts that they have in common, 0 to 1. Equal
    fingerprints, empty ones included, give 1."""
    common = F.size(F.array_intersect(a, b))
    every = F.size(a) + F.size(b) - common
    return F.when(every == 0, F.lit(1.0)).otherwise(common / every)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of ``a`` that are also in ``b``; null if ``a`` has
    none."""
    return F.size(F.array_intersect(a, b)) / F.nullif(F.size(a), F.lit(0))


def as_text(hashes: Column) -> Column:
    """A fingerprint as fixed-width hexadecimal numbers in one string."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def followers(docs: DataFrame) -> DataFrame:
    """``doc_id, before, chars_before``: for each document the one before it in ascending
    ``doc_id`` and that one's length. The first document follows the last.

    Documents are dealt out by ranges of ``doc_id`` and ordered within each; only one row of
    each range meets in the window that links the ranges.
    """
    ranges = cut_lineage(
        docs.select("doc_id", F.length("text").alias("chars"))
        .repartitionByRange("doc_id")
        .withColumn("part", F.spark_partition_id())
    )
    inside = Window.partitionBy("part").orderBy("doc_id")
    before = F.lag(F.struct("doc_id", "chars")).over(inside)
    linked = ranges.select("doc_id", "part", before.alias("before"))
    ends = ranges.groupBy("part").agg(F.max(F.struct("doc_id", "chars")).alias("end"))
    across = Window.partitionBy(F.lit(0)).orderBy("part")
    whole = across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entry = ends.select(
        "part", F.coalesce(F.lag("end").over(across), F.last("end").over(whole)).alias("entry")
    )
    return linked.join(entry, "part").select(
        "doc_id",
        F.coalesce("before", "entry")["doc_id"].alias("before"),
        F.coalesce("before", "entry")["chars"].alias("chars_before"),
    )


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited text of it, and how alike they are.

    In the edited text the last quarter of the code points (rounded down) gives way to the
    first as many of the next document by ``doc_id``, or to all of it. The result has
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``, the last two being the likeness to the edited text and to the next document.

    A null text is an empty one. Rows that repeat a ``doc_id`` count once, with the text that
    sorts first; rows without a ``doc_id`` have no place in the order and give no row.
    """
    texts = docs.groupBy("doc_id").agg(F.coalesce(F.min("text"), F.lit("")).alias("text"))
    follows = followers(texts)
    hashes = kept_hashes(F.col("text"))
    openings = texts.join(follows, "doc_id").select(
        F.col("before").alias("doc_id"),
        F.expr("substring(text, 1, chars_before div 4)").alias("opening"),
        hashes.alias("next_hashes"),
    )
    edited = F.expr("concat(substring(text, 1, length(text) - length(text) div 4), opening)")
    return (
        texts.join(openings, "doc_id")
        .select("doc_id", "text", "next_hashes", edited.alias("edited"))
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
            hashes.alias("hashes"),
            kept_hashes(F.col("edited")).alias("edited_hashes"),
            "next_hashes",
        )
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            as_text(F.col("hashes")).alias("fingerprint"),
            as_text(F.col("edited_hashes")).alias("edited_fingerprint"),
            likeness(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
            likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"),
        )
    )
