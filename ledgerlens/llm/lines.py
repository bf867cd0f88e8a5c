"""Removal of lines that an earlier document has too, such as menus, notices and licences.

Every line of some length becomes a pair of hashes with its place. The places are partitioned
by ranges of the hashes and sorted by document and position, so the first document with a line
streams by ahead of all others that have it. What comes back is no text but a keep bitmap per
document, compressed to the words that lose a line. Everything here is built from DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.columns import lower_ascii
from ledgerlens.sources.sinks import new_run_dir, write_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
LEAST_CHARS = 10
# A line is common if its group of hashes, one of 65,536, has over one 2,000th of all lines.
# So at most 2,000 groups are.
GROUP_BITS = 16
COMMON_SHARE = 2000
# Lines that one word of a bitmap stands for.
WORD = 64


def line_places(docs: DataFrame) -> DataFrame:
    """``high, low, doc_id, text_hash, position`` of every line that may be removed: two hashes
    of its key, the key being the line without outer white space and with A-Z in lower case."""
    lines = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n"))
    )
    key = lower_ascii(F.btrim("col", F.lit(WHITE_SPACE)))
    keyed = lines.select("doc_id", "text_hash", F.col("pos").alias("position"), key.alias("key"))
    return keyed.where(F.char_length("key") >= LEAST_CHARS).select(
        F.xxhash64("key").alias("high"),
        F.xxhash64(F.lit(1), "key").alias("low"),
        "doc_id",
        "text_hash",
        "position",
    )


def with_slices(places: DataFrame) -> DataFrame:
    """``places`` with ``slices``, in how many parts the places of a line are dealt out, and the
    ``slice`` of each. Only common lines have more than one; a document is in one slice."""
    group = F.shiftrightunsigned("high", 64 - GROUP_BITS)
    counts = places.groupBy(group.alias("_group")).agg(F.count(F.lit(1)).alias("_n"))
    share = F.col("_n") * COMMON_SHARE / places.count()
    common = counts.select("_group", F.ceil(share).alias("slices")).where("slices > 1")
    return (
        places.withColumn("_group", group)
        .join(F.broadcast(common), "_group", "left")
        .drop("_group")
        .withColumn("slices", F.coalesce("slices", F.lit(1)))
        .withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.col("slices")))
    )


def repeated_places(places: DataFrame) -> DataFrame:
    """The places whose line a document with a lower ``doc_id`` has too.

    A common line's slices are looked through separately. What remains of them then, the first
    document of each slice, is compared once more.
    """
    sliced = with_slices(places).repartitionByRange("high", "low", "slice")
    in_order = Window.partitionBy("high", "low", "slice").orderBy("doc_id", "position")
    seen = sliced.withColumn("first", F.first("doc_id").over(in_order))
    later = F.col("doc_id") > F.col("first")
    ends = Window.partitionBy("high", "low").orderBy("doc_id", "position")
    firsts = seen.where(~later & (F.col("slices") > 1)).withColumn("first", F.first("doc_id").over(ends))
    return seen.where(later).unionByName(firsts.where(later)).select("doc_id", "text_hash", "position")


def keep_bitmaps(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, n_dropped, keep`` of every document that loses a line. ``keep`` has
    the words of its bitmap that are not all ones, as ``word`` and ``bits``: line ``i`` (from 0)
    stays if bit ``i % 64`` of word ``i div 64`` is set.

    Lines count as equal if they are after outer white space is removed and A-Z put in lower
    case; those with fewer than ``LEAST_CHARS`` characters then always stay. All lines of the
    lowest ``doc_id`` with a line stay, also if it has the line several times. Rows that repeat a
    ``doc_id`` are one document, with a bitmap for each different text (``text_hash`` is Spark's
    ``xxhash64``). Rows without ``doc_id`` lose nothing and no other loses a line for them.
    """
    folder = new_run_dir(docs.sparkSession, "line_places")
    places = write_table(line_places(docs), folder)
    words = (
        repeated_places(places)
        .groupBy("doc_id", "text_hash", F.floor(F.col("position") / WORD).cast("int").alias("word"))
        .agg(F.expr(f"~bit_or(shiftleft(1L, position % {WORD}))").alias("bits"))
    )
    return words.groupBy("doc_id", "text_hash").agg(
        F.sum(WORD - F.bit_count("bits")).alias("n_dropped"),
        F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("keep"),
    )


def _all_words(keep: Column) -> Column:
    """The words of a compressed bitmap up to its last one, those that it leaves out included."""

    def with_gap(entry: Column, i: Column) -> Column:
        before = F.coalesce(F.get(keep, i - 1)["word"], F.lit(-1))
        gap = F.array_repeat(F.lit(-1).cast("long"), entry["word"] - before - 1)
        return F.concat(gap, F.array(entry["bits"]))

    return F.flatten(F.transform(keep, with_gap))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the lines removed that ``keep_bitmaps`` drops, and with ``n_dropped``, their
    number. A text that loses nothing stays as it is, null too."""
    bitmaps = keep_bitmaps(docs).select(
        F.col("doc_id").alias("_doc"),
        F.col("text_hash").alias("_hash"),
        F.col("n_dropped").alias("_dropped"),
        _all_words(F.col("keep")).alias("_words"),
    )
    same_text = (F.col("doc_id") == F.col("_doc")) & (F.xxhash64("text") == F.col("_hash"))

    def stays(_: Column, i: Column) -> Column:
        word = F.get(F.col("_words"), F.floor(i / WORD).cast("int"))
        return F.getbit(F.coalesce(word, F.lit(-1).cast("long")), i % WORD) == 1

    left = F.array_join(F.filter(F.split("text", "\n"), stays), "\n")
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "n_dropped")]
    return docs.join(bitmaps, same_text, "left").select(
        *others,
        F.when(F.col("_words").isNull(), F.col("text")).otherwise(left).alias("text"),
        F.coalesce("_dropped", F.lit(0)).alias("n_dropped"),
    )


def line_report(docs: DataFrame) -> DataFrame:
    """``doc_id, n_lines, n_dropped, kept_sha256`` for every row: its lines before any are
    dropped, how many are, and the digest of what is left. A null text is one empty line."""
    counted = docs.select("doc_id", "text", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).alias("_n"))
    return without_repeated_lines(counted).select(
        "doc_id",
        F.col("_n").cast("long").alias("n_lines"),
        F.col("n_dropped").cast("long").alias("n_dropped"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"),
    )
