"""Collocations: phrases whose words come together more often than their frequency explains.

Set-oriented mining after Houtsma and Swami (SETM). Where each phrase occurs is a relation of
places, stored in the order of the text. Two frequent phrases that start one word apart make a
phrase that is one word longer, found by a merge join; the longer phrases are counted, and only
the places of frequent ones are kept for the next length. As a phrase is never more frequent
than its parts, none is missed.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.manifest import numbered
from ledgerlens.operators.skew import split_hot_join
from ledgerlens.sources.fs import remove_own
from ledgerlens.sources.sinks import cut_lineage, new_run_dir, write_table

LEAST_COUNT = 30
MOST_WORDS = 4
# A phrase gives way to a longer one that has at least this percentage of its occurrences.
COVERED_PERCENT = 80
TOP = 2000
PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
UNKNOWN = "und"
# The candidates of a language are ranked in so many parts first, and their best ones together.
RANKING_PARTS = 64
# Consecutive places that are joined together, and the bits that tell a place within them.
TILE = 16
OFFSET_BITS = 5
# Two ids make one number: exact for up to four billion frequent phrases of a length.
ID_BITS = 32


def words_in_pieces(docs: DataFrame) -> DataFrame:
    """``lang, word, following, place`` for every word. A piece has no punctuation and no line
    break; ``following`` is null for its last word. Words side by side have consecutive places."""
    # With one kind of end, one kind of space and A-Z in lower case, no pattern is needed.
    plain = F.translate(
        "text", ascii_uppercase + PIECE_ENDS + "\t", ascii_lowercase + "\n" * len(PIECE_ENDS) + " "
    )
    pieces = docs.select(
        F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.explode(F.split(plain, "\n")).alias("piece")
    )
    words = F.array_remove(F.split("piece", " "), "")
    return pieces.select("lang", words.alias("words")).select(
        "lang", F.posexplode("words").alias("position", "word"), F.col("words")
    ).select(
        "lang",
        "word",
        F.get("words", F.col("position") + 1).alias("following"),
        F.monotonically_increasing_id().alias("place"),
    )


def numbered_groups(groups: DataFrame) -> DataFrame:
    """``groups`` with an ``id`` for each, from 0 for the most frequent one: small numbers take
    less room in the relations and shuffles that are full of them."""
    whole = numbered(cut_lineage(groups).withColumn("_all", F.lit(0)), "_all", [F.desc("a")])
    return whole.withColumnRenamed("position", "id").drop("_all", "size")


def places_of_words(docs: DataFrame, words: DataFrame) -> DataFrame:
    """``tile, offset, left, right``: where two frequent words stand side by side, by their ids.
    A tile is named by its first place. The text shows both words at once, so that this first
    join needs no shuffle."""
    ids = words.select(F.struct("lang", F.col("phrase").alias("word")).alias("word"), "id")
    offset = F.col("place") % TILE
    pairs = words_in_pieces(docs).where(F.col("following").isNotNull()).select(
        (F.col("place") - offset).alias("tile"),
        offset.cast("int").alias("offset"),
        F.struct("lang", "word").alias("word"),
        F.struct("lang", F.col("following").alias("word")).alias("following"),
    )
    left = split_hot_join(pairs, ids.withColumnRenamed("id", "left"), "word", "word").drop("word")
    both = split_hot_join(left, ids.withColumnRenamed("id", "right"), "following", "word")
    return both.select("tile", "offset", "left", "right")


def extended(places: DataFrame) -> DataFrame:
    """Places of phrases (``tile, offset, id``) merged with those one place on, as
    ``tile, offset, left, right``. Both phrases have at least two words, so they share one and
    are of the same piece.

    The first place of a tile is in the one before too, so that neighbours always share exactly
    one. Both sides are then dealt out alike, and one shuffle serves both. Offset and id travel
    as one number, which takes less room there.
    """
    tile = F.col("tile")
    tiles = F.when(F.col("offset") == 0, F.array(tile, tile - TILE)).otherwise(F.array(tile))
    tiled = places.withColumn("_tile", F.explode(tiles)).select(
        "_tile", (F.shiftleft("id", OFFSET_BITS) + F.col("offset") + tile - F.col("_tile")).alias("_entry")
    )

    def offset(entry: str) -> Column:
        return F.col(entry).bitwiseAND(F.lit(2**OFFSET_BITS - 1))

    # Both sides rename the same columns: plans that differ in this would shuffle separately.
    left = tiled.toDF("tile", "_left")
    right = tiled.toDF("tile", "_right").hint("merge")
    # As a difference, so that the offset isn't a key by which rows are dealt out.
    return left.join(right, "tile").where(offset("_right") - offset("_left") == 1).select(
        "tile",
        offset("_left").cast("int").alias("offset"),
        F.shiftright("_left", OFFSET_BITS).alias("left"),
        F.shiftright("_right", OFFSET_BITS).alias("right"),
    )


def described(groups: DataFrame, parts: DataFrame) -> DataFrame:
    """Counted groups (``left, right, a, id``) with their ``lang`` and ``phrase``, and with the
    counts of all their beginnings (``heads``) and endings (``tails``), shortest first."""
    left = parts.select(
        F.col("id").alias("left"), "lang", F.col("phrase").alias("_start"),
        F.concat("heads", F.array("a")).alias("heads"),
    )
    right = parts.select(
        F.col("id").alias("right"), F.substring_index("phrase", " ", -1).alias("_end"),
        F.concat("tails", F.array("a")).alias("tails"),
    )
    return groups.join(left, "left").join(right, "right").select(
        "id", "left", "right", "a", "lang", F.concat_ws(" ", "_start", "_end").alias("phrase"), "heads", "tails"
    )


def frequent_phrases(docs: DataFrame, words: DataFrame) -> list[DataFrame]:
    """The frequent phrases of 2, 3 ... ``MOST_WORDS`` words as ``described`` tables. ``words``
    has the frequent words. Each relation of places is removed once the next one is stored."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "phrase_places")
    none = F.array().cast("array<bigint>")
    parts = words.withColumns({"heads": none, "tails": none})
    places = write_table(places_of_words(docs, words), f"{folder}/2")
    found = []
    pair = F.shiftleft("left", ID_BITS).bitwiseOR(F.col("right")).alias("pair")
    for length in range(2, MOST_WORDS + 1):
        counts = places.groupBy(pair).agg(F.count(F.lit(1)).alias("a"))
        groups = numbered_groups(counts.where(F.col("a") >= LEAST_COUNT)).withColumns({
            "left": F.shiftrightunsigned("pair", ID_BITS),
            "right": F.col("pair").bitwiseAND(F.lit(2**ID_BITS - 1)),
        })
        parts = cut_lineage(described(groups, parts))
        found.append(parts)
        if length < MOST_WORDS:
            keyed = places.select("tile", "offset", pair)
            kept = split_hot_join(keyed, groups.select("pair", "id"), "pair", "pair").select("tile", "offset", "id")
            kept = write_table(kept.sortWithinPartitions("tile", "offset"), f"{folder}/{length}_frequent")
            remove_own(spark, f"{folder}/{length}")
            places = write_table(extended(kept), f"{folder}/{length + 1}")
            remove_own(spark, f"{folder}/{length}_frequent")
    remove_own(spark, folder)
    return found


def scored(phrases: DataFrame) -> DataFrame:
    """``phrases`` with ``l, r, score`` of their weakest cut. Cut after its first words, a phrase
    scores two million times its count over the sum of its parts' counts, rounded down."""
    cut = F.expr(
        """array_min(transform(sequence(1, size(heads)), k -> struct(
             2000000 * cast(a as decimal(19, 0)) div
               cast(heads[k - 1] + tails[size(tails) - k] as decimal(19, 0)) as score,
             k as cut, heads[k - 1] as l, tails[size(tails) - k] as r)))"""
    )
    return phrases.withColumn("_cut", cut).select("*", "_cut.l", "_cut.r", "_cut.score")


def uncovered(phrases: DataFrame, longer: DataFrame) -> DataFrame:
    """``phrases`` without those that mostly occur inside one of the ``longer`` ones, which have
    one word more. Still longer ones needn't be asked, as they are no more frequent."""
    around = longer.select(F.explode(F.array("left", "right")).alias("id"), F.col("a").alias("_a"))
    most = around.groupBy("id").agg(F.max("_a").alias("_most"))
    exact = "decimal(19, 0)"
    covered = F.col("_most").cast(exact) * 100 >= F.col("a").cast(exact) * COVERED_PERCENT
    return phrases.join(most, "id", "left").where(~F.coalesce(covered, F.lit(False))).drop("_most")


def collocations(docs: DataFrame) -> DataFrame:
    """The first ``TOP`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut and ``n`` all words
    of the language. Phrases have 2 to ``MOST_WORDS`` words of one piece of text and at least
    ``LEAST_COUNT`` occurrences. Equal scores are ranked by ``a`` and then by the phrase. Rows
    without ``lang`` are the language ``und``; null and empty texts have no words, and repeated
    rows count again. Other columns are not looked at.
    """
    every = cut_lineage(
        words_in_pieces(docs).groupBy("lang", F.col("word").alias("phrase")).agg(F.count(F.lit(1)).alias("a"))
    )
    totals = every.groupBy("lang").agg(F.sum("a").alias("n"))
    found = frequent_phrases(docs, numbered_groups(every.where(F.col("a") >= LEAST_COUNT)))
    kept = [uncovered(short, long) for short, long in zip(found, found[1:])] + found[-1:]
    candidates = kept[0]
    for more in kept[1:]:
        candidates = candidates.unionByName(more)
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    leading = (
        scored(candidates)
        .select("lang", "phrase", "a", "l", "r", "score", part.alias("part"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best)))
        .where(F.col("rank") <= TOP)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
        .where(F.col("rank") <= TOP)
    )
    return leading.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
