"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent letter n-grams of a language in order. A text is given the
language whose profile its own most frequent n-grams are least out of place in.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.blocks import text_blocks, texts_of

UNDETERMINED = "und"
PROFILE_SIZE = 300
# Labelled documents that a profile is learned from, per language: a bounded sample, picked
# by a hash of doc_id. Profiles settle within a few hundred documents.
SAMPLE_DOCS = 2000
# Texts this far from every profile are in none of the learned languages.
LEAST_SCORE = 0.05

_SPACE = 32


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three characters, as integers, and their counts.

    Letters are lower-cased and everything else is a word end, which n-grams may begin or
    finish with. A text without letters has none.
    """
    code = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32).astype(np.int64)
    letter = _letters()[code]
    code[~letter] = _SPACE
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[0] = True
    code = code[keep]
    if len(code) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    pairs = code[:-1] << 21 | code[1:]
    triples = pairs[:-1] << 21 | code[2:]
    grams = np.concatenate(
        [code[code != _SPACE], pairs, triples[code[1:-1] != _SPACE]]
    )
    grams.sort()
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    return grams[first], np.diff(np.append(first, len(grams)))


_letter_table: np.ndarray | None = None


def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    global _letter_table
    if _letter_table is None:
        _letter_table = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return _letter_table


def ranked(grams: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The ``size`` most frequent n-grams in order; equal counts by the n-gram itself."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def sample_per_language(usable: DataFrame, sample_docs: int) -> DataFrame:
    """``doc_id`` of the ``sample_docs`` rows of each ``lang`` with the lowest hashes.

    The lowest of each of many parts of a language are found first, so that no task has to sort
    a whole language.
    """
    parts = int(usable.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    rows = usable.select("doc_id", "lang", F.pmod(F.hash("doc_id"), F.lit(parts)).alias("_part"))
    for keys in (["lang", "_part"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy(*by_hash))
        rows = rows.withColumn("_place", place).where(F.col("_place") <= sample_docs).drop("_place")
    return rows.select("doc_id").distinct()


def learn_profiles(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> dict[str, np.ndarray]:
    """The profile of each value of ``lang`` in ``doc_id, text, lang``.

    At most ``sample_docs`` documents with a text teach each language. Their n-grams are
    counted on the cluster, and only the profiles come to the driver.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sample = sample_per_language(usable, sample_docs)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts = texts_of(block)
            langs = block["lang"].to_pylist()
            for lang in sorted(set(langs)):
                own = " ".join(t for t, l in zip(texts, langs) if l == lang)
                grams, counts = ngrams(own)
                yield pa.record_batch(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                    ["lang", "gram", "n"],
                )

    counts = (
        usable.select("doc_id", "text", "lang")
        .join(F.broadcast(sample), "doc_id", "left_semi")
        .select("text", "lang")
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (
        counts.withColumn("rank", F.row_number().over(by_count))
        .where(F.col("rank") <= PROFILE_SIZE)
        .orderBy("lang", "rank")
        .collect()
    )
    profiles: dict[str, list[int]] = {}
    for row in top:
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return {lang: np.array(grams, np.int64) for lang, grams in profiles.items()}


class LanguageGuesser:
    """Out-of-place distances of texts to learned profiles."""

    def __init__(self, profiles: dict[str, np.ndarray]) -> None:
        self.langs = sorted(profiles)
        self.known = np.unique(np.concatenate([np.zeros(0, np.int64), *profiles.values()]))
        self.rank = np.full((len(self.langs), len(self.known) + 1), -1, np.int64)
        for row, lang in zip(self.rank, self.langs):
            row[np.searchsorted(self.known, profiles[lang])] = np.arange(len(profiles[lang]))

    def guess(self, text: str) -> tuple[str, float]:
        """The nearest language, first in the alphabet among equals, and 1 minus its distance
        as a share of the greatest possible one."""
        grams = ranked(*ngrams(text))
        if not len(grams) or not self.langs:
            return UNDETERMINED, 0.0
        at = np.searchsorted(self.known, grams)
        missing = np.ones(len(grams), bool)
        inside = at < len(self.known)
        missing[inside] = self.known[at[inside]] != grams[inside]
        at[missing] = len(self.known)
        rank = self.rank[:, at]
        apart = np.where(rank < 0, PROFILE_SIZE, np.abs(rank - np.arange(len(grams))))
        distance = apart.sum(axis=1)
        best = int(distance.argmin())
        return self.langs[best], float(1 - distance[best] / (PROFILE_SIZE * len(grams)))


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) in place of columns so named.

    The whole text decides; no other column is looked at. ``lang_pred`` is ``und`` with score
    0 if the text is null or has no letter, or if no profile was learned.
    """

    def guess(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        guesser = LanguageGuesser(profiles)
        for block in text_blocks(batches):
            langs, scores = zip(*map(guesser.guess, texts_of(block)))
            kept = [block[n] for n in columns]
            yield pa.record_batch(
                [*kept, pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                [*columns, "lang_pred", "score"],
            )

    plain = docs.drop("lang_pred", "score")
    columns = plain.columns
    schema = plain.select(
        "*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")
    ).schema
    return plain.mapInArrow(guess, schema)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, which profiles are tested on and never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def predict_languages(docs: DataFrame) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every document, with profiles learned from
    the labelled documents outside the held-out quarter."""
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    return identify_language(docs.select("doc_id", "text"), profiles).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )
