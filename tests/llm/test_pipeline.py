"""Each stage of the corpus pipeline on documents with repeated and missing ids, columns named like
the operators' own, very long and empty texts, and on an empty table."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"
STAGES = dict(pipeline.STAGES)
WORDS = {
    "en": "the and of river house morning with under their people was light".split(),
    "de": "der und von haus morgen mit unter ihre leute war licht nicht zwischen".split(),
}


def prose(lang: str, seed: int, n: int = 80) -> str:
    """Made-up text: words of a language with numbers between them, so that no two are alike."""
    rng = random.Random(f"{lang}{seed}")
    return " ".join(f"{rng.choice(WORDS[lang])} {rng.choice(WORDS[lang])}{rng.choice('abcdefgh')}" for _ in range(n))


def documents(spark, rows: list[tuple[int | None, str | None]]):
    """Rows of ids and texts with a language and a score of their own."""
    return spark.createDataFrame(
        [(i, t, "en", "web", None if t is None else len(t), 7.0 + (i or 0)) for i, t in rows], SCHEMA
    )


def result(spark, stage: str, docs) -> list[tuple]:
    left = STAGES[stage](spark, docs, "")
    assert left.columns == docs.columns
    rows = left.collect()
    assert all(r["score"] == 7.0 + (r["doc_id"] or 0) for r in rows)
    return sorted(((r["doc_id"], r["text"]) for r in rows), key=str)


def test_language_stage(spark):
    rows = [(i, prose("en", i)) for i in range(30)] + [(None, prose("en", 31)), (3, prose("en", 3))]
    rows.append((40, prose("en", 40, 20_000)))
    docs = documents(spark, rows + [(50, None), (51, ""), (52, "12 34 !?")])
    assert result(spark, "language", docs) == sorted(rows, key=str)


def test_near_copies_stage(spark):
    a, b, c = prose("en", 1), prose("de", 2), prose("en", 3, 20_000)
    rows = [(1, a), (1, a), (2, a + " end"), (3, b), (None, b), (None, a), (4, c), (5, c + " end"), (6, None), (6, None), (7, "")]
    want = [(1, a), (3, b), (None, b), (None, a), (4, c), (6, None), (7, "")]
    assert result(spark, "near_copies", documents(spark, rows)) == sorted(want, key=str)


def test_repeated_passages_stage(spark):
    a, b, long = prose("en", 1), prose("de", 2), prose("en", 3, 20_000)
    rows = [(1, a), (1, a), (2, b + "\n" + a), (3, a), (None, a), (None, ""), (4, long), (5, None)]
    got = result(spark, "repeated_passages", documents(spark, rows))
    assert got == sorted([(1, a), (2, b + "\n"), (None, a), (4, long)], key=str)


def test_packing_stage(spark):
    docs = documents(spark, [(1, prose("en", 1)), (1, prose("en", 1)), (None, "a"), (2, None), (3, prose("en", 2, 20_000))])
    pieces = STAGES["packing"](spark, docs, "").collect()
    held = {i: sum(p["length"] for p in pieces if p["doc_id"] == i) for i in (1, None, 2, 3)}
    total = {p["doc_id"]: p["doc_tokens"] for p in pieces}
    assert held == {1: 2 * total[1], None: total[None], 2: 1, 3: total[3]}


@pytest.mark.parametrize("stage", STAGES)
def test_no_documents(spark, stage):
    assert STAGES[stage](spark, documents(spark, []), "").count() == 0
