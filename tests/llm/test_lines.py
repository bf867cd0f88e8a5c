"""Removal of repeated lines against a plain version on small made-up texts."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from ledgerlens.llm import lines
from ledgerlens.llm.lines import line_report, without_repeated_lines

SCHEMA = "doc_id long, text string, word string, slices int, n_dropped string"


def key_of(line):
    line = line.strip(" \t\n\x0b\x0c\r")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line)


def expected(rows):
    first = {}
    for doc_id, text in rows:
        if doc_id is not None and text is not None:
            for key in map(key_of, text.split("\n")):
                first[key] = min(first.get(key, doc_id), doc_id)
    found = []
    for doc_id, text in rows:
        every = (text or "").split("\n")
        kept = [l for l in every if doc_id is None or len(key_of(l)) < 10 or first[key_of(l)] == doc_id]
        digest = sha256("\n".join(kept).encode()).hexdigest()
        found.append((doc_id, len(every), len(every) - len(kept), digest))
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: one line in most documents, many shared ones, long texts and odd ones."""
    rng = random.Random(3)
    pool = [f"Line number {i} É" for i in range(300)] + ["short", "", "  tab\t", "ÉCOLE primaire", "école primaire"]
    rows = [(7, None), (8, ""), (None, "Line number 1 É\nLine number 2 É"), (3, "\n\n"), (9, "x" * 300_000)]
    for i in range(400):
        own = [f"only here {i}", "  COMMON line of all ", *rng.choices(pool, k=rng.randrange(12))]
        rng.shuffle(own)
        rows.append((rng.randrange(1000), "\n".join(own)))
    rows += rows[20:40]
    rows.append((5000, "\n".join(f"long {i}" if i % 97 else rng.choice(pool) for i in range(20_000))))
    rows.append((-4, " common LINE of all\r\ncommon line of all\x0b"))
    return rows


@pytest.mark.parametrize("share", [lines.COMMON_SHARE, 10**9])
def test_report_is_that_of_a_plain_version(spark, rows, monkeypatch, share):
    monkeypatch.setattr(lines, "COMMON_SHARE", share)  # with the larger one all lines are sliced
    docs = spark.createDataFrame([(*r, "w", 1, "n") for r in rows], SCHEMA).repartition(6)
    assert sorted(map(tuple, line_report(docs).collect()), key=str) == expected(rows)


def test_other_columns_stay(spark):
    docs = spark.createDataFrame([(1, "the same line", "a", 1, "b"), (2, "The same line", "c", 2, "d")], SCHEMA)
    got = without_repeated_lines(docs).orderBy("doc_id").collect()
    assert [r.asDict() for r in got] == [
        {"doc_id": 1, "word": "a", "slices": 1, "text": "the same line", "n_dropped": 0},
        {"doc_id": 2, "word": "c", "slices": 2, "text": "", "n_dropped": 1},
    ]
    assert line_report(docs.limit(0)).collect() == []
