"""Collocations against a plain count of all phrases on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerlens.llm import phrases
from ledgerlens.llm.phrases import collocations

SCHEMA = "text string, lang string, word string, id int, score string"


def expected(rows, least, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 5):
                counts.update((lang, *words[i : i + k]) for i in range(len(words) - k + 1))
    found = {}
    for (lang, *words), a in counts.items():
        if len(words) > 1 and a >= least:
            cuts = []
            for k in range(1, len(words)):
                l, r = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
                cuts.append((2_000_000 * a // (l + r), k, l, r))
            found[(lang, *words)] = (a, *min(cuts))
    covered = set()
    for (lang, *words), (a, *_) in found.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                part = (lang, *words[i : i + k])
                if 100 * a >= 80 * found[part][0]:
                    covered.add(part)
    ranked = {}
    for key, (a, score, _, l, r) in found.items():
        if key not in covered:
            phrase = " ".join(key[1:])
            ranked.setdefault(key[0], []).append((-score, -a, phrase.encode(), phrase, a, l, r, score))
    return [
        (lang, rank, phrase, a, l, r, totals[lang], score)
        for lang in sorted(ranked)
        for rank, (*_, phrase, a, l, r, score) in enumerate(sorted(ranked[lang])[:top], 1)
    ]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with set phrases of 2 to 6 words, words at piece ends and odd rows."""
    rng = random.Random(11)
    words = ["the", "The", "of", "é", "É", "new", "york", "a", "b", "c d", "x-y"]
    fixed = ["new york city hall", "of the", "as a matter of fact", "a a a a a", "once in a while we see"]
    rows = [(None, "en"), ("", None), (" \t ..,\n", "de"), ("long " * 100_000, "de"), ("a b", None)]
    for i in range(500):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randrange(40))]
        text = "".join(p + rng.choice([" ", " ", "  ", "\t", ", ", ".\r\n", "! "]) for p in parts)
        rows.append((text, rng.choice(["en", "en", "en", "fr", None])))
    return rows + rows[5:25]


@pytest.mark.parametrize("least, top", [(30, 2000), (3, 25)])
def test_collocations_are_those_of_a_plain_count(spark, rows, monkeypatch, least, top):
    monkeypatch.setattr(phrases, "LEAST_COUNT", least)
    monkeypatch.setattr(phrases, "TOP", top)
    docs = spark.createDataFrame([(*r, "w", 1, "s") for r in rows], SCHEMA).repartition(5)
    got = sorted(map(tuple, collocations(docs).collect()))
    assert got == sorted(expected(rows, least, top))


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    # Made-up counts: the product of two million and the first is over 2**63.
    big = 5_000_000_000_000_003
    row = spark.createDataFrame([(big, [big + 7], [big + 1])], "a long, heads array<long>, tails array<long>")
    assert phrases.scored(row).first()["score"] == 2_000_000 * big // (2 * big + 8)


def test_neighbouring_places_meet_across_tiles_in_narrow_rows(spark, capsys):
    rows = [(0, 14, 5), (0, 15, 6), (16, 0, 2**40), (16, 1, 8), (16, 3, 9), (64, 0, 1)]
    longer = phrases.extended(spark.createDataFrame(rows, "tile long, offset int, id long"))
    assert sorted(map(tuple, longer.collect())) == [(0, 14, 5, 6), (0, 15, 6, 2**40), (16, 0, 2**40, 8)]
    capsys.readouterr()
    longer.explain("formatted")
    # Only the tile and one number for offset and id are shuffled.
    assert set(re.findall(r"\) Exchange\nInput \[(\d+)\]", capsys.readouterr().out)) == {"2"}
