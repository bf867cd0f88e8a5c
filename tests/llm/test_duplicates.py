"""Near copies and repeated passages against brute force on small made-up corpora."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from ledgerlens.llm.chunks import passage_report
from ledgerlens.llm.embeddings import near_duplicate_vectors
from ledgerlens.llm.minhash import near_duplicates
from ledgerlens.llm.repeats import Copies, removal_report, remove_repeats, shared_anchors, with_copied_chunks

WHITE = " \t\n\x0b\x0c\r"


def components(ids, links):
    lowest = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: a large group of copies at all distances, exact copies, and odd ones."""
    rng = random.Random(5)
    words = [f"w{i}é" for i in range(400)]
    base = rng.choices(words, k=120)
    rows = [None, "", " \n ", "One", "one", "one Two", "x" * 5000]
    for i in range(90):
        copy = base.copy()
        for _ in range(i % 14):
            copy[rng.randrange(120)] = rng.choice(words)
        rows.append(" ".join(copy))
    passage = " ".join(rng.choices(words, k=60))
    for _ in range(20):
        rows.append(" ".join([*rng.choices(words, k=30), passage, *rng.choices(words, k=30)]))
    rows += rows[10:15]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, 1, "c") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, id int, component string")


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates(docs, texts, words):
    sets = {}
    for i, text in texts.items():
        found = (text or "").replace("O", "o").replace("T", "t").split()
        runs = range(len(found) - min(words, len(found)) + 1) if found else []
        sets[i] = {tuple(found[k : k + words]) for k in runs}
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    expected = components(sets, links)
    for r in near_duplicates(docs, words).collect():
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), expected[r.doc_id])
        assert r.kept == (r.doc_id == expected[r.doc_id])


def test_row_without_doc_id_leaves_its_copies_linked(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(None, text), (3, text), (4, text)], "doc_id long, text string")
    found = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert found == {None: (None, True), 3: (3, True), 4: (3, False)}


def test_removed_strings(docs, texts):
    rows = {r.doc_id: r for r in removal_report(docs).collect()}
    assert rows.keys() == texts.keys()
    seen = set()
    for i, text in texts.items():
        raw = (text or "").encode()
        strings = [raw[p : p + 50] for p in range(len(raw) - 49)]
        gone = np.zeros(len(raw), bool)
        for p, s in enumerate(strings):
            gone[p : p + 50] |= s in seen
        seen.update(strings)
        left = bytes(np.frombuffer(raw, np.uint8)[~gone])
        assert rows[i].n_removed == gone.sum()
        assert rows[i].n_spans == np.sum(np.diff(gone.astype(int), prepend=0) == 1)
        assert rows[i].kept_sha256 == hashlib.sha256(left).hexdigest()


def test_long_passages_are_settled_by_their_chunks(spark):
    rng = random.Random(4)
    passage = "".join(rng.choices("abcdefghij ", k=4000))
    # Made-up texts: other letters in each on both sides of the passage, and one exact copy.
    rows = [(i, chr(48 + i) * 60 + passage + chr(48 + i) * 60) for i in range(30)]
    rows.append((99, rows[5][1]))
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    removed = {r.doc_id: (r.n_removed, r.n_spans) for r in removal_report(texts).collect()}
    assert removed == {0: (0, 0), **{i: (4000, 1) for i in range(1, 30)}, 99: (4120, 1)}
    compared = shared_anchors(with_copied_chunks(texts, 50), 50).collect()
    assert sum(len(r.shared) for r in compared) < 1500  # the passages have some 7,000 anchors


def test_common_pieces_leave_a_task_once():
    copies, sent = Copies(), 0
    for block in range(50):
        doc = np.arange(block * 100, block * 100 + 100)
        sent += (~copies.find(np.full(100, 7, np.uint64), doc)).sum()
    assert sent == 1
    lower = copies.find(np.array([7, 7, 8], np.uint64), np.array([-5, 3, 3]))
    assert lower.tolist() == [False, True, False]


def test_text_left_is_whole_characters(docs):
    for r in remove_repeats(docs, as_text=True).collect():
        bytes(r.kept).decode()


def test_chunks_find_passages_and_spare_clean_texts(spark):
    rng = random.Random(9)
    fresh = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    passage = fresh(60)
    rows = [(i, fresh(40) + " " + passage * (i % 2) + " " + fresh(40)) for i in range(40)]
    found = {r.doc_id: r for r in passage_report(spark.createDataFrame([*rows, (99, None)], "doc_id long, text string")).collect()}
    assert found[1].n_removed == 0  # the first document with the passage keeps it
    assert all(found[i].n_removed > 160 for i in range(3, 40, 2))
    assert all(found[i].n_spans == 0 for i in [*range(0, 40, 2), 99])


def test_passages_of_51_words_are_found_to_their_edges(spark):
    rng = random.Random(51)
    fresh = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))
    passages = [fresh(51) for _ in range(300)]
    # Capitals and digits at the edges keep chance matches out of the ranges.
    rows = [(i, f"{fresh(30)} A{p}B {fresh(30)}") for i, p in enumerate(passages)]
    rows += [(1000 + i, f"{fresh(20)} 1{p}2 {fresh(40)}") for i, p in enumerate(passages)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in passage_report(docs).collect()}
    for doc_id, text in rows:
        passage = passages[doc_id % 1000]
        start = text.index(passage)
        assert found[doc_id] == ([(start, start + len(passage))] if doc_id >= 1000 else [])


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    rows = [(i, (centres[i % 12] + rng.normal(0, 0.12, 16)).tolist(), i % 2) for i in range(400)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, rows[0][1]]
    rows += [(400 + i, v, 0) for i, v in enumerate(odd)] + [(410, rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    good = [r for r in rows if r[0] < 400 or r[0] == 405]
    unit = np.array([r[1] for r in good], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in good])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    ids = [r[0] for r in good]
    expected = components([r[0] for r in rows], [(ids[a], ids[b]) for a, b in zip(*np.nonzero(linked))])
    counts = dict(zip(ids, linked.sum(axis=1)))
    assert linked.sum() > 1000
    for r in near_duplicate_vectors(table).collect():
        assert (r.n_links, r.component_id) == (counts.get(r.vec_id, 0), expected[r.vec_id])


def test_empty_tables(docs, spark):
    none = docs.where("doc_id < 0")
    for result in (near_duplicates(none), removal_report(none), passage_report(none)):
        assert result.isEmpty()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_duplicate_vectors(vectors).isEmpty()
