"""The Merkle manifest against a plain recursive version on small made-up tables."""

from __future__ import annotations

from hashlib import sha256

import pytest

from ledgerlens.llm.manifest import build_manifest, verify_copies

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, copy string, size int, root string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, text):
    values = [*row[:4], text]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes):
    """The root of a list of nodes and, for each, its siblings to the left and right by level."""
    paths = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = i - i % 16
            paths[leaf].append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 16])))
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        at = [i // 16 for i in at]
    return nodes[0], paths


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        mine = [(r[0] is not None, r[0] or 0, leaf_of(r, r[4]), leaf_of(r, r[5])) for r in rows if r[1] == source]
        mine.sort()
        trees.append((mine, *climb([m[2] for m in mine])))
    root, tops = climb([t[1] for t in trees])
    found = []
    for (mine, subroot, paths), top in zip(trees, tops):
        for (known, doc_id, leaf, copy), path in zip(mine, paths):
            folded = copy
            for left, right in path + top:
                folded = digest(left, folded, right)
            proof = digest(*[a + b for a, b in path + top])
            found.append((doc_id if known else None, leaf, subroot, root, proof, folded, folded == root))
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def rows():
    """Made-up rows: one source with most of them, 19 small ones, nulls and repeated rows."""
    rows = [(i * 7 % 5003, "hot", "en", i, f"Text {i}\n é", f"Text {i}\n é", 1, "r") for i in range(4200)]
    rows += [(i, f"s{i % 19}é", None, None, f"x{i}", f"x{i}" if i % 3 else f"y{i}", 1, None) for i in range(120)]
    rows += [(None, None, None, None, None, None, None, None), (None, None, "de", 0, "", None, 1, "")]
    rows += [(3, "twice", "en", 1, "a", "a", 1, "r")] * 17 + [(1, "", "", 1, "long " * 200_000, "long", 1, "r")]
    return rows


def test_manifest_is_that_of_a_plain_version(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = verify_copies(docs, {"text": "copy"})
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)


def test_few_and_no_rows(spark, rows):
    one = spark.createDataFrame(rows[:1], SCHEMA)
    (row,) = build_manifest(one).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == leaf_of(rows[0], rows[0][4])
    assert row["path"] == []
    assert build_manifest(one.limit(0)).collect() == []
    assert verify_copies(one.limit(0), {"text": "copy"}).columns[0] == "doc_id"
