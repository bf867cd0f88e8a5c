"""Page text, languages and fingerprints."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.fingerprints import fingerprint_edits
from ledgerlens.llm.html_text import (
    REGIONS,
    block_classifier,
    extract_text,
    features,
    main_text,
)
from ledgerlens.llm.language import predict_languages, sample_per_language

# A made-up page with everything around an article that must go.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header><a href=/>Home</a></header><nav><ul><li><a href=a>News</a></li></ul></nav>
<div class="cookie-notice">We use cookies to serve you better in every way.</div>
<article><h1>Fish &amp; chips</h1><p>One   two<br>three <b>four</b> five six seven eight.</p>
<script>var x = "</p>";</script><div class="ad">Buy now and save a lot today!</div><p>End.</p></article>
<aside>Related things to read when you have time</aside>
<section id="comments"><p>I liked this article very much and want to say so.</p></section>
<form>Mail <input></form><footer>&copy; us</footer></body></html>"""


def test_extract_text(spark):
    pages = spark.createDataFrame(
        [(1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "<p"), (1, "u", PAGE)],
        "page_id long, url string, html string",
    )
    rows = extract_text(pages).collect()
    assert len(rows) == 5
    expected = "Fish & chips\nOne two three four five six seven eight.\nEnd."
    for r in rows:
        assert r.text == (expected if r.page_id == 1 else "")
        assert r.n_chars == len(r.text)


@pytest.mark.parametrize("element", ["article", "div"])
@pytest.mark.parametrize(
    "footer", ["", "<footer>Imprint</footer>", "<footer>" + "<a href=x>Link</a> " * 6 + "</footer>"]
)
def test_article_is_whole_whatever_follows_it(element, footer):
    # Made-up paragraphs of so many words.
    for sizes in ([60], [8, 60], [3, 3, 60], [8, 60, 40], [8, 60, 5], [8, 60, 2], [8, 60, 1, 40]):
        lines = [" ".join(["word"] * n) for n in sizes]
        article = "".join(f"<p>{line}</p>" for line in lines)
        page = f"<nav>{'<a href=/>Home</a> ' * 6}</nav><{element}>{article}</{element}>{footer}"
        assert main_text(page, block_classifier()) == "\n".join(lines)


# A made-up article and what may lie around it.
ARTICLE = "<h1>A made-up title</h1><p>" + "word " * 40 + "</p><p>Short end.</p>"


@pytest.mark.parametrize(
    "page",
    [
        *[f'<div class="{c}"><article>{{}}</article></div>'
          for c in ("has-sidebar", "no-sidebar", "with-comments", "search-result-page", "wide share-enabled")],
        "<form action=/ id=page><div>Go <input></div><article>{}</article></form>",
        "<div class=sidebar-layout><div id=content>{}</div></div>",
        "<svg class=i/><article>{}</article>",
        "<a name=top><div>{}</div>",
        "<article>{}</article><a href=/x><h3>Another one</h3><div>Read all about it here</div></a>",
        "<article>{}</article><section id=comments><article>I liked this article a lot.</article></section>",
        "<div><a href=/>One</a> <a href=/>Two</a></div><div>Topics</div><div><a href=/>Three</a></div>{}",
    ],
)
def test_article_in_common_layouts(page):
    expected = ["A made-up title", " ".join(["word"] * 40), "Short end."]
    assert main_text(page.format(ARTICLE), block_classifier()).split("\n") == expected


def test_neighbours_decide():
    # Made-up blocks of two words without links, between links or between paragraphs.
    for around, linked, main in ((12, 12, False), (50, 0, True)):
        rows = features(np.array([around, 2, around]), np.array([linked, 0, linked]), np.full(3, REGIONS.index("plain")))
        assert block_classifier().predict(rows)[1] == main


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = predict_languages(docs).join(docs.select("doc_id", "lang"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
    assert found.where("score < 0 OR score > 1").isEmpty()


def test_language_sample_is_the_lowest_hashes_and_ranked_in_parts(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr("if(id % 5 = 0, 'de', 'en')").alias("lang"))
    sample = sample_per_language(docs, 40)
    rows = docs.withColumn("h", F.xxhash64("doc_id")).collect()
    lowest = {lang: sorted((r.h, r.doc_id) for r in rows if r.lang == lang)[:40] for lang in ("de", "en")}
    assert sorted(r.doc_id for r in sample.collect()) == sorted(i for v in lowest.values() for _, i in v)
    plan = sample._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 2


def test_texts_without_letters_have_no_language(spark):
    rows = [(1, None, "en"), (2, "12 !", "en"), (3, "the cat and the dog", "en"), (4, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in predict_languages(docs).collect()}
    assert [found[i] for i in (1, 2, 4)] == ["und"] * 3


def test_fingerprints(spark):
    words = [f"word{i}" for i in range(3000)]
    texts = {1: " ".join(words), 2: " ".join(words[:1500]), 5: "é" * 9, 6: None, 9: " ".join(words)}
    docs = spark.createDataFrame([*texts.items(), (5, "é" * 9)], "doc_id long, text string")
    rows = {r.doc_id: r for r in fingerprint_edits(docs).collect()}
    ids = list(texts)
    for i, following in zip(ids, [*ids[1:], ids[0]]):
        text, quarter = texts[i] or "", len(texts[i] or "") // 4
        edited = text[: len(text) - quarter] + (texts[following] or "")[:quarter]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].n_chars == len(text)
    assert rows[1].fingerprint == rows[9].fingerprint != ""
    assert rows[9].near_next == 1.0
    assert 0.35 < rows[1].near_next < 0.65


@pytest.mark.parametrize("length, error", [(20, 0.15), (45, 0.1), (120, 0.06)])
def test_likeness_of_short_texts(spark, length, error):
    def shingles(text):
        found = text.split()
        return {tuple(found[i : i + 5]) for i in range(max(len(found) - 4, 1))}

    rng = random.Random(length)
    texts = [" ".join(f"w{rng.randrange(10**5)}" for _ in range(length)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    apart = []
    for r in fingerprint_edits(docs).collect():
        text, quarter = texts[r.doc_id], len(texts[r.doc_id]) // 4
        following = texts[(r.doc_id + 1) % len(texts)]
        a, b = shingles(text), shingles(text[: len(text) - quarter] + following[:quarter])
        apart.append(abs(r.near_edited - len(a & b) / len(a | b)))
    assert sum(apart) / len(apart) < error
