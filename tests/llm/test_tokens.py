"""Encoding, counting and packing agree with the tokenizers library on every text."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlens.llm.bpe import encode_and_decode, word_encoder
from ledgerlens.llm.packing import WordIds, binary_lengths, pack_documents, packing_plan
from ledgerlens.llm.token_counts import END, character_classes, count_tokens, pretoken_starts
from ledgerlens.llm.words import pack_ids, tokenizer_path

WORDS, BYTES = tokenizer_path("word_bpe_49k.json"), tokenizer_path("byte_bpe_50k.json")
# Made-up texts with the cases that splitting rules trip over.
TEXTS = [
    None,
    "",
    " \n\t ",
    "Don't we'll 'S ''s 're",
    "ÉCOLE école İstanbul ΣΑΣ",
    "a<|endoftext|>b <|startoftext|>",
    "日本語 ½ Ⅷ 😀😀 \x1c\x85",
    "hahahahaha aaaaaaaaa",
    "word, word. (word) word's\n\n word  word",
    "long " * 5000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def library_ids(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_encode_and_decode(docs):
    rows = encode_and_decode(docs, WORDS).collect()
    assert len(rows) == len(TEXTS) + 1
    library = Tokenizer.from_file(WORDS)
    for r in rows:
        ids = library_ids(WORDS, TEXTS[r.doc_id])
        assert bytes(r.ids) == pack_ids(ids)
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


@settings(deadline=None, max_examples=150)
@given(st.text(alphabet="ab 'sSLl1é!,.\n\t<|>ßŒ日̀J̌", max_size=40))
def test_encoding_of_odd_texts(text):
    assert word_encoder(WORDS).encode([text, "b", text])[2] == pack_ids(library_ids(WORDS, text))


@settings(deadline=None, max_examples=300)
@given(st.text(alphabet="ab \n's'relvx1!é ", max_size=30))
def test_pretokens_start_where_the_pattern_splits(text):
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    codes = np.frombuffer((text + "\0").encode("utf-32-le"), np.uint32)
    classes = character_classes()[codes]
    classes[-1] = END
    expected = [m.start() for m in regex.finditer(pattern, text)] + [len(text)]
    assert pretoken_starts(classes).tolist() == expected


def test_token_counts(docs):
    rows = count_tokens(docs, BYTES, limit=20).collect()
    for r in rows:
        n = len(library_ids(BYTES, TEXTS[r.doc_id]))
        assert (r.n_tokens, r.over_limit) == (n, n > 20)
        assert r.n_bytes == len((TEXTS[r.doc_id] or "").encode())


def test_binary_lengths():
    assert binary_lengths(1) == [1]
    assert binary_lengths(4096 * 2 + 7) == [4096, 4096, 4, 2, 1]
    assert all(sum(binary_lengths(n)) == n for n in range(1, 9000, 37))


def test_packing_holds_every_id_once(docs):
    pieces = pack_documents(docs.limit(len(TEXTS)), WORDS).orderBy("doc_id", "start").collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    for i, text in enumerate(TEXTS):
        own = [p for p in pieces if p.doc_id == i]
        ids = pack_ids([*library_ids(WORDS, text), 2])
        assert b"".join(bytes(p.ids) for p in own) == ids
        assert all(p.length == 1 << p.bucket and p.doc_tokens == len(ids) // 4 for p in own)
    plan = packing_plan(docs.where("doc_id = 0"), WORDS).first()
    assert plan.ids_crc32 == zlib.crc32(pack_ids([2]))


def test_a_full_word_table_forgets_new_words():
    # "rodger" comes both after a space and after a quote.
    texts = ['a rodger "rodger" b', "rodger", "other words"]
    few = WordIds(WORDS, words_kept=1)
    library = Tokenizer.from_file(WORDS)
    for _ in range(2):
        got = [np.frombuffer(ids, "<u4").tolist() for ids in few.encode(texts)]
        assert got == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert set(few.known) == {""}


def test_empty_table(docs):
    none = docs.where("doc_id < 0")
    assert encode_and_decode(none, WORDS).isEmpty()
    assert count_tokens(none, BYTES).isEmpty()
    assert pack_documents(none, WORDS).isEmpty()
