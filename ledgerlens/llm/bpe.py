"""Byte-pair encoding of whole texts, and decoding back to text.

The merges run in numpy for many words at once. All symbols lie in one flat array; a round
looks up every adjacent pair by binary search in the sorted pair keys, takes the
lowest-ranked pair of each word and merges all its occurrences. A word leaves the array when
none of its pairs can merge, so the number of rounds follows the longest chain of merges,
not the number of words.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.blocks import text_blocks, texts_of
from ledgerlens.llm.words import WORDS_KEPT, WordTable, pack_ids

_NO_RANK = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte: itself for
    visible Latin-1 characters, else the next code point from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    stand_ins = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(stand_ins)) for b in range(256)]


class Merges:
    """The merge table of a byte-level BPE vocabulary file, applied to many words at once."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        vocab: dict[str, int] = model["vocab"]
        end = model.get("end_of_word_suffix") or ""
        characters = byte_characters()
        self.inner = np.array([vocab[c] for c in characters], np.int64)
        self.last = np.array([vocab[c + end] for c in characters], np.int64)
        pairs = [p if isinstance(p, list) else p.split(" ") for p in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.ranks = order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)[order]

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and where each word starts in it (with the
        total at the end). Words are non-empty."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        symbols = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(size) - 1
        ids = self.inner[symbols]
        ids[ends] = self.last[symbols[ends]]
        word = np.repeat(np.arange(len(words)), size)
        done_ids, done_words = [], []
        while len(ids):
            ids, word, finished_ids, finished_words = self._round(ids, word)
            done_ids.append(finished_ids)
            done_words.append(finished_words)
        if not done_ids:
            return np.zeros(0, np.int64), np.zeros(1, np.int64)
        owner = np.concatenate(done_words)
        order = np.argsort(owner, kind="stable")
        starts = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(words)))])
        return np.concatenate(done_ids)[order], starts

    def _round(self, ids: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, ...]:
        pair = ids.copy()
        pair[:-1] = ids[:-1] << 32 | ids[1:]
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        inside = np.zeros(len(ids), bool)
        inside[:-1] = word[:-1] == word[1:]
        rank = np.where(inside & (self.keys[at] == pair), self.ranks[at], _NO_RANK)
        first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        best = np.repeat(
            np.minimum.reduceat(rank, first), np.diff(np.concatenate([first, [len(ids)]]))
        )
        open_words = best != _NO_RANK
        merge = np.flatnonzero(open_words & (rank == best))
        if len(merge):
            # In a run such as "aaa" the pairs overlap: every second one merges.
            run_start = np.concatenate([[True], np.diff(merge) != 1])
            place = np.arange(len(merge))
            offset = place - np.maximum.accumulate(np.where(run_start, place, 0))
            merge = merge[offset % 2 == 0]
            ids = ids.copy()
            ids[merge] = self.merged[at[merge]]
        keep = np.ones(len(ids), bool)
        keep[merge + 1] = False
        going, over = open_words & keep, ~open_words
        return ids[going], word[going], ids[over], word[over]


class WordEncoder(WordTable):
    """Encodes with the merge table of a vocabulary file, and decodes.

    Normalising and splitting words follows the vocabulary file's own rules; special tokens
    inside a text keep their ids.
    """

    def __init__(self, path: str, words_kept: int = WORDS_KEPT) -> None:
        super().__init__(path, words_kept)
        self.merges = Merges(path)
        self.to_byte = {ord(c): b for b, c in enumerate(byte_characters())}
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.names = [self.tokenizer.id_to_token(i) for i in range(size)]

    def split_word(self, word: str) -> list[bytes]:
        """The pre-tokens of a word without special tokens, as bytes."""
        found = self.tokenizer.pre_tokenizer.pre_tokenize_str(
            self.tokenizer.normalizer.normalize_str(word)
        )
        return [p.translate(self.to_byte).encode("latin-1") for p, _ in found]

    def encode_words(self, words: list[str]) -> list[bytes]:
        parts: list[list[bytes | int]] = []
        for w in words:
            if w.isascii() and w.isalpha():
                parts.append([w.lower().encode()])
                continue
            found, at = [], 0
            for m in self.special_pattern.finditer(w):
                found += [*self.split_word(w[at : m.start()]), self.special[m[0]]]
                at = m.end()
            parts.append(found + self.split_word(w[at:]))
        distinct = list({p for found in parts for p in found if isinstance(p, bytes)})
        ids, starts = self.merges.encode(distinct)
        packed, bounds = pack_ids(ids), (4 * starts).tolist()
        encoded = {p: packed[a:b] for p, a, b in zip(distinct, bounds, bounds[1:])}
        return [
            b"".join([encoded[p] if isinstance(p, bytes) else pack_ids([p]) for p in found])
            for found in parts
        ]

    def decode(self, ids: bytes) -> str:
        """The text of packed ids: their tokens as the vocabulary writes them, with spaces
        between."""
        return " ".join([self.names[i] for i in np.frombuffer(ids, "<u4").tolist()])


@cache
def word_encoder(vocabulary: str) -> WordEncoder:
    """The encoder of a Python worker, which keeps its words from task to task."""
    return WordEncoder(vocabulary)


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, ids, decoded`` for every document: the token ids of its whole text, packed
    by ``pack_ids``, and the text that these ids decode to.

    ``vocabulary`` is a byte-level BPE file whose normaliser drops white space. A null or
    empty text has no ids and decodes to an empty string. Repeated rows each give a row.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for block in text_blocks(batches):
            ids = encoder.encode(texts_of(block))
            decoded = [encoder.decode(i) for i in ids]
            yield pa.record_batch(
                [block["doc_id"], pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                ["doc_id", "ids", "decoded"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, decoded string")


def encoding_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: a checkable record of the encoding of
    every document, without storing its tokens."""
    return encode_and_decode(docs, vocabulary).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )
