"""Token counts of whole texts by finite-state machines.

A byte-level BPE vocabulary first splits a text into pre-tokens and then merges bytes inside
each. The splitting rule is compiled into a deterministic transducer over character classes
that marks where pre-tokens start. A block of text is cut into equal chunks; every chunk is
run at once from every state, which gives the chunk's state map, and the maps are composed by
a parallel prefix scan. Each chunk then starts in its right state, however long the text is.

Pre-tokens are the arcs of a second, acyclic transducer that emit token counts. An arc is
compiled from the merge table when its pre-token is first met.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.blocks import text_blocks, texts_of
from ledgerlens.llm.bpe import Merges

CONTEXT_TOKENS = 1024
ARCS_KEPT = 500_000
CHUNK = 64

# Classes of characters. Letters that can follow an apostrophe in a contraction ('s 't 'm 'd
# 're 've 'll) have classes of their own.
END, SPACE, BLANK, NUMBER, OTHER, QUOTE, LETTER, STMD, RV, E, L = range(11)
# States: what the pre-token being read is made of. GAP ends in a space, which joins the next
# pre-token; WHITE ends in other white space, which doesn't. FRESH: the next character starts
# a pre-token. QUOTED, QUOTED_RV and QUOTED_L have read ', 'r or 'v, and 'l.
FRESH, WORD, DIGITS, SIGNS, GAP, WHITE, QUOTED, QUOTED_RV, QUOTED_L = range(9)
HERE, BEFORE = 1, 2  # a pre-token starts at this character; at the one before it


def _step(state: int, kind: int) -> tuple[int, int]:
    """Next state and marks for one character."""
    if state == QUOTED and kind == STMD:
        return FRESH, 0
    if state == QUOTED and kind == RV:
        return QUOTED_RV, 0
    if state == QUOTED and kind == L:
        return QUOTED_L, 0
    if (state, kind) in ((QUOTED_RV, E), (QUOTED_L, L)):
        return FRESH, 0
    if state in (QUOTED_RV, QUOTED_L):  # no contraction after all: the letter starts a word
        following, marks = _step(WORD, kind)
        return following, marks | BEFORE
    if kind == END:
        return FRESH, HERE
    if kind in (SPACE, BLANK):
        return (GAP if kind == SPACE else WHITE), (0 if state in (GAP, WHITE) else HERE)
    run = {NUMBER: DIGITS, OTHER: SIGNS, QUOTE: SIGNS}.get(kind, WORD)
    if state == GAP:
        return run, BEFORE
    if state == run or (state == QUOTED and run == SIGNS):
        return run, 0
    marks = HERE | BEFORE if state == WHITE else HERE
    return (QUOTED if kind == QUOTE else run), marks


@cache
def splitter() -> tuple[np.ndarray, np.ndarray]:
    """The transducer's next states and marks, at ``state * 16 + class``."""
    following, marks = np.zeros(9 * 16, np.uint8), np.zeros(9 * 16, np.uint8)
    for state in range(9):
        for kind in range(11):
            following[state * 16 + kind], marks[state * 16 + kind] = _step(state, kind)
    return following, marks


@cache
def character_classes() -> np.ndarray:
    """The class of every code point."""
    from regex import findall

    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", BLANK)):
        classes[[ord(c) for c in findall(pattern, everything)]] = kind
    for characters, kind in ((" ", SPACE), ("'", QUOTE), ("stmd", STMD), ("rv", RV), ("e", E), ("l", L)):
        classes[[ord(c) for c in characters]] = kind
    return classes


def pretoken_starts(classes: np.ndarray) -> np.ndarray:
    """Positions where pre-tokens start in a sequence of character classes. Texts in it are
    closed by ``END``, which counts as a pre-token of its own."""
    following, marks = splitter()
    n = len(classes)
    padded = np.full(-(-n // CHUNK) * CHUNK, END, np.uint8)
    padded[:n] = classes
    columns = np.ascontiguousarray(padded.reshape(-1, CHUNK).T)
    maps = np.tile(np.arange(9, dtype=np.uint8), (columns.shape[1], 1))
    for column in columns:
        maps = following[(maps << 4) + column[:, None]]
    step = 1
    while step < len(maps):  # afterwards maps[i] leads through all chunks up to i
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step].astype(np.intp), 1)
        step *= 2
    state = np.concatenate([[FRESH], maps[:-1, FRESH]]).astype(np.uint8)
    found = np.empty_like(columns)
    for column, out in zip(columns, found):
        at = (state << 4) + column
        out[:] = marks[at]
        state = following[at]
    flat = found.T.reshape(-1)[:n]
    start = flat & HERE
    start[:-1] |= (flat[1:] & BEFORE) >> 1
    return np.flatnonzero(start)


class TokenCounter:
    """Counts tokens as the tokenizers library does for a byte-level BPE vocabulary file."""

    def __init__(self, path: str, arcs_kept: int = ARCS_KEPT) -> None:
        self.merges = Merges(path)
        added = Tokenizer.from_file(path).get_added_tokens_decoder().values()
        names = sorted((t.content for t in added), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, names)) or "(?!)")
        self.arcs_kept = arcs_kept
        self.emitted: dict[str, int] = {}

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text. A special token inside a text is one token and splits it."""
        special = np.zeros(len(texts), np.int64)
        parts, owner = [], []
        for i, text in enumerate(texts):
            split = self.special.split(text)
            special[i] = len(split) - 1
            parts += split
            owner += [i] * len(split)
        whole = "\0".join(parts) + "\0"
        classes = character_classes()[np.frombuffer(whole.encode("utf-32-le"), np.uint32)]
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
        classes[ends] = END
        starts = pretoken_starts(classes)
        part = np.searchsorted(ends, starts)
        inside = starts != ends[part]
        stops = np.append(starts[1:], len(whole))[inside].tolist()
        words = [whole[a:b] for a, b in zip(starts[inside].tolist(), stops)]
        new = list(set(words) - self.emitted.keys())
        _, bounds = self.merges.encode([w.encode() for w in new])
        self.emitted.update(zip(new, np.diff(bounds).tolist()))
        counts = np.fromiter(map(self.emitted.__getitem__, words), np.int64, len(words))
        if len(self.emitted) > self.arcs_kept:
            for w in new:
                del self.emitted[w]
        owners = np.array(owner)[part[inside]]
        return special + np.bincount(owners, counts, len(texts)).astype(np.int64)


@cache
def token_counter(vocabulary: str) -> TokenCounter:
    """The counter of a Python worker, which keeps its arcs from task to task."""
    return TokenCounter(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document.

    ``n_bytes`` is the UTF-8 size of the whole text and ``over_limit`` tells whether it has
    more than ``limit`` tokens. A null text counts as an empty one; repeated rows each give
    a row.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(vocabulary)
        for block in text_blocks(batches):
            texts = texts_of(block)
            size = [len(t.encode()) for t in texts]
            yield pa.record_batch(
                [block["doc_id"], pa.array(size, pa.int64()), pa.array(counter.count(texts))],
                ["doc_id", "n_bytes", "n_tokens"],
            )

    counted = docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
