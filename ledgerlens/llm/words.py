"""Encoding texts word by word, each distinct word once.

For vocabularies that lower-case text and drop white space no token spans two words, so the
ids of a text are those of its space-separated words, one after the other.
"""

from __future__ import annotations

import os
import re
from abc import ABC, abstractmethod
from collections.abc import Iterable
from string import ascii_lowercase, punctuation
from unicodedata import is_normalized

import numpy as np
from tokenizers import Tokenizer

# Words remembered by a Python worker, about 120 MB. Frequent words come early, so a full table
# keeps serving them; words met later are encoded per block and forgotten.
WORDS_KEPT = 500_000

# Classes of bytes that word ends are found by: 1 white space, 2 letters a-z, 3 punctuation
# except the apostrophe, which can start a token together with letters.
_BYTE_CLASS = np.zeros(256, np.uint8)
_BYTE_CLASS[[0x20, 0x0A]] = 1
_BYTE_CLASS[[ord(c) for c in ascii_lowercase]] = 2
_BYTE_CLASS[[ord(c) for c in punctuation if c != "'"]] = 3


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the TOKENIZER_DIR environment variable names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: Iterable[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers, the stored form of sequences."""
    return np.array(ids, "<u4").tobytes()


def fold(text: str) -> str:
    """The text in lower case where lower-casing it early can't change its tokens: it is
    composed before and after, and has no sigma, whose lower case depends on its place."""
    low = text.lower()
    safe = "Σ" not in text and is_normalized("NFC", text) and is_normalized("NFC", low)
    return low if safe else text


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_runs(symbols: np.ndarray, starts: np.ndarray, gaps: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each run of bytes from one start to the next, without bytes at
    ``gaps``. The first run starts at 0."""
    # Every byte is scrambled together with its place in the run; a run is their sum.
    place = np.arange(len(symbols)) - np.repeat(starts, np.diff(np.append(starts, len(symbols))))
    salted = mix(symbols.astype(np.uint64) << np.uint64(32) | place.astype(np.uint64))
    if gaps is not None:
        salted[gaps] = 0
    return mix(np.add.reduceat(salted, starts))


class WordTable(ABC):
    """Packed ids of texts through a table of known words.

    The words of a block are told apart by 64-bit hashes, so that only its distinct words
    are looked up in the table. Punctuation next to a letter is a word of its own.
    """

    def __init__(self, path: str, words_kept: int = WORDS_KEPT) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        names = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile("|".join(map(re.escape, names)) or "(?!)")
        self.words_kept = words_kept
        self.known: dict[str, bytes] = {"": b""}

    @abstractmethod
    def encode_words(self, words: list[str]) -> Iterable[bytes]:
        """Packed ids of each word, or of any text, found from the vocabulary."""

    def look_up(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word. A word may be given twice: with white space before it and
        without."""
        known = self.known
        new = [w for w in dict.fromkeys(words) if w not in known]
        known.update(zip(new, self.encode_words(new)))
        ids = [known[w] for w in words]
        if len(known) > self.words_kept:
            for w in new:
                del known[w]
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        special = [i for i, t in enumerate(texts) if self.special_pattern.search(t)]
        parts = [fold(t).encode() for t in texts]
        for i in special:
            parts[i] = b""
        raw = b" " + b" ".join(parts)
        symbols = np.frombuffer(raw, np.uint8)
        kind = _BYTE_CLASS[symbols]
        gaps = kind == 1
        opens = gaps.copy()  # a word takes the white space before it along, and may be empty
        opens[1:] |= kind[1:] + kind[:-1] == 5
        starts = np.flatnonzero(opens)
        _, first, word = np.unique(
            hash_runs(symbols, starts, gaps), return_index=True, return_inverse=True
        )
        begins = (starts + gaps[starts])[first]
        stops = np.append(starts[1:], len(raw))[first]
        ids = self.look_up([raw[a:b].decode() for a, b in zip(begins.tolist(), stops.tolist())])
        flat = np.frombuffer(b"".join(ids), "<u4")
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        length = size[word]
        after = np.cumsum(length)
        packed = flat[
            np.repeat((np.cumsum(size) - size)[word] - (after - length), length)
            + np.arange(after[-1])
        ].tobytes()
        # Each text starts with a space of its own, after all words of the text before it.
        at = np.cumsum([0, *(len(p) + 1 for p in parts)])
        bounds = (4 * np.append(0, after)[np.searchsorted(starts, at)]).tolist()
        encoded = [packed[a:b] for a, b in zip(bounds, bounds[1:])]
        for i, ids_of_text in zip(special, self.encode_words([texts[i] for i in special])):
            encoded[i] = ids_of_text
        return encoded
