"""Training sequences without padding: documents cut into powers of two.

A document of n tokens is cut along the binary digits of n: as many pieces of the longest
length as fit, then one piece for each set digit of the rest. Every piece is a sequence of
its own, so attention never crosses documents, and sequences of equal length form a bucket
that trains in batches without a padding token.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.blocks import text_blocks, texts_of
from ledgerlens.llm.words import WordTable, pack_ids

SEQUENCE_TOKENS = 4096  # a power of two
END_OF_DOCUMENT = 2


def binary_lengths(n: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """Lengths, in order, of the pieces of a document of ``n`` tokens."""
    whole, rest = divmod(n, longest)
    return [longest] * whole + [
        1 << k for k in reversed(range(longest.bit_length() - 1)) if rest >> k & 1
    ]


class WordIds(WordTable):
    """Packed ids of texts, with new words encoded by the tokenizers library."""

    def encode_words(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [pack_ids(e.ids) for e in found]


@cache
def word_ids(vocabulary: str) -> WordIds:
    """The encoder of a Python worker, which keeps its words from task to task."""
    return WordIds(vocabulary)


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    longest: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset,
    bucket``.

    ``ids`` are the piece's packed token ids, ``start`` the document's ids before it,
    ``doc_tokens`` the document's ids with the closing ``end_id``. ``bucket`` is the power of
    two, for writing or reading equal lengths together. Every piece fills its sequence, so
    ``offset`` is 0. A null or empty text gives one piece holding ``end_id`` alone.
    """
    end = pack_ids([end_id])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(vocabulary)
        for block in text_blocks(batches):
            rows = []
            for doc_id, ids in zip(block["doc_id"].to_pylist(), words.encode(texts_of(block))):
                ids += end
                start, n = 0, len(ids) // 4
                for length in binary_lengths(n, longest):
                    rows.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], n))
                    start += length
            columns = zip(*rows)
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["doc_id", "start", "length", "ids", "doc_tokens"],
            )

    pieces = docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long"
    )
    return pieces.select(
        "*",
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        F.log2("length").cast("int").alias("bucket"),
    )


def packing_plan(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The pieces of every document with a checksum in place of their ids."""
    return pack_documents(docs, vocabulary).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "bucket",
    )
