"""Exact removal of strings that repeat across documents, by sorting text suffixes.

Every ``window``-byte string of every text is a suffix cut to that length. Equal strings have
to meet, so each goes to the shard that its anchor names: the substring of ``ANCHOR`` bytes in
it with the lowest hash. Neighbouring strings mostly have the same anchor and travel as one
piece of text. Only anchors that occur in several documents are sent at all, and of equal pieces
only the lowest document's: the copies are known to repeat it before they reach a shard.

Most repeated text belongs to long passages. So documents first compare hashes of whole chunks,
some hundred bytes each. A chunk that a lower document has too is settled, and its strings take
no part in what follows: the lowest document with a string still holds it for all others.

A shard ranks its suffixes by induction: the order of strings of twice the length follows
from sorting pairs of ranks of their halves, down to eight bytes that compare as a number.
Suffixes of equal final rank have the whole window in common. Spark's sorted, disk-backed
shuffle carries the anchors and pieces, so no shard has to hold the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from ledgerlens.llm.blocks import text_blocks, texts_of
from ledgerlens.llm.words import mix

WINDOW = 50
ANCHOR = 16
# Shards per shuffle partition. A task sorts one shard at a time, which bounds its memory.
SHARDS_PER_TASK = 16
# A chunk ends where a hash is the lowest among this many on either side.
CHUNK_REACH = 80
# Bytes of text that make up a block while only hashes leave it.
HASHED_BYTES = 1_000_000
# Bytes of pieces that a task gathers before it sends them: larger parcels compress better.
PARCEL_BYTES = 8_000_000
# Pieces of text that a task remembers as common, 16 bytes each.
COPIES_KEPT = 1_000_000


def eights(raw: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one integer that sorts as they do."""
    word = raw.astype(np.uint64)
    for width in (1, 2, 4):
        word = word[:-width] << np.uint64(8 * width) | word[width:]
    return word


def substring_hashes(raw: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each place on."""
    words = eights(raw)
    return mix(mix(words[: len(raw) - ANCHOR + 1]) + words[8 : len(raw) - ANCHOR + 9])


def lowest_ahead(values: np.ndarray, span: int) -> np.ndarray:
    """The lowest of the ``span`` values from each place on."""
    width = 1
    while width < span:
        step = min(width, span - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def runs(*owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of rows with equal values start and stop."""
    new = np.zeros(len(owners[0]), bool)
    new[:1] = True
    for owner in owners:
        new[1:] |= owner[1:] != owner[:-1]
    starts = np.flatnonzero(new)
    return starts, np.append(starts[1:], len(new))[: len(starts)]


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of ranges, one range after the other."""
    after = np.cumsum(sizes)
    return np.repeat(starts - (after - sizes), sizes) + np.arange(after[-1] if len(after) else 0)


def hash_pieces(raw: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of bytes, taken eight at a time. Each holds eight at least."""
    words = size // 8 + 1
    place = spread(np.zeros(len(size), np.int64), words)
    at = np.repeat(start, words) + np.minimum(8 * place, np.repeat(size - 8, words))
    salted = mix(mix(eights(raw)[at]) + place.astype(np.uint64))
    return mix(np.add.reduceat(salted, np.cumsum(words) - words) + size.astype(np.uint64))


def rank_suffixes(raw: np.ndarray, window: int) -> np.ndarray:
    """Ranks of the ``window``-byte strings from each place on; equal strings rank equal."""
    rank, width = np.unique(eights(raw), return_inverse=True)[1], 8
    while width < window:
        step = min(width, window - width)
        rank = np.unique(rank[:-step] * len(raw) + rank[step:], return_inverse=True)[1]
        width += step
    return rank


def joined_texts(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a block of texts, and where each text starts and stops in them."""
    parts = [t.encode() for t in texts_of(block)]
    stop = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
    return np.frombuffer(b"".join(parts), np.uint8), np.append(0, stop)[:-1], stop


def chunks(
    raw: np.ndarray, first: np.ndarray, last: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The chunks of texts: hash, text, start and number of ``window``-byte strings.

    Every string starts in one chunk. Where a text is cut depends on the bytes around that place
    alone, so long passages are cut alike wherever they stand.
    """
    begins = np.zeros(len(raw), bool)
    if len(raw) >= 2 * CHUNK_REACH + ANCHOR:
        hashes = substring_hashes(raw)
        lowest = lowest_ahead(hashes, CHUNK_REACH)
        at = np.arange(CHUNK_REACH, len(hashes) - CHUNK_REACH)
        at = at[(hashes[at] < lowest[at - CHUNK_REACH]) & (hashes[at] <= lowest[at + 1])]
        text = np.searchsorted(last, at, side="right")
        begins[at[(at - CHUNK_REACH >= first[text]) & (at + CHUNK_REACH + ANCHOR <= last[text])]] = True
    begins[first[first < last]] = True
    start = np.flatnonzero(begins)
    text = np.searchsorted(last, start, side="right")
    strings = np.minimum(np.append(start[1:], len(raw))[: len(start)], last[text] - window + 1) - start
    start, text, strings = (x[strings > 0] for x in (start, text, strings))
    if not len(start):
        return np.zeros(0, np.uint64), text, start, strings
    size = strings + window - 1
    return hash_pieces(raw, start, size), text, start, strings


def listed(block: pa.RecordBatch, column: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The values in a column of lists, and the row of each."""
    lists = block[column]
    size = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False).view(kind), np.repeat(np.arange(len(lists)), size)


def copied_chunks(
    block: pa.RecordBatch, raw: np.ndarray, first: np.ndarray, last: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and number of strings of the chunks whose hashes a block lists as copied."""
    known, owner = listed(block, "copied", np.uint64)
    if not len(known):
        return (np.zeros(0, np.int64),) * 3
    kind, text, start, strings = chunks(raw, first, last, window)
    copied = np.isin(kind + mix(text.astype(np.uint64)), known + mix(owner.astype(np.uint64)))
    return text[copied], start[copied], strings[copied]


def string_runs(
    raw: np.ndarray, first: np.ndarray, last: np.ndarray, settled: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs of neighbouring strings with one anchor: anchor hash, text, start and number of
    strings. Strings that start at ``settled`` places are left out."""
    if len(raw) < window:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none
    lowest = lowest_ahead(substring_hashes(raw), window - ANCHOR + 1)
    text = np.repeat(np.arange(len(first)), last - first)
    wanted = text[: len(lowest)] == text[window - 1 :]  # the string doesn't cross into the next text
    wanted[settled] = False
    starts, stops = runs(lowest, text[: len(lowest)], wanted)
    keep = wanted[starts]
    starts, stops = starts[keep], stops[keep]
    return lowest[starts], text[starts], starts, stops - starts


def _shuffle_tasks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def short(anchor: np.ndarray) -> np.ndarray:
    """The upper half of anchor hashes. It is enough to look for partners within a shard, which
    the lower half names; a chance match only sends a piece of text in vain."""
    return (anchor >> np.uint64(32)).astype(np.uint32)


def _compared(
    texts: DataFrame,
    hashes_of: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    shorten: Callable[[np.ndarray], np.ndarray],
    picked: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
    column: str,
) -> DataFrame:
    """``doc_id`` and a list ``column`` of those of its hashes that ``picked`` chooses, given the
    document and the lowest and highest document with the same hash.

    ``hashes_of`` gives the hashes in a block and the row of each; ``shorten`` what is sent of them.
    """
    tasks = _shuffle_tasks(texts.sparkSession)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = ZstdCompressor(1).compress
        for block in text_blocks(batches, block_bytes=HASHED_BYTES):
            found, text = hashes_of(block)
            if not len(found):
                continue
            shard = (found % np.uint64(tasks)).astype(np.int32)
            order = np.argsort(shard, kind="stable")
            starts, stops = runs(shard[order])
            hashes, owner = shorten(found[order]), block["doc_id"].to_numpy()[text[order]]
            yield pa.record_batch(
                [
                    pa.array(shard[order[starts]]),
                    pa.array([hashes[a:b].tobytes() for a, b in zip(starts, stops)], pa.binary()),
                    pa.array([pack(owner[a:b].tobytes()) for a, b in zip(starts, stops)], pa.binary()),
                ],
                ["shard", "hashes", "ids"],
            )

    kind = shorten(np.zeros(0, np.uint64)).dtype
    signed = np.dtype(f"i{kind.itemsize}")

    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = ZstdDecompressor().decompress
        hashes, ids = [], []
        for batch in batches:
            hashes += [np.frombuffer(x, kind) for x in batch["hashes"].to_pylist()]
            ids += [np.frombuffer(unpack(x), np.int64) for x in batch["ids"].to_pylist()]
        if not hashes:
            return
        flat, owner = np.concatenate(hashes), np.concatenate(ids)
        order = np.argsort(flat, kind="stable")
        flat, owner = flat[order], owner[order]
        starts, stops = runs(flat)
        low, high = (np.repeat(f.reduceat(owner, starts), stops - starts) for f in (np.minimum, np.maximum))
        chosen = picked(owner, low, high)
        yield pa.record_batch(
            [pa.array(owner[chosen]), pa.array(flat[chosen].view(signed))], ["doc_id", "hash"]
        )

    return (
        texts.mapInArrow(find, "shard int, hashes binary, ids binary")
        .repartition(tasks, "shard")
        .mapInArrow(match, f"doc_id long, hash {'int' if kind.itemsize == 4 else 'long'}")
        .groupBy("doc_id")
        .agg(F.collect_list("hash").alias(column))
    )


def with_copied_chunks(texts: DataFrame, window: int) -> DataFrame:
    """``texts`` plus ``copied``: hashes of a document's chunks that a lower document has too."""

    def hashes_of(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return chunks(*joined_texts(block), window)[:2]

    copied = _compared(texts, hashes_of, lambda h: h, lambda doc, low, high: doc > low, "copied")
    return texts.join(copied, "doc_id", "left")


def shared_anchors(texts: DataFrame, window: int) -> DataFrame:
    """``doc_id, shared``: short hashes of a document's anchors that also occur in others,
    outside the chunks known as ``copied``."""

    def hashes_of(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        raw, first, last = joined_texts(block)
        _, start, strings = copied_chunks(block, raw, first, last, window)
        return string_runs(raw, first, last, spread(start, strings), window)[:2]

    return _compared(texts, hashes_of, short, lambda doc, low, high: low < high, "shared")


class Copies:
    """Tells the pieces of text that a lower document seen before or beside them has too.

    Pieces that several documents of one block have are remembered for the blocks to come, so a
    passage that much of the corpus holds leaves a task about once, not once per document.
    """

    def __init__(self, kept: int = COPIES_KEPT) -> None:
        self.kept = kept
        self.kinds = np.zeros(0, np.uint64)
        self.docs = np.zeros(0, np.int64)

    def find(self, kind: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Which pieces of a block are copies; equal pieces have an equal ``kind``."""
        kinds, same = np.unique(kind, return_inverse=True)
        lowest = np.full(len(kinds), np.iinfo(np.int64).max)
        np.minimum.at(lowest, same, doc)
        known = np.isin(kinds, self.kinds)
        at = np.searchsorted(self.kinds, kinds[known])
        lowest[known] = self.docs[at] = np.minimum(lowest[known], self.docs[at])
        copied = doc > lowest[same]
        common = np.zeros(len(kinds), bool)
        common[same[copied]] = True
        new = np.flatnonzero(common & ~known)[: self.kept - len(self.kinds)]
        if len(new):
            every = np.concatenate([self.kinds, kinds[new]])
            order = np.argsort(every, kind="stable")
            self.kinds, self.docs = every[order], np.concatenate([self.docs, lowest[new]])[order]
        return copied


def joined(
    owner: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges ordered by owner, start and stop, joined where they touch or overlap."""
    new = np.ones(len(owner), bool)
    new[1:] = (start[1:] > stop[:-1]) | (owner[1:] != owner[:-1])
    begins = np.flatnonzero(new)
    ends = np.append(begins[1:], len(owner))[: len(begins)] - 1
    return owner[begins], start[begins], stop[ends]


def covered(
    anchor: np.ndarray, doc: np.ndarray, size: np.ndarray, raw: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """The strings in a shard's pieces of text that a lower document has too: the piece and
    the offset in it. ``size`` is the length of each piece in ``raw``."""
    first = np.cumsum(size) - size
    strings = size - window + 1
    same = np.unique(hash_pieces(raw, first, size) + anchor, return_inverse=True)[1]
    lowest = np.full(len(doc), np.iinfo(np.int64).max)
    np.minimum.at(lowest, same, doc)
    copied = doc > lowest[same]
    # Only where an anchor has different surroundings do single strings need comparing, and
    # then one piece of each kind stands for its copies.
    anchors_seen, group = np.unique(anchor, return_inverse=True)
    low, high = np.full(len(anchors_seen), len(doc)), np.zeros(len(anchors_seen), np.int64)
    np.minimum.at(low, group, same)
    np.maximum.at(high, group, same)
    open_pieces = np.flatnonzero(~copied & (low < high)[group])
    pieces, offsets = [np.repeat(np.flatnonzero(copied), strings[copied])], [spread(np.zeros(copied.sum(), np.int64), strings[copied])]
    if len(open_pieces):
        held = size[open_pieces]
        rank = rank_suffixes(raw[spread(first[open_pieces], held)], window)
        piece = np.repeat(open_pieces, strings[open_pieces])
        rank = rank[spread(np.cumsum(held) - held, strings[open_pieces])]
        lowest = np.full(int(rank.max()) + 1, np.iinfo(np.int64).max)
        np.minimum.at(lowest, rank, doc[piece])
        repeated = lowest[rank] < doc[piece]
        pieces.append(piece[repeated])
        offsets.append(spread(np.zeros(len(open_pieces), np.int64), strings[open_pieces])[repeated])
    return np.concatenate(pieces), np.concatenate(offsets)


def repeated_strings(texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, spans``: ``start`` and ``stop`` of the byte ranges of a text that are
    covered by ``window``-byte strings also starting in a document with a lower ``doc_id``.

    ``texts`` has one row for each ``doc_id``. Ranges may touch or overlap.
    """
    tasks = _shuffle_tasks(texts.sparkSession)

    names = ["task", "places", "pieces", "copies"]
    types = (pa.int32(), pa.list_(pa.binary()), pa.list_(pa.binary()), pa.binary())

    def parcels(held: list[tuple[np.ndarray, np.ndarray, bytes]]) -> pa.RecordBatch:
        pack = ZstdCompressor(1).compress
        anchor, places = (np.concatenate(x) for x in list(zip(*held))[:2])
        text = b"".join([h[2] for h in held])
        part = anchor // np.uint64(tasks) % np.uint64(SHARDS_PER_TASK)
        shard = (anchor % np.uint64(tasks) * np.uint64(SHARDS_PER_TASK) + part).astype(np.int64)
        ends = np.cumsum(places[:, 3])
        order = np.lexsort([anchor, shard])
        shard, places = shard[order], places[order]
        begins, ends = (ends - np.diff(ends, prepend=0))[order].tolist(), ends[order].tolist()
        cuts = np.searchsorted(shard, np.arange(tasks * SHARDS_PER_TASK + 1))
        rows = []
        for task in np.unique(shard // SHARDS_PER_TASK).tolist():
            own = cuts[task * SHARDS_PER_TASK : (task + 1) * SHARDS_PER_TASK + 1].tolist()
            bounds = list(zip(own, own[1:]))
            rows.append(
                (
                    task,
                    [pack(places[a:b].T.tobytes()) for a, b in bounds],
                    [pack(b"".join([text[i:j] for i, j in zip(begins[a:b], ends[a:b])])) for a, b in bounds],
                    None,
                )
            )
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = ZstdCompressor(1).compress
        copies = Copies()
        held, waiting = [], 0
        for block in text_blocks(batches):
            raw, first, last = joined_texts(block)
            ids = block["doc_id"].to_numpy()
            text, start, strings = copied_chunks(block, raw, first, last, window)
            settled = ids[text], start - first[text], strings + window - 1
            anchor, text, start, strings = string_runs(raw, first, last, spread(start, strings), window)
            known, owner = listed(block, "shared", np.uint32)
            sent = np.isin(text << 32 | short(anchor), owner << 32 | known)
            anchor, text, start, strings = (x[sent] for x in (anchor, text, start, strings))
            doc, place, size = ids[text], start - first[text], strings + window - 1
            if len(anchor):
                copied = copies.find(hash_pieces(raw, start, size) + anchor, doc)
                places = np.stack([anchor.view(np.int64), doc, place, size], axis=1)[~copied]
                pieces = raw[spread(start[~copied], size[~copied])].tobytes()
                held.append((anchor[~copied], places, pieces))
                waiting += len(pieces)
                settled = [np.concatenate([a, b[copied]]) for a, b in zip(settled, (doc, place, size))]
            doc, place, size = settled
            if len(doc):
                # Copies need no shard, so they are dealt out by document.
                order = np.lexsort([place, doc])
                spans = np.stack(joined(doc[order], place[order], (place + size)[order]))
                row = (int(doc[0]) % tasks, [], [], pack(spans.tobytes()))
                yield pa.record_batch([pa.array([x], t) for x, t in zip(row, types)], names)
            if waiting > PARCEL_BYTES:
                yield parcels(held)
                held, waiting = [], 0
        if waiting:
            yield parcels(held)

    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = ZstdDecompressor().decompress
        spans = ["doc_id", "start", "stop"]
        held = []
        for b in batches:
            for places, pieces, copies in zip(*(b[n].to_pylist() for n in names[1:])):
                if copies is None:
                    held.append((places, pieces))
                else:
                    known = np.frombuffer(unpack(copies), np.int64).reshape(3, -1)
                    yield pa.record_batch([pa.array(x) for x in known], spans)
        for shard in range(SHARDS_PER_TASK if held else 0):
            places, pieces = zip(*((row[0][shard], row[1][shard]) for row in held))
            anchor, doc, start, size = np.concatenate(
                [np.frombuffer(unpack(x), np.int64).reshape(4, -1) for x in places], axis=1
            )
            raw = np.frombuffer(b"".join([unpack(x) for x in pieces]), np.uint8)
            piece, offset = covered(anchor.view(np.uint64), doc, size, raw, window)
            at, owner = start[piece] + offset, doc[piece]
            order = np.lexsort([at, owner])
            at, owner = at[order], owner[order]
            yield pa.record_batch([pa.array(x) for x in joined(owner, at, at + window)], spans)

    texts = with_copied_chunks(texts, window)
    return (
        texts.join(shared_anchors(texts, window), "doc_id", "left")
        .where("copied IS NOT NULL OR shared IS NOT NULL")
        .mapInArrow(cut, "task int, places array<binary>, pieces array<binary>, copies binary")
        .repartition(tasks, "task")
        .mapInArrow(match, "doc_id long, start long, stop long")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )


def merged_spans(ranges: list[dict[str, int]] | None) -> list[tuple[int, int]]:
    """Ranges of ``repeated_strings`` joined where they touch or overlap, in order."""
    merged: list[tuple[int, int]] = []
    for a, b in sorted((r["start"], r["stop"]) for r in ranges or []):
        if merged and a <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(b, merged[-1][1])
        else:
            merged.append((a, b))
    return merged


def whole_characters(raw: bytes, span: tuple[int, int]) -> tuple[int, int]:
    """A byte range without the parts of characters that it cuts."""
    start, stop = span
    while start < stop and raw[start] & 0xC0 == 0x80:
        start += 1
    while start < stop < len(raw) and raw[stop] & 0xC0 == 0x80:
        stop -= 1
    return start, stop


def remove_repeats(docs: DataFrame, window: int = WINDOW, as_text: bool = False) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every document.

    ``kept`` holds the UTF-8 bytes of the text without those covered by a ``window``-byte
    string that also starts in a document with a lower ``doc_id``, all judged on the input
    texts. ``n_spans`` counts the ranges removed. A range may cut a character of several bytes;
    ``as_text`` leaves such characters whole, so that ``kept`` is valid UTF-8.

    A null text is an empty one and loses nothing. Rows that repeat a ``doc_id`` count once,
    with the text that sorts first; rows without a ``doc_id`` give none.
    """
    texts = docs.groupBy("doc_id").agg(F.min("text").alias("text")).where("doc_id IS NOT NULL")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            rows = []
            for doc_id, text, ranges in zip(
                block["doc_id"].to_pylist(), texts_of(block), block["spans"].to_pylist()
            ):
                raw, spans = text.encode(), merged_spans(ranges)
                if as_text:
                    spans = [whole_characters(raw, s) for s in spans]
                edges = [0, *(x for span in spans for x in span), len(raw)]
                kept = b"".join([raw[a:b] for a, b in zip(edges[::2], edges[1::2])])
                rows.append((doc_id, len(raw), len(raw) - len(kept), len(spans), kept))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    return texts.join(repeated_strings(texts, window), "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def removal_report(docs: DataFrame) -> DataFrame:
    """What ``remove_repeats`` takes out of every document, with a digest of what is left."""
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
