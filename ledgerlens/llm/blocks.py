"""Feeding texts to numpy inside Arrow map tasks in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2_000_000


def text_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows whose texts hold about ``block_bytes``.

    A batch may carry thousands of long documents; working arrays are several times the
    text, so they are built per block. One longer text makes a block of its own.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > block_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch; a null text is an empty one."""
    return [t or "" for t in batch[column].to_pylist()]
