"""Triangles of a large graph, listed without ever shuffling its open pairs of edges.

After Suri and Vassilvitskii: vertices get one of a few colours, and for every three colours there
is a cell with the edges between them. So a cell has all edges of its triangles, and an edge is
sent once per colour, however many partners its ends have.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# More colours are taken only when a cell would get more edges than a task should hold.
COLOURS = 6
EDGES_PER_CELL = 5_000_000
# Open pairs of edges that a task looks at together.
PAIRS_AT_ONCE = 250_000


def colours_for(edges: int) -> int:
    """A cell of three colours has six of the ``colours ** 2`` ways in which an edge is coloured."""
    return max(COLOURS, math.ceil(math.sqrt(6 * edges / EDGES_PER_CELL)))


def deal_to_cells(edges: DataFrame, vertices: DataFrame, colours: int) -> DataFrame:
    """``edges`` and ``vertices`` with the ``cell`` they belong to, once for each. A row of a
    vertex has its id as ``low`` and no ``high``."""

    def colour(vertex: str) -> Column:
        return F.pmod(vertex, F.lit(colours)).cast("int")

    def cell(*three: Column) -> Column:
        least, most = F.least(*three), F.greatest(*three)
        return ((least * colours + sum(three[1:], three[0]) - least - most) * colours + most).alias("cell")

    every = F.sequence(F.lit(0), F.lit(colours - 1))
    dealt = edges.withColumn("_third", F.explode(every)).select(
        cell(colour("low"), colour("high"), F.col("_third")), "low", "high", "there", "back"
    )
    named = (
        vertices.withColumn("_second", F.explode(every))
        .withColumn("_third", F.explode(F.sequence("_second", F.lit(colours - 1))))
        .select(cell(colour("id"), F.col("_second"), F.col("_third")), F.col("id").alias("low"), "address")
    )
    return dealt.unionByName(named, allowMissingColumns=True)


def directed_triangles(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Triangles that can be walked round in at least one direction: the addresses ``x, y, z``
    and what each sent to each other one, ``xy, yx, xz, zx, yz, zy``, NULL for nothing.

    ``edges`` has one row ``low, high, there, back`` per connected pair of ``vertices`` (``id,
    address``), ``low`` being the smaller id. Ids should ascend with the number of partners:
    triangles are listed from their first vertex, and then none has more than the square root of
    twice the edges as partners behind it.
    """
    colours = colours_for(edges.count())

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        is_edge = rows["high"].is_valid()
        own = rows.filter(is_edge).sort_by([("low", "ascending"), ("high", "ascending")])
        named = rows.filter(rows["high"].is_null()).sort_by("low")
        ids, names = named["low"].to_numpy(), named["address"].combine_chunks()
        there, back = own["there"].combine_chunks(), own["back"].combine_chunks()
        sent, returned = (own[c].is_valid().to_numpy() for c in ("there", "back"))
        low, high = (np.searchsorted(ids, own[c].to_numpy()) for c in ("low", "high"))
        keys = low * len(ids) + high
        # Each edge is paired with those behind it that start from the same vertex.
        behind = np.searchsorted(low, low, "right") - np.arange(len(low)) - 1
        so_far = np.concatenate([[0], np.cumsum(behind)])
        start = 0
        while start < len(low):
            stop = max(start + 1, int(np.searchsorted(so_far, so_far[start] + PAIRS_AT_ONCE, "right")) - 1)
            xy = np.repeat(np.arange(start, stop), behind[start:stop])
            xz = xy + 1 + np.arange(so_far[start], so_far[stop]) - so_far[xy]
            start = stop
            passing = (sent[xy] & returned[xz]) | (returned[xy] & sent[xz])
            xy, xz = xy[passing], xz[passing]
            wanted = high[xy] * len(ids) + high[xz]
            yz = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            round_trip = (sent[xy] & sent[yz] & returned[xz]) | (sent[xz] & returned[yz] & returned[xy])
            found = (keys[yz] == wanted) & round_trip
            xy, xz, yz = xy[found], xz[found], yz[found]
            corners = [low[xy], high[xy], high[xz]]
            # One of a single colour also shows up in cells that have this colour twice.
            cells = np.sort(ids[np.array(corners)] % colours, axis=0).T @ [colours**2, colours, 1]
            here = cells == rows["cell"][0].as_py()
            ways = [side.take(pa.array(at[here])) for at in (xy, xz, yz) for side in (there, back)]
            yield pa.record_batch(
                [*[names.take(pa.array(c[here])) for c in corners], *ways],
                ["x", "y", "z", "xy", "yx", "xz", "zx", "yz", "zy"],
            )

    ways = ", ".join(f"{way} double" for way in ("xy", "yx", "xz", "zx", "yz", "zy"))
    return deal_to_cells(edges, vertices, colours).groupBy("cell").applyInArrow(
        listed, f"x string, y string, z string, {ways}"
    )
