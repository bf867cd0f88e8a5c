"""A Merkle manifest of a dataset: one hash tree per source, and one over their roots.

With the root alone, anyone who holds a row and its proof can tell whether the row is still as
it was. Rows are numbered within their source, and every ``FANOUT`` consecutive nodes make a
node of the next level. Lag and lead columns of fixed offsets give a node its siblings, masked
by its slot in the run and by the run's length; the first node of a run hashes the parent. So a
source with most of the rows is spread over as many tasks as any other data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.skew import broadcast_if_small
from ledgerlens.sources.sinks import cut_lineage

FANOUT = 16
# Nodes that share a window while parents are hashed; any multiple of the fan-out would do.
WINDOW_NODES = FANOUT**3
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
_PATH = "array<struct<left:string,right:string>>"


def sized(value: Column) -> Column:
    """A value such that no two rows give the same text when joined: ``-`` if null, else its
    length in UTF-8 bytes, a colon and the value."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(values: list[Column]) -> Column:
    """The SHA-256 of a row's values, in lower-case hexadecimal."""
    return F.sha2(F.concat(*[sized(v) for v in values]), 256)


def numbered(rows: DataFrame, tree: str, order: list[Column]) -> DataFrame:
    """``rows`` with their ``position`` in their ``tree``, from 0, and the tree's ``size``.
    ``order`` has to keep the rows of a tree together.

    The rows are sorted over all tasks. Only one row per tree and task is then needed to find
    how many come before.
    """
    partition = F.shiftright("_at", 33)  # the upper bits of these ids tell the partition
    placed = cut_lineage(
        rows.orderBy(*order)
        .withColumn("_at", F.monotonically_increasing_id())
        .withColumn("_part", partition)
    )
    spans = placed.groupBy(tree, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(tree)
    so_far = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = spans.select(
        tree,
        "_part",
        (F.sum("_n").over(so_far) - F.col("_n") - F.col("_first")).alias("_shift"),
        F.sum("_n").over(whole).alias("size"),
    )
    return (
        placed.join(broadcast_if_small(spans), [tree, "_part"])
        .withColumn("position", F.col("_at") + F.col("_shift"))
        .drop("_at", "_part", "_shift")
    )


def with_siblings(nodes: DataFrame, window_nodes: int) -> DataFrame:
    """``nodes`` with the digests of the others of their run: those before them joined as
    ``left``, those behind as ``right``. ``window_nodes`` consecutive ones share a window."""
    window = Window.partitionBy("tree", F.floor(F.col("position") / window_nodes)).orderBy("position")
    slot = F.col("position") % FANOUT
    length = F.least(F.lit(FANOUT), F.col("size") - F.col("position") + slot)
    left = [F.when(slot >= k, F.lag("digest", k).over(window)) for k in range(FANOUT - 1, 0, -1)]
    right = [F.when(slot + k < length, F.lead("digest", k).over(window)) for k in range(1, FANOUT)]
    return nodes.withColumns({"left": F.concat_ws("", *left), "right": F.concat_ws("", *right)})


def parents(nodes: DataFrame) -> DataFrame:
    """The next level: each run's first node hashes the run. A tree of one node stays."""
    first = with_siblings(nodes, WINDOW_NODES).where(F.col("position") % FANOUT == 0)
    return first.select(
        "tree",
        F.floor(F.col("position") / FANOUT).alias("position"),
        F.ceil(F.col("size") / FANOUT).alias("size"),
        F.when(F.col("size") > 1, F.sha2(F.concat("digest", "right"), 256))
        .otherwise(F.col("digest"))
        .alias("digest"),
    )


def tree_levels(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of every tree (``tree, position, size, digest``) level by level. ``leaves`` come
    first, with any other columns they have; the last level holds the roots."""
    levels = [leaves]
    widest = leaves.agg(F.max("size")).first()[0] or 0
    while widest > 1:
        levels.append(cut_lineage(parents(levels[-1].select("tree", "position", "size", "digest"))))
        widest = -(-widest // FANOUT)
    return levels


def proofs(levels: list[DataFrame]) -> DataFrame:
    """The leaves of ``tree_levels`` with the ``root`` of their tree and their ``path``: the
    siblings to the left and right at each level, from the leaf up."""
    top, *below = reversed(levels)
    found = top.withColumns({"root": F.col("digest"), "path": F.array().cast(_PATH)})
    for nodes in below:
        up = found.select("tree", F.col("position").alias("_run"), "root", F.col("path").alias("_up"))
        # Windows of one run each, as the parents are then joined by run.
        step = F.when(F.col("size") > 1, F.array(F.struct("left", "right"))).otherwise(F.array().cast(_PATH))
        found = (
            with_siblings(nodes.withColumn("_run", F.floor(F.col("position") / FANOUT)), FANOUT)
            .join(up, ["tree", "_run"])
            .withColumn("path", F.concat(step, "_up"))
            .drop("_run", "_up", "left", "right")
        )
    return found


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(path, leaf, lambda node, at: F.sha2(F.concat(at["left"], node, at["right"]), 256))


def build_manifest(docs: DataFrame, copies: dict[str, str] | None = None) -> DataFrame:
    """``doc_id, leaf, subroot, root, path`` for every row of ``docs``: its own digest, the root
    of its source's tree and of the whole dataset, and the siblings on the way up.

    ``copies`` names columns that hold the values of a copy of the row kept elsewhere, by the
    column they belong to. The digest of that copy is then added as ``copy_leaf``.

    Every row is a leaf, repeated ones too. In a source they follow in order of ``doc_id`` (null
    first), those of equal ``doc_id`` by digest. Rows without a source are a source of their
    own, and it comes first. Only the columns in ``COLUMNS`` are hashed. An empty table gives no
    rows.
    """
    copied = [F.col((copies or {}).get(c, c)) for c in COLUMNS]
    same = F.lit(True)
    for column, copy in (copies or {}).items():
        same = same & F.col(column).eqNullSafe(F.col(copy))
    hashed = docs.withColumn("_leaf", row_digest([F.col(c) for c in COLUMNS])).select(
        "doc_id",
        "source",
        sized(F.col("source")).alias("tree"),
        F.col("_leaf").alias("digest"),
        F.when(same, F.col("_leaf")).otherwise(row_digest(copied)).alias("copy_leaf"),
    )
    # Stored before they are sorted, as the sort looks at its input twice.
    order = [F.col(c).asc_nulls_first() for c in ("source", "doc_id", "digest")]
    levels = tree_levels(numbered(cut_lineage(hashed), "tree", order))
    subroots = levels[-1].select(
        F.get(F.split("tree", ":", 2), F.lit(1)).alias("source"),
        F.col("tree").alias("_source"),
        "digest",
        F.lit("").alias("tree"),
    )
    top_levels = tree_levels(numbered(subroots, "tree", [F.col("source").asc_nulls_first()]))
    tops = proofs(top_levels).select(
        F.col("_source").alias("tree"), F.col("root").alias("_root"), F.col("path").alias("_top")
    )
    manifest = proofs(levels).join(broadcast_if_small(tops), "tree").select(
        "doc_id",
        F.col("digest").alias("leaf"),
        F.col("root").alias("subroot"),
        F.col("_root").alias("root"),
        F.concat("path", "_top").alias("path"),
        "copy_leaf",
    )
    return manifest if copies else manifest.drop("copy_leaf")


def verify_copies(docs: DataFrame, copies: dict[str, str]) -> DataFrame:
    """Check a copy of every row against the manifest of ``docs``.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``: the digests of
    ``build_manifest``, that of all siblings on the way up, the root that the copy leads to and
    whether it is the true one.
    """
    siblings = F.transform("path", lambda at: F.concat(at["left"], at["right"]))
    return (
        build_manifest(docs, copies)
        .withColumn("folded_root", fold(F.col("copy_leaf"), F.col("path")))
        .select(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
            "folded_root",
            (F.col("folded_root") == F.col("root")).alias("verified"),
        )
    )
