"""Transfer-graph operators: edges, neighbour means, reachability, components, communities,
dense cores and PageRank.

The graph is two plain DataFrames, vertices keyed by ``address`` and directed edges
``(src, dst)``. Message passing is a join of edges with vertex values followed by one
grouping; busy addresses (exchanges, popular contracts) would put most messages on one key,
so the joins go through ``split_hot_join``, and the groupings are algebraic and partially
aggregated. Iterative algorithms cut their lineage with ``checkpoint()`` into the session's
shared checkpoint folder every round, so a lost executor costs one round, not the job.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.skew import (
    broadcast_if_small,
    fits_broadcast,
    heavy_keys,
    heavy_values,
    split_hot_join,
)
from ledgerlens.sources.sinks import checkpoint_dir, cut_lineage

# PageRank leaps ahead every so many rounds, by comparing scores that are a span apart. The span
# is a multiple of the lengths of rings that a leap settles.
LEAP_ROUNDS = 10
LEAP_SPAN = 6


def edge_ids(pairs: DataFrame) -> DataFrame:
    """``edge_id, src, dst``: each pair with a stable id, the hex MD5 of ``src>dst``, which
    does not depend on partitioning or row order."""
    return pairs.select(F.md5(F.concat_ws(">", "src", "dst")).alias("edge_id"), "src", "dst")


def edge_list(ledger: DataFrame) -> DataFrame:
    """Distinct directed ``(src, dst)`` pairs over all rows with a receiver, self-loops kept,
    each with its stable id."""
    return edge_ids(ledger.where(F.col("dst").isNotNull()).select("src", "dst").distinct())


def induced_edges(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Edges whose two ends are both vertices. The busy addresses of both ends are counted in
    one pass."""
    v = vertices.select(F.col("address").alias("_v"))
    pairs = edges.select("src", "dst")
    hot = None if fits_broadcast(v) else heavy_values(_messages(pairs), "target", "_v")
    by_src = split_hot_join(pairs, v, "src", "_v", hot=hot, how="left_semi")
    return split_hot_join(by_src, v, "dst", "_v", hot=hot, how="left_semi").select("src", "dst")


def _messages(edges: DataFrame) -> DataFrame:
    """Both directions of every edge as ``(target, source)``: a two-way pair gives two
    messages each way and a self-loop gives its vertex two messages from itself."""
    return edges.select(
        F.inline(
            F.array(
                F.struct(F.col("src").alias("target"), F.col("dst").alias("source")),
                F.struct(F.col("dst").alias("target"), F.col("src").alias("source")),
            )
        )
    )


def hot_vertices(vertices: DataFrame, weight: str | None = None) -> DataFrame | None:
    """``address, weight`` of the vertices too heavy for one task by ``weight`` (e.g. their
    leg count, an upper bound on their messages), or None without a weight column."""
    if weight is None or weight not in vertices.columns:
        return None
    return heavy_keys(vertices, "address", weight)


def neighbor_means(
    vertices: DataFrame,
    edges: DataFrame,
    columns: list[str],
    prefix: str = "mean_",
    hot: DataFrame | None = None,
    targets: DataFrame | None = None,
) -> DataFrame:
    """``address`` plus the mean of each column over the messages a vertex receives (each
    edge sends each end's value to the other end); 0 when it receives none. One pass for all
    columns: one join and one grouping, whatever their number.

    Only messages between two vertices count. ``hot`` optionally names the busiest vertices
    with a weight (``address, weight``, e.g. from ``hot_vertices``) so the join can salt them
    without counting messages first. With ``targets`` (column ``address``), only the means of
    those vertices are computed, still over all their neighbours.
    """
    values = vertices.select(
        F.col("address").alias("source"), *[F.col(c).cast("double").alias(c) for c in columns]
    )
    hot_sources = None if hot is None else hot.select(F.col("address").alias("source"), "weight")
    messages = _messages(edges)
    if targets is not None:
        wanted = targets.select(F.col("address").alias("_wanted"))
        messages = split_hot_join(messages, wanted, "target", "_wanted", how="left_semi")
    joined = split_hot_join(messages, values, "source", "source", hot=hot_sources)
    means = joined.groupBy(F.col("target").alias("address")).agg(
        *[F.avg(c).alias(f"{prefix}{c}") for c in columns]
    )
    asked = vertices if targets is None else targets
    return asked.select("address").join(means, "address", "left").select(
        "address", *[F.coalesce(F.col(f"{prefix}{c}"), F.lit(0.0)).alias(f"{prefix}{c}") for c in columns]
    )


def repeated_neighbor_means(
    vertices: DataFrame,
    edges: DataFrame,
    columns: list[str],
    rounds: int,
    prefix: str,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Neighbour averaging applied ``rounds`` times; round 0 is the columns themselves."""
    current = vertices.select("address", *columns)
    checkpoint_dir(vertices.sparkSession)
    for _ in range(rounds):
        step = neighbor_means(current, edges, columns, prefix="", hot=hot)
        current = step.transform(cut_lineage)
    return current.select("address", *[F.col(c).alias(f"{prefix}{c}") for c in columns])


def with_labelled_neighbors(labelled: DataFrame, edges: DataFrame, columns: list[str]) -> DataFrame:
    """Labelled rows plus the mean of each column over their neighbours inside the labelled
    set (``mean_<column>``)."""
    hot = hot_vertices(labelled, "total_transactions")
    means = neighbor_means(labelled, induced_edges(edges, labelled), columns, hot=hot)
    return labelled.join(means, "address").select(
        *labelled.columns, *[f"mean_{c}" for c in columns]
    )


def first_reached(moves: DataFrame, sources: DataFrame) -> DataFrame:
    """``address, reached_at``: when something that starts at a source at any time and moves
    along ``moves`` (``src, dst, ts``), never back in time, can first arrive at each other
    address. Addresses it can't reach are absent.

    Each round passes on from the addresses whose arrival got earlier, along the moves that
    this newly opens: those from the new arrival until the former one. The loop ends when no
    arrival gets earlier.
    """
    starts = sources.select(F.col("address").alias("_a")).distinct()
    moves = moves.where(F.col("src") != F.col("dst")).select("src", "dst", "ts").distinct()
    moves = cut_lineage(split_hot_join(moves, starts, "dst", "_a", how="left_anti"))
    hot = heavy_values(moves, "src", "_a")

    def arrivals(steps: DataFrame) -> DataFrame:
        return steps.groupBy(F.col("dst").alias("address")).agg(F.min("ts").alias("reached_at"))

    first = arrivals(split_hot_join(moves, starts, "src", "_a", hot=hot, how="left_semi"))
    reached = cut_lineage(first)
    changed = reached.withColumn("before", F.lit(None).cast("timestamp"))
    while not changed.isEmpty():
        opened = split_hot_join(moves, changed.withColumnRenamed("address", "_a"), "src", "_a", hot=hot)
        ts, before = F.col("ts"), F.col("before")
        step = arrivals(
            opened.where((ts >= F.col("reached_at")) & (before.isNull() | (ts < before)))
        )
        known = reached.select("address", F.col("reached_at").alias("before"))
        changed = cut_lineage(
            step.join(known, "address", "left").where(
                F.col("before").isNull() | (F.col("reached_at") < F.col("before"))
            )
        )
        reached = cut_lineage(
            reached.unionByName(changed.drop("before"))
            .groupBy("address")
            .agg(F.min("reached_at").alias("reached_at"))
        )
    return reached


def _undirected(edges: DataFrame) -> DataFrame:
    """Each edge in both directions as ``(a, b)``, self-loops dropped, duplicates removed."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(
            F.inline(
                F.array(
                    F.struct(F.col("src").alias("a"), F.col("dst").alias("b")),
                    F.struct(F.col("dst").alias("a"), F.col("src").alias("b")),
                )
            )
        )
        .distinct()
    )


def hop_distance(edges: DataFrame, sources: DataFrame, max_hops: int) -> DataFrame:
    """Least number of undirected edges from each address to any source address, for
    addresses within ``max_hops``; sources themselves are at 0.

    Breadth-first: each round keeps the neighbours of the last frontier that were not seen
    before. The degree counts, taken once, say which vertices to salt in the joins.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    adj = _undirected(edges).transform(cut_lineage)
    degree = adj.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
    hot = heavy_keys(degree, "a", "n").withColumnRenamed("a", "address")
    frontier = sources.select("address").distinct().transform(cut_lineage)
    visited = frontier.withColumn("hops", F.lit(0))
    for h in range(1, max_hops + 1):
        reached = split_hot_join(adj, frontier, "a", "address", hot=hot, how="left_semi")
        new = (
            reached.select(F.col("b").alias("address"))
            .distinct()
            .join(visited.select("address"), "address", "left_anti")
            .transform(cut_lineage)
        )
        visited = visited.unionByName(new.withColumn("hops", F.lit(h))).transform(cut_lineage)
        frontier = new
    return visited.select("address", F.col("hops").cast("int").alias("hops"))


def vertex_ids(vertices: DataFrame) -> DataFrame:
    """``address, vid``: a distinct 64-bit id per address, increasing with the address.

    The addresses are range-partitioned and sorted, so ``monotonically_increasing_id``
    (partition number, then position) follows their order without gathering them anywhere.
    The table is checkpointed so the ids stay fixed for every later use.
    """
    return (
        vertices.select("address")
        .distinct()
        .orderBy("address")
        .select("address", F.monotonically_increasing_id().alias("vid"))
        .transform(cut_lineage)
    )


def edges_as_ids(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Edges ``(src, dst)`` rewritten as vertex ids; ends without an id are dropped. The
    lookups are salted joins, since busy addresses own many edges."""
    by_src = split_hot_join(
        edges.select("src", "dst"), ids.select(F.col("address").alias("a"), F.col("vid").alias("s")),
        "src", "a",
    )
    by_dst = split_hot_join(
        by_src.select("s", "dst"), ids.select(F.col("address").alias("a"), F.col("vid").alias("d")),
        "dst", "a",
    )
    return by_dst.select(F.col("s").alias("src"), F.col("d").alias("dst"))


def _canonical(edges: DataFrame) -> DataFrame:
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(
            F.least("src", "dst").alias("u"),
            F.greatest("src", "dst").alias("v"),
        )
        .distinct()
    )


def _min_neighbour(pairs: DataFrame, node: str, other: str) -> DataFrame:
    """Per node: the smallest ``other`` end and the node's number of pairs."""
    return pairs.groupBy(F.col(node).alias("x")).agg(
        F.min(other).alias("m"), F.count(F.lit(1)).alias("deg")
    )


def _large_star(e: DataFrame) -> DataFrame:
    # For each node x, every larger neighbour y is re-attached to m(x), the smallest of x
    # and its neighbours. Each canonical edge (u, v) is seen from its smaller end u.
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    mins = _min_neighbour(both, "u", "v").withColumn("m", F.least("x", "m"))
    hot = heavy_keys(mins, "x", "deg")
    joined = split_hot_join(e, mins.select("x", "m"), "u", "x", hot=hot)
    return joined.select(F.col("m").alias("u"), F.col("v")).where(F.col("u") != F.col("v")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    # For each node x, x and its smaller neighbours are re-attached to the smallest of them.
    mins = _min_neighbour(e, "v", "u")
    hot = heavy_keys(mins, "x", "deg")
    joined = split_hot_join(e, mins.select("x", "m"), "v", "x", hot=hot)
    moved = joined.select(F.col("m").alias("u"), F.col("u").alias("v")).where(
        F.col("u") != F.col("v")
    )
    roots = mins.select(F.col("m").alias("u"), F.col("x").alias("v"))
    return moved.unionByName(roots).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``address, component, component_size``: components of the undirected graph, each
    named by its smallest address; an address without edges is its own component.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) turn every component
    into a star around its smallest member in O(log^2 n) rounds, using only joins and
    groupings; the loop ends when a round changes no edge. The rounds run on 64-bit vertex
    ids that follow address order, so each shuffle moves 8-byte keys instead of 42-character
    addresses, and the smallest id names the same component as the smallest address.
    """
    checkpoint_dir(edges.sparkSession)
    ids = vertex_ids(vertices)
    e = _canonical(edges_as_ids(edges, ids)).transform(cut_lineage)
    n = e.count()
    while True:
        nxt = _small_star(_large_star(e)).transform(cut_lineage)
        m = nxt.count()
        if m == n and nxt.join(e, ["u", "v"], "left_anti").isEmpty():
            break
        e, n = nxt, m
    labels = e.select(F.col("v").alias("vid"), F.col("u").alias("root"))
    assigned = ids.join(labels, "vid", "left").select(
        "address", "vid", F.coalesce("root", "vid").alias("root")
    )
    names = ids.select(F.col("vid").alias("root"), F.col("address").alias("component"))
    sizes = assigned.groupBy("root").agg(F.count(F.lit(1)).alias("component_size"))
    named = sizes.join(names, "root")
    # A giant component puts most addresses on one root: salt the biggest roots.
    hot = heavy_keys(sizes, "root", "component_size")
    return split_hot_join(assigned.select("address", "root"), named, "root", "root", hot=hot).select(
        "address", "component", "component_size"
    )


def core_numbers(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``address, core``: the largest k for which the address belongs to a set whose members all
    have at least k neighbours inside the set; 0 without neighbours.

    Every address starts with its number of neighbours as an upper bound, which falls to the
    largest k such that k neighbours have a bound of at least k, until no bound falls (Montresor
    et al., 2013). After the first round only those addresses are looked at that a neighbour no
    longer supports: its bound was as high as theirs and has fallen below. What an address hears
    is first counted per bound. Different bounds are at most about twice the square root of the
    edges in number, so even the busiest address puts only that many rows in order.
    """
    checkpoint_dir(edges.sparkSession)
    ids = vertex_ids(vertices)
    adjacent = _undirected(edges_as_ids(edges, ids)).transform(cut_lineage)
    bounds = adjacent.groupBy(F.col("a").alias("vid")).agg(F.count(F.lit(1)).alias("core")).transform(cut_lineage)
    hot = heavy_keys(bounds, "vid", "core").transform(cut_lineage)
    asked = adjacent
    while True:
        heard = (
            split_hot_join(asked, bounds, "b", "vid", hot=hot)
            .groupBy(F.col("a").alias("vid"), "core")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        as_high = F.sum("n").over(Window.partitionBy("vid").orderBy(F.col("core").desc()))
        found = (
            heard.select("vid", F.least("core", as_high).alias("core"))
            .groupBy("vid")
            .agg(F.max("core").alias("core"))
        )
        before = bounds.withColumnRenamed("core", "before")
        fallen = found.join(before, "vid").where(F.col("core") < F.col("before")).transform(cut_lineage)
        if fallen.isEmpty():
            break
        bounds = (
            before.join(fallen.select("vid", "core"), "vid", "left")
            .select("vid", F.coalesce("core", "before").alias("core"))
            .transform(cut_lineage)
        )
        own = bounds.select(F.col("vid").alias("a"), F.col("core").alias("own"))
        unsupported = (
            split_hot_join(adjacent, fallen, "b", "vid", hot=hot)
            .groupBy("a", "core", "before")
            .agg(F.count(F.lit(1)))
            .join(own, "a")
            .where((F.col("own") > F.col("core")) & (F.col("own") <= F.col("before")))
            .select(F.col("a").alias("vid"))
            .distinct()
            .transform(cut_lineage)
        )
        asked = split_hot_join(adjacent, unsupported, "a", "vid", hot=hot, how="left_semi")
    return ids.join(bounds, "vid", "left").select(
        "address", F.coalesce("core", F.lit(0)).cast("int").alias("core")
    )


def communities(vertices: DataFrame, edges: DataFrame, rounds: int = 3) -> DataFrame:
    """``address, community``: groups of addresses that mostly deal with each other, found by
    label propagation.

    Every address starts as its own community, named after it. In each round all addresses at
    once take the community most frequent among themselves and their neighbours after the round
    before, of equally frequent ones the smallest name. So the result depends on the graph alone.
    """
    checkpoint_dir(edges.sparkSession)
    ids = vertex_ids(vertices)
    adjacent = _undirected(edges_as_ids(edges, ids))
    own = ids.select(F.col("vid").alias("a"), F.col("vid").alias("b"))
    adjacent = adjacent.unionByName(own).transform(cut_lineage)
    hot = heavy_values(adjacent, "b", "vid")
    # Ids follow the order of addresses, so the smallest id has the smallest name.
    labels = ids.select("vid", F.col("vid").alias("label"))
    for _ in range(rounds):
        votes = (
            split_hot_join(adjacent, labels, "b", "vid", hot=hot)
            .groupBy("a", "label")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        labels = (
            votes.groupBy(F.col("a").alias("vid"))
            .agg(F.min(F.struct(-F.col("n"), "label")).alias("winner"))
            .select("vid", "winner.label")
            .transform(cut_lineage)
        )
    names = ids.select(F.col("vid").alias("_named"), F.col("address").alias("community"))
    return split_hot_join(labels, names, "label", "_named").join(ids, "vid").select("address", "community")


def with_group_sizes(members: DataFrame, group: str, flagged: DataFrame) -> DataFrame:
    """``members`` (``address`` and its ``group``) plus ``<group>_size`` and ``flagged_members``,
    the number of addresses in the group and of those that are in ``flagged``."""
    marked = members.join(
        broadcast_if_small(flagged).select("address", F.lit(1).alias("_flagged")), "address", "left"
    )
    sizes = cut_lineage(
        marked.groupBy(group).agg(
            F.count(F.lit(1)).alias(f"{group}_size"), F.count("_flagged").alias("flagged_members")
        )
    )
    hot = heavy_keys(sizes, group, f"{group}_size")
    return split_hot_join(members, sizes.withColumnRenamed(group, "_group"), group, "_group",
                          hot=hot.withColumnRenamed(group, "_group"))


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-5,
) -> DataFrame:
    """``address, score``: the PageRank fixed point over directed edges, where vertices
    without out-edges spread their score evenly over all vertices. Scores sum to 1.

    Power iteration until no score changes by more than ``tolerance`` relative; the
    distance to the fixed point is then below ``tolerance * damping / (1 - damping)``.
    The rounds run on 64-bit vertex ids rather than addresses.

    Groups that pass their score round among themselves are slow to settle: what is missing
    shrinks by ``damping`` a round. Every ``LEAP_ROUNDS`` rounds that part is taken away at once,
    for rings of one, two, three and six addresses (power extrapolation, Haveliwala et al.,
    2003), which leaves about a third of the rounds.

    Links stay in partitions by source, and scores in partitions by address, so a round shuffles
    only what each target is sent, summed per partition. The busiest sources, which would fill a
    task, are salted instead. Each round is checkpointed (the new scores refer to the old ones
    twice, so an uncut plan would double every round), and one small action reads the largest
    change and the mass held by vertices without out-edges.
    """
    spark = vertices.sparkSession
    checkpoint_dir(spark)
    ids = vertex_ids(vertices)
    n = ids.count()
    if n == 0:
        return ids.select("address", F.lit(0.0).alias("score"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = edges_as_ids(edges, ids).repartition(tasks, "src").transform(cut_lineage)
    out_deg = links.groupBy("src").agg(F.count(F.lit(1)).alias("deg")).transform(cut_lineage)
    hot = heavy_keys(out_deg, "src", "deg").transform(cut_lineage)
    salted = not hot.isEmpty()
    state = (
        ids.select(F.col("vid").alias("address"))
        .repartition(tasks, "address")
        .join(out_deg.withColumnRenamed("src", "address"), "address", "left")
        .select("address", "deg", F.lit(1.0 / n).alias("score"), F.lit(1.0 / n).alias("earlier"))
        .transform(cut_lineage)
    )
    dangling_mass = state.where("deg IS NULL").agg(F.sum("score")).first()[0] or 0.0
    base = (1.0 - damping) / n
    shrunk = damping**LEAP_SPAN
    for done in itertools.count(1):
        shares = state.where("deg IS NOT NULL").select(
            F.col("address").alias("src"), (F.col("score") / F.col("deg")).alias("share")
        )
        sent = split_hot_join(links, shares, "src", "src", hot=hot) if salted else links.join(shares, "src")
        received = sent.groupBy(F.col("dst").alias("address")).agg(F.sum("share").alias("c"))
        score: Column = F.lit(base) + F.lit(damping) * (
            F.coalesce(F.col("c"), F.lit(0.0)) + F.lit(dangling_mass / n)
        )
        change = F.abs(score - F.col("score")) / F.col("score")
        leap = done % LEAP_ROUNDS == 0
        if leap:
            settled = (score - F.lit(shrunk) * F.col("earlier")) / F.lit(1.0 - shrunk)
            score = F.when(settled > 0, settled).otherwise(score)
        earlier = score if (done + LEAP_SPAN) % LEAP_ROUNDS == 0 else F.col("earlier")
        state = (
            state.join(received, "address", "left")
            .select("address", "deg", score.alias("score"), earlier.alias("earlier"), change.alias("change"))
            .transform(cut_lineage)
        )
        stats = state.agg(
            F.max("change").alias("change"),
            F.sum(F.when(F.col("deg").isNull(), F.col("score"))).alias("dangling"),
        ).first()
        dangling_mass = stats["dangling"] or 0.0
        if not leap and stats["change"] <= tolerance:
            break
    return ids.join(
        state.select(F.col("address").alias("vid"), "score"), "vid"
    ).select("address", "score")
