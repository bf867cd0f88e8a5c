"""Graph jobs over the directed transfer graph: edges, neighbour means, reachability,
components and PageRank."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import features as feat
from ledgerlens.operators import graph as gr
from ledgerlens.operators import ledger as led
from ledgerlens.operators import tokens as tok
from ledgerlens.operators import watchlist as wl
from ledgerlens.operators.features import BASIC_FEATURES
from ledgerlens.plans.common import (
    BASIC_FEATURES_CTE,
    LEDGER_CTE,
    LEGS_CTE,
    UNIVERSE_CTE,
    clean_ledger,
    raw_table,
    with_ctes,
)
from ledgerlens.plans.labels import LABEL_BASE, build_labelled_dataset, label_features
from ledgerlens.plans.ledger import MERGE_LEGACY_LEDGER_SQL
from ledgerlens.plans.watchlist import CONVERT_WATCHLIST_SQL
from ledgerlens.sources.csv import read_ledger_csv
from ledgerlens.sources.fs import exists
from ledgerlens.sources.sinks import cut_lineage, new_run_dir, write_table, write_whole

SMOOTHED_FEATURES = ["total_transactions", "received_total", "sent_total"]


def _edges(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    """The edge table, written under ``run`` for jobs that read it more than once."""
    return write_table(gr.edge_list(clean_ledger(spark, data_dir)), run + "/edges")


def edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct directed address pairs with stable ids, written as the edge table."""
    return _edges(spark, data_dir, new_run_dir(spark, "edge_list"))


def induced_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges whose two ends are both in the labelled dataset."""
    run = new_run_dir(spark, "induced_edges")
    labelled = build_labelled_dataset(spark, data_dir, run)
    return gr.induced_edges(gr.edge_list(clean_ledger(spark, data_dir)), labelled)


def neighbor_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each basic feature over an address's neighbours in the whole graph."""
    run = new_run_dir(spark, "neighbor_means")
    ledger = clean_ledger(spark, data_dir)
    features = write_table(feat.basic_features(ledger), run + "/features")
    hot = gr.hot_vertices(features, "total_transactions")
    return gr.neighbor_means(features, gr.edge_list(ledger), BASIC_FEATURES, hot=hot)


def graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final labelled dataset: labelled feature rows, then the mean of each feature and
    of the label over neighbours inside the labelled set; written as the final dataset."""
    run = new_run_dir(spark, "graph_features")
    labelled = build_labelled_dataset(spark, data_dir, run)
    edges = gr.edge_list(clean_ledger(spark, data_dir))
    dataset = gr.with_labelled_neighbors(labelled, edges, BASIC_FEATURES + ["label"])
    return write_table(dataset, run + "/graph_features")


def graph_features_from_csv(
    spark: SparkSession, export: str, watchlist: DataFrame, folder: str
) -> DataFrame:
    """The final labelled dataset from a ledger exported as CSV files (``export`` is a path or
    glob), stage by stage: ``ledger``, ``features``, ``labelled``, ``edges`` and
    ``graph_features`` under ``folder``.

    A stage that ``folder`` already holds is read, not computed, and what only it needs is not
    read at all. So a stopped run goes on where it was, and tables put there by other jobs
    serve as the start.
    """

    def stored(stage: str, make: Callable[[], DataFrame]) -> DataFrame:
        target = f"{folder}/{stage}"
        if not exists(spark, target):
            write_whole(make(), folder, target)
        return spark.read.parquet(target)

    def ledger() -> DataFrame:
        return stored("ledger", lambda: read_ledger_csv(spark, export, multi_line=True))

    def features() -> DataFrame:
        return stored("features", lambda: feat.basic_features(ledger()))

    def labelled() -> DataFrame:
        return stored("labelled", lambda: label_features(features(), watchlist))

    def edges() -> DataFrame:
        return stored("edges", lambda: gr.edge_list(ledger()))

    return stored(
        "graph_features",
        lambda: gr.with_labelled_neighbors(labelled(), edges(), BASIC_FEATURES + ["label"]),
    )


def address_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each address sits in the densely connected cores of the transfer graph."""
    ledger = clean_ledger(spark, data_dir)
    return gr.core_numbers(led.address_universe(ledger), gr.edge_list(ledger))


def address_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of addresses that mostly deal with each other, with their size and the number of
    reported addresses in them."""
    ledger = clean_ledger(spark, data_dir)
    groups = gr.communities(led.address_universe(ledger), gr.edge_list(ledger)).transform(cut_lineage)
    reported = wl.watchlist_hexes(raw_table(spark, data_dir, "watchlist"))
    return gr.with_group_sizes(groups, "community", reported)


def whole_graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled dataset with the mean of each feature over an address's neighbours in the
    whole graph. Labels are not averaged, so none leaks; written as the final dataset."""
    run = new_run_dir(spark, "whole_graph_features")
    labelled = build_labelled_dataset(spark, data_dir, run)
    features = spark.read.parquet(run + "/features")
    means = gr.neighbor_means(
        features,
        gr.edge_list(clean_ledger(spark, data_dir)),
        BASIC_FEATURES,
        hot=gr.hot_vertices(features, "total_transactions"),
        targets=labelled,
    )
    return write_table(labelled.join(means, "address"), run + "/whole_graph_features")


def flagged_funds_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """When funds of reported addresses can first have reached each other address, followed
    forward in time through the current and the older export."""
    merged = led.merge_legacy(
        clean_ledger(spark, data_dir),
        led.normalize_legacy(raw_table(spark, data_dir, "legacy_transfers")),
    )
    moves = merged.where(
        (F.col("value") > 0) & F.col("ts").isNotNull() & F.col("dst").isNotNull()
    )
    return gr.first_reached(moves, wl.watchlist_hexes(raw_table(spark, data_dir, "watchlist")))


def two_hop_neighbor_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three activity features smoothed by two rounds of neighbour averaging."""
    run = new_run_dir(spark, "two_hop_neighbor_means")
    features = write_table(feat.basic_features(clean_ledger(spark, data_dir)), run + "/features")
    edges = _edges(spark, data_dir, run)
    hot = gr.hot_vertices(features, "total_transactions")
    return gr.repeated_neighbor_means(features, edges, SMOOTHED_FEATURES, 2, "hop2_", hot=hot)


def flagged_hop_distance(spark: SparkSession, data_dir: str, max_hops: int = 3) -> DataFrame:
    """Undirected transfer distance to the nearest active watchlist address, up to 3 hops."""
    ledger = clean_ledger(spark, data_dir)
    hexes = wl.watchlist_hexes(raw_table(spark, data_dir, "watchlist"))
    active = wl.active_watchlist(wl.match_watchlist(ledger, hexes))
    return gr.hop_distance(gr.edge_list(ledger), active, max_hops)


def address_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the undirected transfer graph, named by smallest address."""
    run = new_run_dir(spark, "address_components")
    ledger = clean_ledger(spark, data_dir)
    universe = write_table(led.address_universe(ledger), run + "/universe")
    return gr.connected_components(universe, _edges(spark, data_dir, run))


def transfer_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every address over the directed, unweighted transfer graph."""
    run = new_run_dir(spark, "transfer_pagerank")
    universe = write_table(led.address_universe(clean_ledger(spark, data_dir)), run + "/universe")
    return gr.pagerank(universe, _edges(spark, data_dir, run))


# ------------------------------------------------------------------ expected-result SQL

EDGES_CTE = (
    "edges AS (SELECT md5(src || '>' || dst) AS edge_id, src, dst FROM "
    "(SELECT DISTINCT src, dst FROM ledger WHERE dst IS NOT NULL))"
)

EDGE_LIST_SQL = with_ctes(LEDGER_CTE, EDGES_CTE) + "SELECT edge_id, src, dst FROM edges"

INDUCED_EDGES_SQL = LABEL_BASE.rstrip("\n") + ",\n" + EDGES_CTE + (
    "\nSELECT src, dst FROM edges WHERE src IN (SELECT address FROM labelled) "
    "AND dst IN (SELECT address FROM labelled)"
)


def _means_sql(vertex_table: str, edge_table: str, columns: list[str], prefix: str) -> str:
    """Neighbour means written out plainly: every edge as two messages, joined to values."""
    avgs = ", ".join(f"avg(CAST(v.{c} AS DOUBLE)) AS m_{c}" for c in columns)
    outs = ", ".join(f"CAST(coalesce(m.m_{c}, 0) AS DOUBLE) AS {prefix}{c}" for c in columns)
    return (
        f"SELECT x.address, {outs} FROM {vertex_table} x LEFT JOIN ("
        f"SELECT msg.target, {avgs} FROM ("
        f"SELECT src AS target, dst AS source FROM {edge_table} "
        f"UNION ALL SELECT dst AS target, src AS source FROM {edge_table}) msg "
        f"JOIN {vertex_table} v ON v.address = msg.source GROUP BY msg.target) m "
        f"ON m.target = x.address"
    )


NEIGHBOR_MEANS_SQL = with_ctes(
    LEDGER_CTE, LEGS_CTE, UNIVERSE_CTE, BASIC_FEATURES_CTE, EDGES_CTE
) + _means_sql("basic", "edges", BASIC_FEATURES, "mean_")

_GRAPH_COLUMNS = BASIC_FEATURES + ["label"]

GRAPH_FEATURES_SQL = (
    LABEL_BASE.rstrip("\n")
    + ",\n"
    + EDGES_CTE
    + ",\ninduced AS (SELECT src, dst FROM edges WHERE src IN (SELECT address FROM labelled) "
    "AND dst IN (SELECT address FROM labelled)),\n"
    + "gmeans AS ("
    + _means_sql("labelled", "induced", _GRAPH_COLUMNS, "mean_")
    + ")\nSELECT l.*, "
    + ", ".join(f"g.mean_{c}" for c in _GRAPH_COLUMNS)
    + " FROM labelled l JOIN gmeans g ON g.address = l.address"
)

WHOLE_GRAPH_FEATURES_SQL = (
    LABEL_BASE.rstrip("\n")
    + ",\n"
    + EDGES_CTE
    + ",\ngmeans AS ("
    + _means_sql("basic", "edges", BASIC_FEATURES, "mean_")
    + ")\nSELECT l.*, "
    + ", ".join(f"g.mean_{c}" for c in BASIC_FEATURES)
    + " FROM labelled l JOIN gmeans g ON g.address = l.address"
)

# Every (address, time) at which a trail can arrive, then the earliest per address.
FLAGGED_FUNDS_TRAIL_SQL = f"""WITH RECURSIVE
moves AS (SELECT DISTINCT src, dst, ts FROM ({MERGE_LEGACY_LEDGER_SQL})
          WHERE value > 0 AND ts IS NOT NULL AND dst IS NOT NULL),
starts AS (SELECT DISTINCT hex_address AS address FROM ({CONVERT_WATCHLIST_SQL})
           WHERE hex_address IS NOT NULL),
trail(address, ts) AS (
  SELECT dst, ts FROM moves WHERE src IN (SELECT address FROM starts)
  UNION
  SELECT m.dst, m.ts FROM trail t JOIN moves m ON m.src = t.address AND m.ts >= t.ts
)
SELECT address, min(ts) AS reached_at FROM trail
WHERE address NOT IN (SELECT address FROM starts) GROUP BY address"""

TWO_HOP_NEIGHBOR_MEANS_SQL = (
    with_ctes(
        LEDGER_CTE,
        LEGS_CTE,
        UNIVERSE_CTE,
        BASIC_FEATURES_CTE,
        EDGES_CTE,
        "round1 AS (" + _means_sql("basic", "edges", SMOOTHED_FEATURES, "") + ")",
        "round2 AS (" + _means_sql("round1", "edges", SMOOTHED_FEATURES, "hop2_") + ")",
    )
    + "SELECT * FROM round2"
)

_ADJ_CTE = (
    "adj AS (SELECT src AS a, dst AS b FROM edges WHERE src <> dst "
    "UNION SELECT dst, src FROM edges WHERE src <> dst)"
)

FLAGGED_HOP_DISTANCE_SQL = (
    LABEL_BASE.replace("WITH ", "WITH RECURSIVE ", 1).rstrip("\n")
    + ",\n"
    + EDGES_CTE
    + ",\n"
    + _ADJ_CTE
    + ",\nreach(address, hops) AS (SELECT address, 0 FROM active UNION "
    "SELECT adj.b, reach.hops + 1 FROM reach JOIN adj ON adj.a = reach.address "
    "WHERE reach.hops < 3)\n"
    "SELECT address, CAST(min(hops) AS INTEGER) AS hops FROM reach GROUP BY address"
)

ADDRESS_COMPONENTS_SQL = (
    "WITH RECURSIVE "
    + ",\n".join(
        c.strip()
        for c in (
            LEDGER_CTE,
            UNIVERSE_CTE,
            EDGES_CTE,
            _ADJ_CTE,
            "reach(address, other) AS (SELECT address, address FROM universe UNION "
            "SELECT adj.b, reach.other FROM reach JOIN adj ON adj.a = reach.address)",
            "comp AS (SELECT address, min(other) AS component FROM reach GROUP BY address)",
        )
    )
    + "\nSELECT address, component, count(*) OVER (PARTITION BY component) AS component_size "
    "FROM comp"
)



def _community_round_sql(number: int, before: str) -> str:
    return (
        f"round{number} AS (SELECT address, community FROM (SELECT v.address, l.community, count(*) AS n "
        f"FROM votes v JOIN {before} l ON l.address = v.other GROUP BY ALL) "
        "QUALIFY row_number() OVER (PARTITION BY address ORDER BY n DESC, community) = 1)"
    )


ADDRESS_COMMUNITIES_SQL = (
    LABEL_BASE.rstrip("\n")
    + ",\n"
    + ",\n".join(
        (
            EDGES_CTE,
            _ADJ_CTE,
            "votes(address, other) AS (SELECT a, b FROM adj UNION ALL SELECT address, address FROM universe)",
            "round0 AS (SELECT address, address AS community FROM universe)",
            *[_community_round_sql(i, f"round{i - 1}") for i in (1, 2, 3)],
        )
    )
    + "\nSELECT address, community, count(*) OVER (PARTITION BY community) AS community_size, "
    "count(*) FILTER (address IN (SELECT address FROM active)) OVER (PARTITION BY community) AS flagged_members "
    "FROM round3"
)


def classifier_inputs(spark: SparkSession, data_dir: str, run: str) -> tuple[DataFrame, DataFrame]:
    """Model inputs for every address (the wide feature table and the neighbour means) and the
    labelled dataset, both stored under ``run``."""
    from ledgerlens.operators import classifier as clf

    labelled = build_labelled_dataset(spark, data_dir, run)
    features = spark.read.parquet(run + "/features")
    edges = _edges(spark, data_dir, run)
    means = gr.neighbor_means(
        features, edges, BASIC_FEATURES, hot=gr.hot_vertices(features, "total_transactions")
    )
    registry = tok.load_registry(raw_table(spark, data_dir, "tokens"))
    wide = feat.wide_features(clean_ledger(spark, data_dir), registry)
    inputs = write_table(clf.model_inputs(wide, means), run + "/model_inputs")
    return inputs, labelled


def flagged_address_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the labelled dataset and score every address: ``address,
    score, label, held_out_auc, held_out_auc_spread``. The label is there only where known. The
    last two, equal on all rows, say how well such models rank labelled addresses they have not
    seen (0.5 is chance) and how much that varies; where it varies a lot, or is near chance, the
    scores are not fit for use. Writes the scores table."""
    from ledgerlens.operators import classifier as clf

    run = new_run_dir(spark, "flagged_address_classifier")
    inputs, labelled = classifier_inputs(spark, data_dir, run)
    model = clf.train(inputs, labelled)
    auc, spread = clf.held_out_auc(inputs, labelled)
    scores = clf.score(model, inputs, labelled).withColumns(
        {
            "held_out_auc": F.lit(auc).cast("double"),
            "held_out_auc_spread": F.lit(spread).cast("double"),
        }
    )
    return write_table(scores, run + "/scores")
