"""Watchlist operators: decode reports, match them against the ledger, curate them.

The watchlist is a dimension that grows far slower than the ledger, so matches are made by
broadcasting the decoded address set (after counting it) and probing the ledger map-side;
the ledger is never shuffled to find a handful of addresses. Past the broadcast limit the
same plans fall back to shuffle joins on pre-aggregated address sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.base58 import strip_space, with_base58check
from ledgerlens.operators.ledger import DEFAULT_CHAIN, Chain, address_legs
from ledgerlens.operators.skew import fits_broadcast, heavy_values, split_hot_join
from ledgerlens.sources.sinks import checkpoint_dir, cut_lineage


def convert_watchlist(watchlist: DataFrame) -> DataFrame:
    """Each report's address (as given), its ``0x`` hex form and whether its checksum holds."""
    return with_base58check(watchlist.select("address"), "address").select(
        "address", "hex_address", "checksum_ok"
    )


def watchlist_hexes(watchlist: DataFrame) -> DataFrame:
    """Distinct decodable reported addresses in the ledger's hex form (checksum not required).

    The result is checkpointed: it is small, it is counted and then joined against the
    ledger, and it should not be decoded again for each use.
    """
    checkpoint_dir(watchlist.sparkSession)
    return (
        convert_watchlist(watchlist)
        .where(F.col("hex_address").isNotNull())
        .select(F.col("hex_address").alias("address"))
        .distinct()
        .transform(cut_lineage)
    )


def _party_sides(ledger: DataFrame) -> DataFrame:
    """``(address, as_sender, as_receiver)`` for both ends of every row, one scan."""
    return ledger.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("src").alias("address"),
                    F.lit(True).alias("as_sender"),
                    F.lit(False).alias("as_receiver"),
                ),
                F.struct(
                    F.col("dst").alias("address"),
                    F.lit(False).alias("as_sender"),
                    F.lit(True).alias("as_receiver"),
                ),
            )
        )
    ).where(F.col("address").isNotNull())


def match_watchlist(ledger: DataFrame, hexes: DataFrame) -> DataFrame:
    """Reported addresses that occur in the ledger, and on which side(s).

    With a broadcastable watchlist the ledger is filtered map-side and only matching parties
    are aggregated. Otherwise the parties are first reduced to distinct (address, side)
    pairs, so the shuffle join sees each address at most twice per task.
    """
    sides = _party_sides(ledger)
    if fits_broadcast(hexes):
        matched = sides.join(F.broadcast(hexes), "address", "left_semi")
    else:
        matched = sides.distinct().join(hexes, "address", "left_semi")
    return matched.groupBy("address").agg(
        F.bool_or("as_sender").alias("as_sender"), F.bool_or("as_receiver").alias("as_receiver")
    )


def flagged_senders(matches: DataFrame) -> DataFrame:
    """Reported addresses that sent at least one ledger row."""
    return matches.where("as_sender").select("address")


def flagged_receivers(matches: DataFrame) -> DataFrame:
    """Reported addresses that received at least one ledger row."""
    return matches.where("as_receiver").select("address")


def active_watchlist(matches: DataFrame) -> DataFrame:
    """Reported addresses active in either direction."""
    return matches.select("address")


def _flag(df: DataFrame, column: str, keys: DataFrame, flag: str) -> DataFrame:
    """Add a boolean ``flag``: whether ``df[column]`` is one of ``keys.address`` (``keys``
    already known to fit a broadcast): a map-side lookup, no shuffle."""
    tagged = keys.select(F.col("address").alias(f"_{flag}_key"), F.lit(True).alias(flag))
    return (
        df.join(F.broadcast(tagged), F.col(column) == F.col(f"_{flag}_key"), "left")
        .drop(f"_{flag}_key")
        .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    )


TRANSACTION_COLUMNS = ["ts", "src", "dst", "coin", "value", "tx_hash", "tx_type", "status"]


def watchlist_transactions(ledger: DataFrame, hexes: DataFrame) -> DataFrame:
    """Distinct ledger rows with a reported address at either end.

    A broadcastable watchlist tags both ends in one map-side pass. For a larger one each row
    is offered under both its parties to one salted semi join, so an exchange address on the
    watchlist does not pile its rows onto one task; the final distinct merges rows found
    twice.
    """
    rows = ledger.select(*TRANSACTION_COLUMNS)
    if fits_broadcast(hexes):
        flagged = _flag(_flag(rows, "src", hexes, "_src_hit"), "dst", hexes, "_dst_hit")
        hits = flagged.where(F.col("_src_hit") | F.col("_dst_hit")).select(*TRANSACTION_COLUMNS)
    else:
        offered = rows.select("*", F.explode(F.array("src", "dst")).alias("_party")).where(
            F.col("_party").isNotNull()
        )
        hits = split_hot_join(offered, hexes, "_party", "address", how="left_semi").select(
            *TRANSACTION_COLUMNS
        )
    return hits.distinct()


def flagged_counterparty_exposure(
    ledger: DataFrame, hexes: DataFrame, chain: Chain = DEFAULT_CHAIN
) -> DataFrame:
    """For each unreported address, its direct dealings with reported ones: distinct reported
    peers, rows, and native value received from and sent to them.

    The legs are filtered to those whose peer is reported and whose own address is not:
    map-side lookups when the watchlist fits a broadcast, else salted semi and anti joins.
    """
    legs = address_legs(ledger).where(F.col("peer").isNotNull())
    if fits_broadcast(hexes):
        legs = _flag(legs, "peer", hexes, "_peer_hit").where("_peer_hit")
        legs = _flag(legs, "address", hexes, "_self_hit").where(~F.col("_self_hit"))
    else:
        # Every row gives a leg to each side, so an address is as frequent here as a peer.
        hot = heavy_values(legs, "address", "address")
        legs = split_hot_join(legs, hexes, "peer", "address", hot=hot, how="left_semi")
        legs = split_hot_join(legs, hexes, "address", "address", hot=hot, how="left_anti")
    native = F.col("tx_type") == chain.native
    return legs.groupBy("address").agg(
        F.count_distinct("peer").alias("flagged_peers"),
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.when(~F.col("is_out") & native, F.col("value"))), F.lit(0.0)).alias(
            "native_in"
        ),
        F.coalesce(F.sum(F.when(F.col("is_out") & native, F.col("value"))), F.lit(0.0)).alias(
            "native_out"
        ),
    )


def _clean_category(c: Column) -> Column:
    return F.lower(strip_space(c))


def watchlist_summary(watchlist: DataFrame) -> DataFrame:
    """One curated entry per valid reported address: reports, first report time, and the
    sorted distinct categories and sources.

    ``collect_set`` is aggregated partially on the map side and only ever holds distinct
    values, so an address reported many times costs one small set per task, not its rows.
    """
    decoded = with_base58check(watchlist, "address").where("checksum_ok")
    category = _clean_category(F.col("category"))
    return decoded.groupBy("hex_address").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("reported_at").alias("first_reported_at"),
        F.array_sort(F.collect_set(F.when(category != "", category))).alias("categories"),
        F.array_sort(F.collect_set("source")).alias("sources"),
    )
