"""Streaming jobs over the transfer export, each exactly once across stops and restarts.

Sources are Spark's file stream source (new export files are picked up as they land);
progress lives in a checkpoint folder per query. Alerts use the file sink, which commits
each batch through its metadata log; ingestion writes two tables per batch into batch
folders it skips on replay; aggregates keep their state in Spark's state store and publish
changed rows through the changelog sink.

Every job runs as an ``availableNow`` trigger by default: it processes what has arrived and
stops, and the next run resumes where it left off. Pass
``trigger={"processingTime": "1 minute"}`` to run continuously instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerlens.functions.columns import epoch_seconds
from ledgerlens.operators.features import basic_feature_aggs
from ledgerlens.operators.ledger import (
    DEFAULT_CHAIN,
    Chain,
    address_legs,
    normalize_transfers,
    unparsed_block_times,
)
from ledgerlens.operators.skew import fits_broadcast
from ledgerlens.schema import TRANSFERS, WATCHLIST
from ledgerlens.sources.fs import is_directory
from ledgerlens.sources.tables import check_files
from ledgerlens.streaming.changelog import (
    changelog_writer,
    read_current,
    write_batch_once,
)

# Files are read however much older than the newest one they are.
MAX_FILE_AGE = "36500d"

# Tasks that share the rows of one address when the watchlist is too large to broadcast.
ALERT_SLICES = 32


def export_stream(
    spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A raw export as a stream with its declared schema.

    ``source`` is a landing folder of Parquet files, or one file (then its folder is
    watched for that name only).
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, source):
        return reader.parquet(source)
    folder, name = os.path.split(source.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def transfer_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw transfer export as a stream, see ``export_stream``."""
    return export_stream(spark, source, TRANSFERS, max_files_per_trigger)


def report_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The reports of the watchlist as a stream, see ``export_stream``."""
    return export_stream(spark, source, WATCHLIST, max_files_per_trigger)


def run_query(writer, trigger: dict | None) -> StreamingQuery:
    """Start a query; with a trigger that ends, wait for it."""
    trigger = trigger or {"availableNow": True}
    query = writer.trigger(**trigger).start()
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
    return query


def stream_ingest(
    stream: DataFrame, ledger_path: str, quarantine_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each batch to the clean ledger table and its unparseable rows to the quarantine.

    One query reads each arriving file once: the micro-batch (bounded by the source's
    per-trigger limits) is persisted while both tables are written, each batch into its own
    ``batch_id`` folder. A replayed batch skips the folders it already committed, so
    restarts neither lose nor repeat rows; repeated and late rows are kept as they come. A
    file that lacks a declared column fails the run before anything of its batch is written.
    Read the tables back with ``read_batches``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            check_files(batch, "_file", TRANSFERS, "transfers")
            write_batch_once(normalize_transfers(batch), ledger_path, batch_id)
            write_batch_once(unparsed_block_times(batch).drop("_file"), quarantine_path, batch_id)
        finally:
            batch.unpersist()

    named = stream.select("*", F.col("_metadata.file_path").alias("_file"))
    writer = named.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return run_query(writer, trigger)


def stream_basic_features(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    chain: Chain = DEFAULT_CHAIN,
) -> StreamingQuery:
    """Keep the basic feature table up to date from the stream.

    The sixteen features are the same aggregates as the batch job, maintained per address in
    the state store (partial aggregates merge on the map side, so hot addresses stay cheap);
    each batch publishes the addresses it changed.
    """
    legs = address_legs(normalize_transfers(stream))
    aggs = basic_feature_aggs(chain)
    features = legs.groupBy("address").agg(*[c.alias(n) for n, c in aggs.items()])
    writer = (
        features.writeStream.outputMode("update")
        .foreachBatch(changelog_writer(table))
        .option("checkpointLocation", checkpoint)
    )
    return run_query(writer, trigger)


def current_features(spark: SparkSession, table: str) -> DataFrame:
    """The feature table as of the last completed batch."""
    return read_current(spark, table, ["address"])


def stream_watchlist_alerts(
    stream: DataFrame,
    hexes: DataFrame,
    alerts_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """One alert per streamed row whose sender or receiver is a reported address.

    A stream-static join: the decoded watchlist is broadcast when its size allows, so
    streamed rows are matched map-side. A larger one is repeated ``ALERT_SLICES`` times, and each
    row meets one copy, so that many tasks share the rows of a busy address. Alerts go to the
    exactly-once file sink.
    """
    keys = hexes.select("address")
    small = fits_broadcast(keys)
    slices = 1 if small else ALERT_SLICES
    ledger = normalize_transfers(stream).withColumn(
        "_slice", F.pmod(F.xxhash64("tx_hash", "ingested_at"), F.lit(slices))
    )
    keys = keys.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))

    def reported(hit: str) -> DataFrame:
        side = keys.select(F.col("address").alias(f"{hit}_key"), F.col("_copy").alias(f"{hit}_copy"), F.lit(True).alias(hit))
        return F.broadcast(side) if small else side

    hits = ledger
    for party, hit in (("src", "_sender_hit"), ("dst", "_receiver_hit")):
        same = (F.col(party) == F.col(f"{hit}_key")) & (F.col("_slice") == F.col(f"{hit}_copy"))
        hits = hits.join(reported(hit), same, "left")
    sender = F.coalesce(F.col("_sender_hit"), F.lit(False))
    receiver = F.coalesce(F.col("_receiver_hit"), F.lit(False))
    alerts = hits.where(sender | receiver).select(
        "ts", "src", "dst", "coin", "value", "tx_hash", "tx_type", "ingested_at",
        F.when(sender & receiver, "both").when(sender, "sender").otherwise("receiver").alias("side"),
    )
    writer = (
        alerts.writeStream.format("parquet")
        .option("path", alerts_path)
        .option("checkpointLocation", checkpoint)
    )
    return run_query(writer, trigger)


def stream_hourly_type_counts(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
    chain: Chain = DEFAULT_CHAIN,
) -> StreamingQuery:
    """Rows and native value per UTC hour of block time and type, as data arrives.

    Rows count however late they arrive, so a row with a wrong, future time loses no others.
    The state holds one row per hour and type; each batch publishes the hours it changed.
    """
    ledger = normalize_transfers(stream).where(F.col("ts").isNotNull())
    counts = (
        ledger.groupBy(F.window("ts", "1 hour").alias("w"), "tx_type")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.coalesce(
                F.sum(F.when(F.col("tx_type") == chain.native, F.col("value"))), F.lit(0.0)
            ).alias("native_value"),
        )
        .select(F.col("w.start").alias("hour_start"), "tx_type", "rows", "native_value")
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(changelog_writer(table))
        .option("checkpointLocation", checkpoint)
    )
    return run_query(writer, trigger)


def current_hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    """The hourly counts as of the last completed batch."""
    return read_current(spark, table, ["hour_start", "tx_type"])


def hour_of(ts: str = "ts"):
    """Start of the UTC hour of a timestamp (for batch checks of the hourly counts)."""
    return F.timestamp_seconds(F.floor(epoch_seconds(ts) / 3600) * 3600)
