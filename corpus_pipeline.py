"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.jobs import WORD_VOCABULARY
from ledgerlens.llm.language import (
    LEAST_SCORE,
    UNDETERMINED,
    identify_language,
    learn_profiles,
)
from ledgerlens.llm.minhash import near_duplicates
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.repeats import remove_repeats
from ledgerlens.llm.words import tokenizer_path
from ledgerlens.operators.skew import broadcast_if_small
from ledgerlens.sources.sinks import cut_lineage, new_run_dir, write_table
from ledgerlens.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in no language the labelled ones teach: texts that are null or
    without letters, and those far from every language profile. If no document is labelled,
    nothing can be told and all with a letter stay."""
    profiles = learn_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_SCORE)
    # Columns of these names come back with the documents' own values.
    aside = {c: f"_own_{c}" for c in docs.columns if c.lower() in ("lang_pred", "score")}
    judged = identify_language(docs.withColumnsRenamed(aside), profiles).where(known).drop("lang_pred", "score")
    return judged.withColumnsRenamed({kept: c for c, kept in aside.items()}).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the lowest ``doc_id`` of each group of near copies. Of rows that
    repeat a ``doc_id`` one with the text that sorts first stays; rows without one all stay."""
    verdicts = cut_lineage(
        near_duplicates(docs)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.bool_and("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
    )
    plain = docs.join(verdicts.where("NOT kept OR rows > 1").select("doc_id"), "doc_id", "left_anti")
    repeated = broadcast_if_small(verdicts.where("kept AND rows > 1").select("doc_id"))
    firsts = (
        docs.join(repeated, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min_by(F.struct(*docs.columns), F.coalesce("text", F.lit(""))).alias("first"))
        .select("first.*")
    )
    return plain.select(docs.columns).unionByName(firsts)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut strings that an earlier document has too out of the texts, leaving characters
    whole. A document of which nothing is left goes. Rows that repeat a ``doc_id`` become one,
    with the text that sorts first; rows without one stay as they are, unless empty."""
    left = (
        remove_repeats(docs, as_text=True)
        .select("doc_id", F.decode("kept", "UTF-8").alias("text"))
        .where("text <> ''")
        .withColumn("n_chars", F.length("text").cast("long"))
    )
    others = docs.drop("text", "n_chars").dropDuplicates(["doc_id"])
    unnamed = docs.where("doc_id IS NULL AND text <> ''")
    return others.join(left, "doc_id").select(docs.columns).unionByName(unnamed)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the token ids of every document into sequences that need no padding."""
    return pack_documents(docs, tokenizer_path(WORD_VOCABULARY))


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``. Each stage's table goes into a new
    folder of the run, under the shared output folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
