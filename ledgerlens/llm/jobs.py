"""Corpus jobs over the tables of a data directory, each taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import (
    bpe,
    chunks,
    embeddings,
    fingerprints,
    html_text,
    language,
    lines,
    minhash,
    packing,
    phrases,
    repeats,
    token_counts,
)
from ledgerlens.llm.words import tokenizer_path
from ledgerlens.sources.tables import table_path

# Byte-pair vocabularies: lower-cased words without white space, and plain bytes.
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with at least 80% of their word pairs in common."""
    return minhash.near_duplicates(_documents(spark, data_dir), words=2)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equally labelled vectors with a cosine of at least 0.98."""
    return embeddings.near_duplicate_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when strings of 50 bytes from earlier documents go."""
    return repeats.removal_report(_documents(spark, data_dir))


def find_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of every document that earlier documents hold too, found by chunk digests."""
    return chunks.passage_report(_documents(spark, data_dir))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every crawled page."""
    return html_text.extract_text(spark.read.parquet(table_path(data_dir, "pages")))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return packing.packing_plan(_documents(spark, data_dir), tokenizer_path(WORD_VOCABULARY))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the token ids of every document and of the text decoded from them."""
    return bpe.encoding_digests(_documents(spark, data_dir), tokenizer_path(WORD_VOCABULARY))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, with its likeness to an edited copy and to the next."""
    return fingerprints.fingerprint_edits(_documents(spark, data_dir))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds the context length."""
    return token_counts.count_tokens(_documents(spark, data_dir), tokenizer_path(BYTE_VOCABULARY))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from labelled ones outside a held-out quarter."""
    return language.predict_languages(_documents(spark, data_dir))


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when lines that earlier documents have go."""
    return lines.line_report(_documents(spark, data_dir))


def find_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of every language."""
    return phrases.collocations(_documents(spark, data_dir))
