"""The text operators over the tables of a folder, each with the settings for production use."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.collocations import collocations
from gridpulse.llm.common import table
from gridpulse.llm.decontaminate import contamination_report
from gridpulse.llm.exact_dedup import exact_duplicates
from gridpulse.llm.html_content import main_texts
from gridpulse.llm.language import languages
from gridpulse.llm.licences import known_licences, licence_scan
from gridpulse.llm.mixture import mixed_counts
from gridpulse.llm.sequence_packing import packed_documents
from gridpulse.llm.shards import shard_manifest
from gridpulse.llm.simhash import near_duplicates
from gridpulse.llm.token_files import tokenized
from gridpulse.llm.warc import archived_pages

SHARDS = 24


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, at most two differing bits."""
    return near_duplicates(table(spark, folder, "documents"), width=3, radius=2)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """What WARC archives of all pages say of each when read back."""
    return archived_pages(table(spark, folder, "pages"))


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which of each group of equal texts stays."""
    return exact_duplicates(table(spark, folder, "documents"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are a known licence, or have a licence notice as a line."""
    return licence_scan(table(spark, folder, "documents"), known_licences(spark))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    return languages(table(spark, folder, "documents"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words or more in every document."""
    return contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"), length=10)


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(table(spark, folder, "pages"))


def document_token_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token files of all documents, read back; ``tokenizers`` is the folder of vocabularies, by default TOKENIZER_DIR."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokenized(table(spark, folder, "documents"), path)


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    counts = mixed_counts(table(spark, folder, "documents"))
    return counts.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, in shards of near-equal bytes that keep equal texts together."""
    rows = shard_manifest(table(spark, folder, "documents"), SHARDS)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return collocations(table(spark, folder, "documents"))


def document_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where every document's tokens go in sequences of 2048; ``tokenizers`` as in ``document_token_files``."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed_documents(table(spark, folder, "documents"), path).drop("ids")
