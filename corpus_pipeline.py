"""From raw documents to training shards: each stage works on what the one before it kept.

``STAGES`` can be run one by one, with the result of each written as Parquet
and read again for the next; ``run`` does so in the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridpulse.llm.common import table, written
from gridpulse.llm.decontaminate import without_benchmark
from gridpulse.llm.language import fold, in_some_language, train_network
from gridpulse.llm.mixture import mixed
from gridpulse.llm.queries import SHARDS
from gridpulse.llm.shards import with_shards
from gridpulse.llm.simhash import without_near_duplicates


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language: no letter, or no language that stands out."""
    network = train_network(docs.where(fold("doc_id") != 2))
    return in_some_language(docs, network, least=0.3)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs, width=3, radius=2)


def keep_clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    return without_benchmark(docs, table(spark, folder, "benchmark"), length=10)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix of sources wants it."""
    return mixed(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each document its training shard."""
    return with_shards(docs, SHARDS)


STAGES = [
    ("language", keep_languages),
    ("near duplicates", keep_one_of_each),
    ("decontamination", keep_clean),
    ("mixture", mix_sources),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; returns the mixed documents with their shards."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
