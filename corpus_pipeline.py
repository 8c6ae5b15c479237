"""From raw documents to token ids: quality rules, line de-duplication, near-duplicates, decontamination, tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bridgeledger.llm import latent_search, line_quality, line_runs, simhash, wfst
from bridgeledger.llm.queries import table, tokenizer_file
from bridgeledger.llm.storage import stored


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and depleted documents, and boilerplate lines."""
    return line_quality.clean(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of long repeated runs of lines."""
    return line_runs.delete_repeats(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return latent_search.remove(docs, table(spark, sf_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of each document, and the text decoded from them."""
    return wfst.round_trip(docs, tokenizer_file())


STAGES = [
    ("quality rules", quality),
    ("line dedup", line_dedup),
    ("near-duplicates", near_dedup),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` in ``sf_dir``; each result is stored before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
