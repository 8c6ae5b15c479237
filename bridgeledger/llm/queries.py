"""The corpus operators with production settings, each as a function of a session and a folder of tables.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html) as Parquet.  Where a model is fitted, a checksum of
the id sets a fixed part of the documents aside."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgeledger.llm import (
    latent_search, licenses, line_quality, line_runs, link_trust, ppm, simhash, token_alignment, toxicity, warc, wfst,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_file(name: str = "piece_bpe_32k.model") -> str:
    """A tokenizer's file in the folder named by TOKENIZER_DIR; by default the SentencePiece model."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Hosts and paths of which pages are taken or left whatever their links say.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return latent_search.find(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices inside documents."""
    return licenses.scan(table(spark, folder, "documents"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and the text decoded from them."""
    return wfst.round_trip(table(spark, folder, "documents"), tokenizer_file())


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return line_quality.judge(table(spark, folder, "documents"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and described as read back."""
    return warc.round_trip(table(spark, folder, "pages"))


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without later copies of long repeated runs of lines."""
    return line_runs.delete_repeats(table(spark, folder, "documents").select("doc_id", "text"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    return ppm.identify(table(spark, folder, "documents"), fold(3) != 1)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    return toxicity.score(table(spark, folder, "documents"), table(spark, folder, "labels"), fold(5) != 0)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level and SentencePiece tokens of every document, aligned with each other."""
    return token_alignment.align(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file())


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to take each page, by host rules and link trust."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return link_trust.judge(table(spark, folder, "pages"), rules)
