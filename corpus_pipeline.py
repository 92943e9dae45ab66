"""From raw documents to a tokenized, deduplicated training mix.

Each stage takes the documents that the stage before it kept. All but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoefslag.llm import bpe, mixing, pii, quality, simhash
from hoefslag.llm.batches import documents
from hoefslag.session import work_folder


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_first(docs)


def redacted_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return pii.redacted(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the amounts of the training mix."""
    return mixing.mixed(docs)


def tokenized_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, in place of its text."""
    return bpe.encoded(docs).select("doc_id", "lang", "source", "_tokens.*")


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("personal data", redacted_documents),
    ("source mix", mixed_documents),
    ("token ids", tokenized_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder. Each result is written to the
    shared folder and read again, so a lost executor costs no earlier stage."""
    docs = documents(spark, data_dir)
    folder = work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
