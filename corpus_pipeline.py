"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and gives them back changed or fewer;
the last one gives the places of their tokens in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.jobs.common import read_feed
from dockyard.llm.line_dedup import remove_repeated_lines
from dockyard.llm.packing import pack_documents
from dockyard.llm.passages import remove_copied_passages
from dockyard.llm.quality_rules import keep_good_documents, train_quality_rules
from dockyard.llm.simhash import keep_one_per_group, simhash_groups
from dockyard.llm.word_ids import tokenizer_path
from dockyard.session import new_run_dir


def _as_documents(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with n_chars (if there is one) counted again."""
    if "n_chars" not in docs.columns:
        return changed.select(*docs.columns)
    kind = docs.schema["n_chars"].dataType
    return changed.withColumn("n_chars", F.length("text").cast(kind)).select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only the documents that the quality rules keep."""
    return keep_good_documents(docs, train_quality_rules(docs, read_feed(spark, sf_dir, "labels")))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that repeat an earlier passage of three lines or more."""
    return _as_documents(remove_repeated_lines(docs), docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id."""
    return keep_one_per_group(docs, simhash_groups(docs))


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 50 words or more that an earlier one holds."""
    return _as_documents(remove_copied_passages(docs), docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents' tokens in training sequences."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("substring dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written as Parquet and read by the next."""
    docs = read_feed(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
