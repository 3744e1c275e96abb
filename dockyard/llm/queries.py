"""The operators of this package with production settings, over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.jobs.common import read_feed
from dockyard.llm.embedding_dedup import embedding_groups
from dockyard.llm.language_id import identify_languages, train_language_model
from dockyard.llm.lexical_search import search_documents
from dockyard.llm.licenses import license_notices
from dockyard.llm.line_dedup import remove_repeated_lines
from dockyard.llm.packing import pack_documents
from dockyard.llm.passages import remove_copied_passages
from dockyard.llm.quality_model import score_quality, train_quality_model
from dockyard.llm.quality_rules import quality_report, train_quality_rules
from dockyard.llm.sentencepiece_codec import encode_texts
from dockyard.llm.simhash import simhash_groups
from dockyard.llm.token_counts import count_tokens
from dockyard.llm.whitening import fit_whitening, whiten
from dockyard.llm.word_ids import tokenizer_path
from dockyard.session import new_run_dir

VOCABULARY = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_groups(read_feed(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learnt from good examples and unlabelled text."""
    docs = read_feed(spark, source_dir, "documents")
    return score_quality(docs, train_quality_model(docs, read_feed(spark, source_dir, "labels")))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048."""
    return pack_documents(read_feed(spark, source_dir, "documents"), tokenizer_path(VOCABULARY))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, over a store of counts that starts empty."""
    docs = read_feed(spark, source_dir, "documents")
    return count_tokens(docs, tokenizer_path(VOCABULARY), new_run_dir(spark, "token-counts"))


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier passage."""
    docs = read_feed(spark, source_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)


def document_rule_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules on every document."""
    docs = read_feed(spark, source_dir, "documents")
    return quality_report(docs, train_quality_rules(docs, read_feed(spark, source_dir, "labels")))


def documents_without_copied_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document, how many were copied from earlier ones, and a digest of the rest."""
    docs = remove_copied_passages(read_feed(spark, source_dir, "documents").select("doc_id", "text"))
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return docs.select("doc_id", "n_words", F.col("n_removed_words").alias("n_removed"), F.sha2(kept, 256).alias("kept_sha256"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return license_notices(read_feed(spark, source_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links, group and representative of every embedding."""
    return embedding_groups(read_feed(spark, source_dir, "embeddings"))


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """SentencePiece ids of every document, with a check that they decode to its text."""
    return encode_texts(read_feed(spark, source_dir, "documents"), tokenizer_path(PIECES))


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding along the components of all distinct ones."""
    rows = read_feed(spark, source_dir, "embeddings")
    return whiten(rows, fit_whitening(rows))


def documents_for_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents closest in words to each benchmark item."""
    return search_documents(read_feed(spark, source_dir, "documents"), read_feed(spark, source_dir, "benchmark"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learnt from those that name theirs."""
    docs = read_feed(spark, source_dir, "documents")
    return identify_languages(docs, train_language_model(docs))
