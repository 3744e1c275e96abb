"""Token counts of whole texts, encoding only contents never counted before.

A stored table maps (content digest, tokenizer digest) to a count.  A run joins its texts'
digests to that table, encodes one text for every distinct digest that is missing,
appends the new counts and reads all counts from the table.  A changed vocabulary file
has another digest, so its counts never mix with older ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dockyard.llm.links import written
from dockyard.llm.word_ids import drops_white_space, word_ids
from dockyard.llm.words import Texts, text_slices

LIMIT = 2048
CACHE_DDL = "content binary, tokenizer string, n_tokens long"


def tokenizer_digest(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def content_digest(text: Column, blanks_count: bool) -> Column:
    """SHA-256 of a text; where blanks don't matter to the tokenizer, runs of them count as one."""
    text = F.coalesce(text, F.lit(""))
    if not blanks_count:
        text = F.btrim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "))
    return F.unhex(F.sha2(text, 256))


@lru_cache(maxsize=2)
def counter(path: str) -> Callable[[Texts], np.ndarray]:
    """Counts by the library that the file belongs to: sentencepiece for .model, tokenizers for .json."""
    if drops_white_space(path):
        return word_ids(path).count_ids
    if path.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return lambda texts: np.array([len(ids) for ids in model.encode(texts.strings(), num_threads=1)], np.int64)
    full = Tokenizer.from_file(path)
    return lambda texts: np.array(
        [len(e) for e in full.encode_batch_fast(texts.strings(), add_special_tokens=False)], np.int64
    )


def stored_counts(spark: SparkSession, cache: str) -> DataFrame:
    """The table at ``cache``, or an empty one if nothing is stored there yet."""
    try:
        return spark.read.schema(CACHE_DDL).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_DDL)


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, *, limit: int = LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every row of ``docs``.

    ``tokenizer`` is the path of a vocabulary file on every machine; ``cache`` a shared folder
    that holds the stored counts and gets the new ones.  A null text counts as empty; repeated
    rows are returned as often as they stand; columns but doc_id and text are not read.
    """
    spark, version = docs.sparkSession, tokenizer_digest(tokenizer)
    digest = content_digest(F.col("text"), blanks_count=not drops_white_space(tokenizer))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = written(docs.select("doc_id", n_bytes.alias("n_bytes"), digest.alias("content")), "text-digests")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(tokenizer)
        for batch in batches:
            for at, end, texts in text_slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("content").slice(at, end - at), pa.array(count(texts))], ["content", "n_tokens"]
                )

    def known() -> DataFrame:
        stored = stored_counts(spark, cache).where(F.col("tokenizer") == version)
        return stored.groupBy("content").agg(F.first("n_tokens").alias("n_tokens"))

    missing = rows.groupBy("content").agg(F.min("doc_id").alias("doc_id")).join(known(), "content", "left_anti")
    ids = missing.select(F.col("doc_id").alias("id")).distinct().hint("shuffle_hash")
    texts = docs.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    (
        texts.select(digest.alias("content"), "text")
        .mapInArrow(run, "content binary, n_tokens long")
        .select("content", F.lit(version).alias("tokenizer"), "n_tokens")
        .write.mode("append").parquet(cache)
    )
    return rows.join(written(known(), "known-counts"), "content").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
