"""Bounded samples of labelled documents, as feature rows for training on the driver."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockyard.llm.statistics import FEATURES, basic_counts, features
from dockyard.llm.words import text_slices

HOLD_OUT_FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """True for the documents no label may be learnt from (one in HOLD_OUT_FOLDS)."""
    return F.crc32(doc_id.cast("string").cast("binary")) % HOLD_OUT_FOLDS == 0


def sample_ids(ids: DataFrame, most: int) -> DataFrame:
    """At most about ``most`` rows of ``ids`` (a doc_id column), chosen by hash.

    The choice depends on the ids alone, so a lost task picks the same rows again.
    """
    share = most / max(1, ids.count())
    if share >= 1:
        return ids
    return ids.where(F.xxhash64("doc_id", F.lit("sample")).bitwiseAND(F.lit((1 << 53) - 1)) < int(share * (1 << 53)))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, end, texts in text_slices(batch.column("text")):
            counts = basic_counts(texts)
            rows = features(texts, counts)
            flat = pa.array(rows.ravel())
            lists = pa.ListArray.from_arrays(np.arange(0, len(rows) + 1, dtype=np.int32) * rows.shape[1], flat)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("kind").slice(at, end - at),
                    pa.array(counts["n_words"].astype(np.int64)),
                    pa.array(counts["n_repeat_words"].astype(np.int64)),
                    lists,
                ],
                ["kind", "n_words", "n_repeat_words", "features"],
            )


def training_rows(docs: DataFrame, chosen: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(kind, [n_words, n_repeat_words], features) of the chosen documents.

    ``chosen`` holds (doc_id, kind) of a sample whose size the caller has bounded; it is
    broadcast, and only its feature rows come to the driver, not its texts.
    """
    picked = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "kind")), "doc_id")
    table = picked.select("kind", "text").mapInArrow(
        _feature_rows, "kind int, n_words long, n_repeat_words long, features array<double>"
    ).toArrow()
    rows = table.column("features").combine_chunks()
    values = rows.flatten().to_numpy(zero_copy_only=False) if len(rows) else np.zeros(0)
    counts = np.column_stack([table.column(c).to_numpy() for c in ("n_words", "n_repeat_words")])
    return table.column("kind").to_numpy(), counts, values.reshape(-1, len(FEATURES))
