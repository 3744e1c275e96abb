"""Quality rules: two fixed rules, then boosted trees over document statistics.

The trees learn from labelled documents which mixtures of statistics mark bad text.
More symbols, repeated words or repeated lines can only count against a document: those
features are constrained to lower the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.llm.boosted_trees import Trees, train
from dockyard.llm.sampling import held_out, sample_ids, training_rows
from dockyard.llm.statistics import COUNTS, FEATURES, basic_counts, features
from dockyard.llm.words import Texts, text_slices

SAMPLE = 20_000
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
KEEP_FROM = 0.3
LOWERING = ("symbol_rate", "dup_line_share", "repeat_share", "symbol_share", "shout_share")
MONOTONE = np.array([-1 if name in LOWERING else 0 for name in FEATURES])


def base_failed(n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
    """Too few words, or more than half of them in repeated three-word windows."""
    return (n_words < LEAST_WORDS) | (100 * n_repeat_words > MOST_REPEATED_PERCENT * n_words)


@dataclass(frozen=True)
class QualityRules:
    """``trees`` is None if the labels held only one class; then the fixed rules decide alone."""

    trees: Trees | None
    keep_from: float = KEEP_FROM

    def judge(self, texts: Texts) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
        """(counts, base_failed, kept) of each text."""
        counts = basic_counts(texts)
        failed = base_failed(counts["n_words"], counts["n_repeat_words"])
        kept = ~failed
        if self.trees is not None:
            kept &= self.trees.probability(features(texts, counts)) >= self.keep_from
        return counts, failed, kept


def train_quality_rules(docs: DataFrame, labels: DataFrame, *, sample: int = SAMPLE) -> QualityRules:
    """Fit the trees on at most ``sample`` labelled documents that pass the fixed rules."""
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("kind"))
    ids = docs.select("doc_id").where(~held_out(F.col("doc_id")))
    chosen = sample_ids(known.join(ids, "doc_id", "left_semi"), sample)
    good, counts, rows = training_rows(docs, chosen)
    passed = ~base_failed(counts[:, 0], counts[:, 1])
    good, rows = good[passed], rows[passed]
    return QualityRules(train(rows, good, MONOTONE) if 0 < good.sum() < len(good) else None)


def quality_report(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Counts and verdict per row of ``docs``: doc_id, the COUNTS, base_failed, kept.

    A null text counts as empty and fails the fixed rules; repeated rows are each judged.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, texts in text_slices(batch.column("text")):
                counts, failed, kept = rules.judge(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, end - at), *(pa.array(counts[c].astype(np.int64)) for c in COUNTS),
                     pa.array(failed), pa.array(kept)],
                    ["doc_id", *COUNTS, "base_failed", "kept"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, kept boolean"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def keep_good_documents(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns, in one pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(batch.schema.get_field_index("text"))
            kept = [rules.judge(texts)[2] for _, _, texts in text_slices(text)]
            yield batch.filter(pa.array(np.concatenate(kept) if kept else np.zeros(0, bool)))

    return docs.mapInArrow(run, docs.schema)
