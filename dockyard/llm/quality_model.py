"""Document quality from positive and unlabelled examples.

Trusted good documents are the positives; the whole collection is unlabelled web text,
a mixture of good and bad.  A logistic model over text statistics minimises the
non-negative unbiased risk

    prior * R(positives as good) + max(0, R(unlabelled as bad) - prior * R(positives as bad))

so no bad example is ever needed.  The class prior, the share of good text in the
unlabelled part, is estimated from the same two samples.  Training runs on the driver
over a sample bounded by ``sample``; scoring runs over every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.llm.sampling import held_out, sample_ids, training_rows
from dockyard.llm.statistics import FEATURES, basic_counts, features
from dockyard.llm.words import text_slices

SAMPLE = 20_000
THRESHOLD = 0.3


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, rows: np.ndarray) -> np.ndarray:
        z = np.clip((rows - self.mean) / self.scale, -6, 6)
        return np.column_stack([z, z * z - 1, np.ones(len(z))])

    def score(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(self.inputs(rows) @ self.weights)


def _descend(gradient, size: int, steps: int, rate: float) -> np.ndarray:
    """Adam over a full-batch gradient."""
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(w)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w = w - rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives in the unlabelled scores.

    Above any threshold the unlabelled share is at least prior * positive share, so the
    smallest ratio over thresholds, each share widened by its sampling error, bounds it.
    """
    cuts = np.unique(np.quantile(positive, np.linspace(0, 0.95, 96)))
    above = lambda x: 1 - np.searchsorted(np.sort(x), cuts, "left") / len(x)
    slack = np.sqrt(np.log(20) / 2) * (1 / np.sqrt(len(positive)) + 1 / np.sqrt(len(unlabelled)))
    p, u = above(positive), above(unlabelled)
    best = int(np.argmin((u + slack) / np.maximum(p, 1e-9)))
    return float(np.clip(u[best] / max(p[best], 1e-9), 0.01, 0.99))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None = None, l2: float = 1e-4) -> QualityModel:
    """Minimise the non-negative risk over feature rows.  Without positives every score is 0.5."""
    both = np.concatenate([positive, unlabelled])
    size = 2 * len(FEATURES) + 1
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros(len(FEATURES)), np.ones(len(FEATURES)), np.zeros(size), prior or 0.5)
    shape = QualityModel(both.mean(0), np.maximum(both.std(0), 1e-3), np.zeros(size), 0.5)
    p, u = shape.inputs(positive), shape.inputs(unlabelled)

    if prior is None:  # from half of each sample, by a plain positive-or-unlabelled model of the other half
        def plain(w: np.ndarray) -> np.ndarray:
            sp, su = _sigmoid(p[::2] @ w), _sigmoid(u[::2] @ w)
            return (sp - 1) @ p[::2] / len(sp) + su @ u[::2] / len(su) + l2 * w

        w = _descend(plain, size, 300, 0.05)
        prior = estimate_prior(p[1::2] @ w, u[1::2] @ w) if len(p) > 1 and len(u) > 1 else 0.5

    def gradient(w: np.ndarray) -> np.ndarray:
        zp, zu = p @ w, u @ w
        sp, su = _sigmoid(zp), _sigmoid(zu)
        as_good = prior * ((sp - 1) @ p) / len(p)
        negative = su @ u / len(u) - prior * (sp @ p) / len(p)
        risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        # Below zero the second part only overfits; its descent is turned round.
        return (as_good + negative if risk >= 0 else -negative) + l2 * w

    return QualityModel(shape.mean, shape.scale, _descend(gradient, size, 800, 0.03), prior)


def train_quality_model(docs: DataFrame, labels: DataFrame, *, sample: int = SAMPLE) -> QualityModel:
    """Fit on at most ``sample`` good labelled documents and ``sample`` unlabelled ones.

    Held-out documents (see ``sampling.held_out``) take no part, and so do those without a doc_id.
    A label of 1 marks a trusted positive.  All documents together are the unlabelled text, whether
    they have a label or not, so it doesn't matter how many are labelled.
    """
    ids = docs.select("doc_id").where(~held_out(F.col("doc_id")))
    good = labels.where("quality = 1").select("doc_id").distinct()
    positive = ids.join(good, "doc_id", "left_semi")
    chosen = sample_ids(positive, sample).withColumn("kind", F.lit(1)).unionByName(
        sample_ids(ids, sample).withColumn("kind", F.lit(0))
    )
    kind, _, rows = training_rows(docs, chosen)
    return fit(rows[kind == 1], rows[kind == 0])


def score_quality(docs: DataFrame, model: QualityModel, *, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs``.

    A null text counts as empty and gets the score of a text without words; repeated
    rows are each scored; a null doc_id gives a null held_out; columns other than doc_id and text are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, texts in text_slices(batch.column("text")):
                score = model.score(features(texts, basic_counts(texts)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, end - at), batch.column("held_out").slice(at, end - at),
                     pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                    ["doc_id", "held_out", "score", "predicted"],
                )

    inputs = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return inputs.mapInArrow(run, f"doc_id {kind}, held_out boolean, score double, predicted int")
