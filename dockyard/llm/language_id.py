"""The language of documents, by which short byte sequences occur in them.

Two texts are as alike as the number of different 1-, 2- and 3-byte sequences that both hold (a
blended-spectrum kernel over presences), whatever their lengths.  A sample of labelled texts, the
landmarks, stands for the whole kernel (Nystroem's approximation): every other text is described by
its likeness to them.  Ridge regression on these descriptions tells each language from all others.
Likeness to all landmarks is one matrix product per group of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockyard.llm.words import Texts, text_slices

FOLDS, HELD_OUT_FOLD = 4, 2
LANDMARKS = 192
SAMPLE = 6000
SAMPLE_BYTES = 1 << 15
RIDGE = 1e-3
UNKNOWN = "und"

GRAMS = (1 << 24) + (1 << 16) + (1 << 8)
CELLS_AT_ONCE = 4 << 20
BYTES_AT_ONCE = 8 << 20
LETTER = np.array([chr(i).isalpha() and i < 0x80 for i in range(256)])
# Letters in lower case; digits all alike, and so are all ASCII blanks and controls.
FOLDED = np.array(
    [0x20 if i <= 0x20 else 0x30 if 0x30 <= i <= 0x39 else i + 32 if 0x41 <= i <= 0x5A else i for i in range(256)], np.int32
)


def held_out(doc_id: Column) -> Column:
    """True for the documents no language may be learnt from (one in FOLDS)."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD


def grams(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, gram) of all 1-, 2- and 3-byte sequences inside one text, each as a number below GRAMS."""
    of = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(texts.offsets))
    for at in range(0, len(of), BYTES_AT_ONCE):  # a very long text comes in parts
        folded, row = FOLDED[texts.buf[at : at + BYTES_AT_ONCE + 2]], of[at : at + BYTES_AT_ONCE + 2]
        yield row, folded
        pairs = folded[:-1] << 8 | folded[1:]
        same = row[:-1] == row[1:]
        yield row[:-1][same], pairs[same] + (1 << 8)
        same = row[:-2] == row[2:]
        yield row[:-2][same], (pairs[:-1] << 8 | folded[2:])[same] + (1 << 8) + (1 << 16)


def has_letter(texts: Texts) -> np.ndarray:
    """Which texts hold a letter of any script."""
    found = texts.per_text(LETTER[texts.buf]) > 0
    data = texts.buf
    for i in np.flatnonzero(~found & (np.diff(texts.offsets) > 0)).tolist():
        found[i] = any(c.isalpha() for c in data[texts.offsets[i] : texts.offsets[i + 1]].tobytes().decode())
    return found


@dataclass(frozen=True)
class Landmarks:
    """``known`` are the sequences found in landmarks, ``held`` tells which landmark holds which of them."""

    known: np.ndarray
    held: np.ndarray

    def places(self) -> np.ndarray:
        """The place of each sequence in ``known``; what no landmark holds has the place after the last."""
        out = np.full(GRAMS, len(self.known), np.int32)
        out[self.known] = np.arange(len(self.known), dtype=np.int32)
        return out

    def likeness(self, texts: Texts, places: np.ndarray) -> np.ndarray:
        """The kernel between each text and each landmark, 1 for equal sets of known sequences."""
        width = len(self.known) + 1
        step = max(1, CELLS_AT_ONCE // width)
        sizes = np.sqrt(self.held.sum(0))
        out = np.zeros((len(texts), self.held.shape[1]))
        for at in range(0, len(texts), step):
            some = texts.offsets[at : at + step + 1]
            part = Texts(texts.buf[some[0] : some[-1]], some - some[0])
            present = np.zeros((len(part), width), np.float32)
            for row, gram in grams(part):
                present[row, places[gram]] = 1
            present = present[:, :-1]
            own = np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))
            out[at : at + step] = present @ self.held / (own * sizes)
        return out


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    landmarks: Landmarks
    weights: np.ndarray

    def shares(self, texts: Texts, places: np.ndarray) -> np.ndarray:
        """A share of 1 for each language, larger where the regression is surer of it."""
        sure = np.exp(8 * np.clip(self.landmarks.likeness(texts, places) @ self.weights, -1, 2))
        return sure / sure.sum(1, keepdims=True)


def _sample(labelled: DataFrame, sizes: DataFrame, languages: int, most: int, seed: str) -> DataFrame:
    """Up to about ``most`` rows of (text, lang), as many of each language as there are, chosen by hash."""
    share = most / languages / F.col("n")
    picked = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) < share * (1 << 40)
    return labelled.join(F.broadcast(sizes), "lang").where(picked).select("text", "lang")


def _landmarks(texts: DataFrame) -> Landmarks:
    column = texts.select("text").orderBy("text").toArrow().column(0).combine_chunks()
    rows, found, at = [], [], 0
    for first, _, part in text_slices(column):
        pairs = [np.stack(p) for p in grams(part)]
        row, gram = np.unique(np.hstack(pairs), axis=1)
        rows.append(row + first)
        found.append(gram)
        at = first + len(part)
    known, place = np.unique(np.concatenate([*found, np.zeros(0, np.int32)]), return_inverse=True)
    held = np.zeros((len(known), at), np.float32)
    held[place, np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)] = 1
    return Landmarks(known, held)


def train_language_model(docs: DataFrame, *, landmarks: int = LANDMARKS, sample: int = SAMPLE) -> LanguageModel | None:
    """Learn the values of lang from documents that have one; None if there is none to learn from.

    Held-out documents (see ``held_out``) take no part.  The model is fitted on about ``sample``
    texts and ``landmarks`` landmarks of at most SAMPLE_BYTES bytes, each language having an equal share.
    Of more languages than landmarks, the most frequent are learnt.
    """
    usable = F.col("lang").isNotNull() & F.octet_length("text").between(1, SAMPLE_BYTES) & ~held_out(F.col("doc_id"))
    labelled = docs.select("doc_id", "text", F.col("lang").cast("string").alias("lang")).where(usable)
    found = labelled.groupBy("lang").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "lang").limit(landmarks).collect()
    if not found:
        return None
    sizes = docs.sparkSession.createDataFrame(found, "lang string, n long")
    marks = _landmarks(_sample(labelled, sizes, len(found), landmarks, "landmark"))
    if not marks.held.size:  # few texts: each may be a landmark
        marks = _landmarks(labelled.select("text").limit(landmarks))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = marks.places()
        for batch in batches:
            for at, end, texts in text_slices(batch.column("text")):
                rows = marks.likeness(texts, places)
                ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
                lists = pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("lang").slice(at, end - at), lists], ["lang", "likeness"])

    table = _sample(labelled, sizes, len(found), sample, "sample").mapInArrow(describe, "lang string, likeness array<double>").toArrow()
    languages, target = np.unique(table.column("lang").to_numpy().astype(str), return_inverse=True)
    if not len(languages):
        return None
    x = table.column("likeness").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(target), -1)
    own = marks.held.T @ marks.held / np.sqrt(np.outer(marks.held.sum(0), marks.held.sum(0)))
    values, vectors = np.linalg.eigh(own.astype(float))
    there = values > 1e-6 * values[-1]
    whole = vectors[:, there] / np.sqrt(values[there])  # likeness @ whole has the approximated kernel as its products
    seen = x @ whole
    # Every language weighs the same, however many of its texts were picked.
    weight = 1 / np.bincount(target)[target] / len(languages)
    goal = np.equal.outer(target, np.arange(len(languages))).astype(float)
    square = (seen * weight[:, None]).T @ seen + RIDGE * np.eye(seen.shape[1])
    return LanguageModel(tuple(languages.tolist()), marks, whole @ np.linalg.solve(square, (seen * weight[:, None]).T @ goal))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every row; score is the model's share for that language.

    Whole texts are read, however long.  A null text, or one without any letter, is ``und`` with score 0,
    and so is every text if there is no model.  Repeated rows are each judged; a row without a doc_id
    has a null held_out.  Columns other than doc_id and text are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = np.array([*(model.languages if model else ()), UNKNOWN], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = model.landmarks.places() if model else None
        for batch in batches:
            for at, end, texts in text_slices(batch.column("text")):
                best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
                if model:
                    shares, readable = model.shares(texts, places), has_letter(texts)
                    best = np.where(readable, shares.argmax(1), best)
                    score = np.where(readable, shares.max(1), score)
                columns = [batch.column("doc_id").slice(at, end - at), batch.column("held_out").slice(at, end - at)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "held_out", "lang_pred", "score"]
                )

    inputs = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return inputs.mapInArrow(run, f"doc_id {kind}, held_out boolean, lang_pred string, score double")
