"""The best documents for each of many queries, by the words they share.

Documents are indexed once for all terms that the queries ask for.  A score adds up one impact
per query term, so a document's score is bounded by the largest impacts of the terms it may hold.
Two terms seldom have their largest impacts in the same document.  The lists of documents that
hold both terms of a pair are therefore gone through beforehand and their largest joint impact is
kept; a query adds up these bounds instead of those of single terms.  Documents that hold only
terms whose joint bound stays below a score that enough documents reach are never looked at, and the
others only until they can't reach it any more.  The ranking is the same as without any bounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockyard.llm.links import written
from dockyard.llm.words import Texts, text_slices

MOST = 20
QUERIES_AT_ONCE = 1000
QUERY_BYTES_AT_ONCE = 4 << 20
POSTINGS_AT_ONCE = 2_000_000

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased.
IN_TERM = np.array([i >= 0x80 or chr(i).isalnum() for i in range(256)])
LOWER = np.array([i + 32 if 0x41 <= i <= 0x5A else i for i in range(256)], np.uint8)


class Terms(Texts):
    """Lower-cased texts whose words are terms."""

    @cached_property
    def blank(self) -> np.ndarray:
        return ~IN_TERM[self.buf]


def term_slices(column: pa.Array) -> Iterator[tuple[int, int, Terms]]:
    for at, end, texts in text_slices(column):
        yield at, end, Terms(LOWER[texts.buf], texts.offsets)


def _counted(texts: Terms, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, times) of every term of the sorted ``vocabulary`` in every text."""
    place = np.minimum(np.searchsorted(vocabulary, texts.hashes), len(vocabulary) - 1)
    known = vocabulary[place] == texts.hashes
    both, times = np.unique(texts.text_of_word[known] * len(vocabulary) + place[known], return_counts=True)
    return both // len(vocabulary), both % len(vocabulary), times


def _index(vocabulary: np.ndarray):
    """(doc_id, n_terms, terms, times) of every document with a term, whether known or not."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, texts in term_slices(batch.column("text")):
                row, term, times = _counted(texts, vocabulary)
                ends = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, v.astype(np.int32)) for v in (term, times)]
                columns = [batch.column("doc_id").slice(at, end - at), pa.array(texts.n_words.astype(np.int64)), *lists]
                found = pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "times"])
                yield found.filter(pa.array(texts.n_words > 0))

    return run


@dataclass(frozen=True)
class Query:
    """Terms by rising weight, how often the query holds each, and bounds over the first terms.

    ``bounds[j]`` is at least the score of any document that holds none but the first j terms.
    """

    terms: np.ndarray
    repeats: np.ndarray
    bounds: np.ndarray
    least: int


@dataclass(frozen=True)
class Scoring:
    """Impacts of terms: weight * (10**9 * times div (1000 * times + 12 * m)), m growing with the document's length."""

    weights: np.ndarray
    n_docs: int
    n_terms: int

    def blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list]]:
        """(doc_ids, lists) of some documents at a time; lists[t] holds the rows with term t and its impacts there."""
        for batch in batches:
            sizes = batch.column("terms").value_lengths().to_numpy()
            ends, at = np.cumsum(sizes, dtype=np.int64), 0
            while at < batch.num_rows:
                before = ends[at] - sizes[at]
                end = max(at + 1, int(np.searchsorted(ends, before + POSTINGS_AT_ONCE, "right")))
                yield self._block(batch.slice(at, end - at))
                at = end

    def _block(self, batch: pa.RecordBatch) -> tuple[np.ndarray, list]:
        term, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
        row = np.repeat(np.arange(batch.num_rows), batch.column("terms").value_lengths().to_numpy())
        m = 75 + 25 * batch.column("n_terms").to_numpy() * self.n_docs // self.n_terms
        impact = self.weights[term] * (1_000_000_000 * times // (1000 * times + 12 * m[row]))
        order = np.argsort(term, kind="stable")
        row, impact = row[order], impact[order]
        cut = np.searchsorted(term[order], np.arange(len(self.weights) + 1)).tolist()
        lists = [(row[a:b], impact[a:b]) for a, b in zip(cut[:-1], cut[1:], strict=True)]
        return batch.column("doc_id").to_numpy(), lists


def _largest(values: np.ndarray, most: int) -> np.ndarray:
    return values if len(values) <= most else np.partition(values, len(values) - most)[-most:]


def _at(rows: np.ndarray, found: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The impacts of a term in some rows, 0 where they don't hold it."""
    place = np.minimum(np.searchsorted(found[0], rows), len(found[0]) - 1)
    return np.where(found[0][place] == rows, found[1][place], 0)


def _joint_impacts(scoring: Scoring, pairs: np.ndarray, most: int):
    """The largest joint impacts in the common documents of each pair, and the largest of each term (a pair with itself)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[np.ndarray] = [np.zeros(0, np.int64)] * len(pairs)
        for _, lists in scoring.blocks(batches):
            for i, (a, b) in enumerate(pairs.tolist()):
                short, long = sorted((lists[a], lists[b]), key=lambda found: len(found[0]))
                if not len(short[0]):
                    continue
                if a == b:
                    joint = short[1].max(keepdims=True)
                else:
                    other = _at(short[0], long)
                    joint = (short[1] + other)[other > 0]
                best[i] = _largest(np.concatenate([best[i], joint]), 1 if a == b else most)
        number = np.repeat(np.arange(len(pairs)), [len(b) for b in best])
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(np.concatenate([*best, np.zeros(0, np.int64)]))], ["pair", "impact"])

    return run


def _best_documents(scoring: Scoring, queries: list[Query], most: int):
    """(query, doc_id, score) of the best documents of each task; equal scores by doc_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        for ids, lists in scoring.blocks(batches):
            for i, query in enumerate(queries):
                scores, docs = best[i]
                least = max(query.least, 1, scores[-1] if len(scores) == most else 0)
                rows, found = _candidates(query, lists, len(ids), least, most)
                scores, docs = np.concatenate([scores, found]), np.concatenate([docs, ids[rows]])
                order = np.lexsort((docs, -scores))[:most]
                best[i] = scores[order], docs[order]
        number = np.repeat(np.arange(len(queries)), [len(s) for s, _ in best])
        scores, docs = (np.concatenate([*(b[k] for b in best), np.zeros(0, np.int64)]) for k in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(docs), pa.array(scores)], ["query", "doc_id", "score"])

    return run


def _candidates(query: Query, lists: list, n_rows: int, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, scores) of all documents of a block that score ``least`` or more and may be among its best."""
    # Documents with none but the first ``skipped`` terms stay below ``least``.
    skipped = int(np.searchsorted(query.bounds, least)) - 1
    total = np.zeros(n_rows, np.int64)
    for term, times in zip(query.terms[skipped:].tolist(), query.repeats[skipped:].tolist(), strict=True):
        rows, impact = lists[term]
        total[rows] += times * impact
    rows = np.flatnonzero(total)
    scores = total[rows]
    for j in range(skipped - 1, -1, -1):
        if len(scores) >= most:
            least = max(least, int(_largest(scores, most).min()))
        alive = scores + query.bounds[j + 1] >= least
        rows, scores = rows[alive], scores[alive]
        if not len(rows):
            break
        if len(lists[query.terms[j]][0]):
            scores = scores + query.repeats[j] * _at(rows, lists[query.terms[j]])
    alive = scores >= least
    return rows[alive], scores[alive]


def _bounded(terms: np.ndarray, repeats: np.ndarray, largest: dict, kth: dict) -> Query:
    """The query with its bounds: pairs of terms are bounded together, a term left over alone."""
    bounds, least = [0], 0
    for j in range(0, len(terms), 2):
        a, qa = int(terms[j]), int(repeats[j])
        alone = largest.get((a, a), 0)
        bounds.append(bounds[j] + qa * alone)
        if j + 1 < len(terms):
            b, qb = int(terms[j + 1]), int(repeats[j + 1])
            other, both = largest.get((b, b), 0), min(qa, qb)
            joint = max(largest.get((a, b), 0), alone, other)
            bounds.append(bounds[j] + both * joint + (qa - both) * alone + (qb - both) * other)
            least = max(least, both * kth.get((a, b), 0))
    return Query(terms, repeats, np.array(bounds, np.int64), least)


def _search(docs: DataFrame, queries: pa.Table, most: int) -> DataFrame | None:
    """(query, doc_id, score, rank) for a bounded number of queries; None if no document can match."""
    texts = [t for _, _, t in term_slices(queries.column("text"))]
    vocabulary = np.unique(np.concatenate([t.hashes for t in texts]))
    if not len(vocabulary):
        return None
    index = written(docs.mapInArrow(_index(vocabulary), "doc_id long, n_terms long, terms array<int>, times array<int>"), "lexical-index")
    n_docs, n_terms = index.agg(F.count("*"), F.sum("n_terms")).first()
    if not n_docs:
        return None
    held = np.zeros(len(vocabulary), np.int64)
    for term, n in index.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) if n else 0 for n in held.tolist()])
    scoring = Scoring(weights, n_docs, n_terms)

    asked = []
    for t in texts:
        row, term, times = _counted(t, vocabulary)
        ends = np.searchsorted(row, np.arange(len(t) + 1)).tolist()
        for a, b in zip(ends[:-1], ends[1:], strict=True):
            order = a + np.argsort(weights[term[a:b]], kind="stable")
            order = order[weights[term[order]] > 0]
            asked.append((term[order], times[order]))
    together = {(int(a), int(b)) for terms, _ in asked for a, b in zip(terms[:-1:2], terms[1::2], strict=False)}
    pairs = np.array(sorted(together | {(int(t), int(t)) for terms, _ in asked for t in terms}), np.int64).reshape(-1, 2)

    lists = index.select("doc_id", "n_terms", "terms", "times")
    joint = lists.mapInArrow(_joint_impacts(scoring, pairs, most), "pair long, impact long")
    place = F.row_number().over(Window.partitionBy("pair").orderBy(F.desc("impact")))
    joint = joint.withColumn("place", place).where(F.col("place") <= most)
    summary = joint.groupBy("pair").agg(F.max("impact").alias("most"), F.min("impact").alias("least"), F.count("*").alias("n")).collect()
    largest = {tuple(pairs[r["pair"]].tolist()): r["most"] for r in summary}
    kth = {tuple(pairs[r["pair"]].tolist()): r["least"] for r in summary if r["n"] == most}

    bounded = [_bounded(terms, repeats, largest, kth) for terms, repeats in asked]
    found = lists.mapInArrow(_best_documents(scoring, bounded, most), "query long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most)


def search_documents(docs: DataFrame, queries: DataFrame, *, most: int = MOST) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``most`` best documents for each row of ``queries``.

    Both tables have a column text, with doc_id or item_id beside it; others are not read.  Scores
    above 0 alone count, and equal ones go by doc_id.  A null or empty text has no terms, so it neither
    finds nor is found.  Rows without a doc_id are left out, also from all counts.  Repeated query rows
    count once; repeated documents are ranked as often as they stand there.  Queries are
    worked off in blocks of bounded size, each against all documents.
    """
    spark = docs.sparkSession
    kind = queries.schema["item_id"].dataType.simpleString()
    asked = queries.select("item_id", "text").distinct()
    n, size = asked.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(-(-n // QUERIES_AT_ONCE), -(-size // QUERY_BYTES_AT_ONCE))
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    results = [spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")]
    for block in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        found = _search(texts, some, most) if some.num_rows else None
        if found is not None:
            named = spark.createDataFrame(list(enumerate(some.column("item_id").to_pylist())), f"query long, item_id {kind}")
            results.append(found.join(F.broadcast(named), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, results)
