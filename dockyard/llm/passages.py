"""Removal of word passages copied from earlier documents, by relative Lempel-Ziv parsing.

Every document is parsed against all documents with a smaller doc_id.  The phrases of the
parse come from an index of reference blocks: a text is cut where the smallest hash of any
eight words changes as a window of fifty words slides over it, so equal passages are cut
into equal blocks wherever they stand, and every window lies in one block whole.

* A block that stands in an earlier document is a factor: all its words are copied.
  Adjoining factors make one long copied passage.
* Where a factor ends, a copied passage may reach into the next block.  Blocks that share
  their smallest hash with another block, but aren't copied whole, are checked there window by window.

So exactly the words in windows that an earlier document holds are removed, while only
about one row for twenty words is shuffled, and windows only at the edges of copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.llm.links import free_names, written
from dockyard.llm.words import Texts, span_hashes, text_slices, window_hashes

WINDOW_WORDS = 50
GRAM_WORDS = 8
_PLACE = np.uint64((1 << 28) - 1)
RUNS = "array<struct<first:int,count:int>>"


def blocks(texts: Texts, window: int = WINDOW_WORDS, gram: int = GRAM_WORDS) -> dict[str, np.ndarray]:
    """Blocks of all texts: text, first window (by its first word in the text), number of windows,
    ``anchor`` (the smallest hash, which all its windows share) and ``block`` (hash of all its words)."""
    words = texts.hashes
    n = len(words)
    ends = np.repeat(texts.word_offsets[1:], texts.n_words)
    windows = np.flatnonzero(np.arange(n) + window <= ends)
    if not len(windows):
        none = np.zeros(0, np.int64)
        return {"text": none, "first": none, "count": none, "anchor": none, "block": none}
    grams = window_hashes(words, gram)
    # The place in the low bits makes the leftmost of equal values the smallest.
    least, width, span = (grams & ~_PLACE) | (np.arange(n, dtype=np.uint64) & _PLACE), 1, window - gram + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[: width - span], least[span - width :])
    at = (least[windows] & _PLACE).astype(np.int64)
    new = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    first, count = windows[new], np.diff(np.append(new, len(windows)))
    text = texts.text_of_word[first]
    return {
        "text": text, "first": first - texts.word_offsets[text], "count": count,
        "anchor": grams[at[new]].view(np.int64),
        "block": span_hashes(words, first, first + count + window - 1).view(np.int64),
    }


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, _, texts in text_slices(batch.column("text")):
            found = blocks(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(found["text"] + at)), pa.array(found["first"].astype(np.int32)),
                 pa.array(found["count"].astype(np.int32)), pa.array(found["anchor"]), pa.array(found["block"])],
                ["doc_id", "first", "count", "anchor", "block"],
            )


def _runs(column: pa.Array, at: int, end: int, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, first window among the words of the slice, number of windows) of a column of RUNS."""
    part = column.slice(at, end - at)
    row = pc.list_parent_indices(part).to_numpy().astype(np.int64)
    runs = part.flatten()
    first = runs.field("first").to_numpy(zero_copy_only=False).astype(np.int64)
    return row, first + texts.word_offsets[row], runs.field("count").to_numpy(zero_copy_only=False).astype(np.int64)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single windows of the given runs: hash, second hash, document and place."""
    for batch in batches:
        for at, end, texts in text_slices(batch.column("text")):
            row, first, count = _runs(batch.column("runs"), at, end, texts)
            before = np.cumsum(count) - count
            place = np.repeat(first - before, count) + np.arange(count.sum())
            row = np.repeat(row, count)
            whole, part = window_hashes(texts.hashes, WINDOW_WORDS), window_hashes(texts.hashes, WINDOW_WORDS - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row + at)), pa.array((place - texts.word_offsets[row]).astype(np.int32)),
                 pa.array(whole[place].view(np.int64)), pa.array((part[place] >> np.uint64(32)).astype(np.uint32).view(np.int32))],
                ["doc_id", "first", "window", "check"],
            )


def cut_words(texts: Texts, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(is each byte kept, number of removed words per text), without the words that the runs of windows cover."""
    starts, ends = texts.spans
    edge = np.zeros(len(starts) + 1, np.int64)
    np.add.at(edge, first, 1)
    np.add.at(edge, first + count + WINDOW_WORDS - 1, -1)
    gone = np.cumsum(edge[:-1]) > 0
    of = texts.text_of_word
    joined = gone[1:] & gone[:-1] & (of[1:] == of[:-1])
    change = np.zeros(len(texts.buf) + 1, np.int8)
    change[starts[gone & ~np.append(False, joined)]] = 1
    change[ends[gone & ~np.append(joined, False)]] -= 1
    return np.cumsum(change[:-1], dtype=np.int8) == 0, np.bincount(of[gone], minlength=len(texts))


def copied_runs(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(doc_id, runs) of windows known to be copied, and of windows still to be looked up one by one."""
    found = written(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _blocks, "doc_id long, first int, count int, anchor long, block long"
        ),
        "text-blocks",
    )
    shared = found.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    rows = written(found.join(written(shared.select("anchor"), "shared-anchors"), "anchor"), "shared-blocks")
    index = written(rows.groupBy("anchor", "block").agg(F.min("doc_id").alias("source")), "block-index")
    kinds = written(index.groupBy("anchor").agg((F.count("*") > 1).alias("varied")), "anchor-kinds")
    judged = written(
        rows.join(index, ["anchor", "block"]).join(kinds, "anchor")
        .withColumn("copied", F.col("source") < F.col("doc_id")).where("copied or varied")
        .groupBy("doc_id", "copied").agg(F.collect_list(F.struct("first", "count")).alias("runs")),
        "judged-blocks",
    )
    return judged.where("copied").select("doc_id", "runs"), judged.where("not copied").select("doc_id", "runs")


def remove_copied_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with texts cut and two more columns, n_words and n_removed_words.

    A word goes if a window of 50 words around it also stands in a document with a smaller
    doc_id; the input decides, not what is left of it.  A text that loses nothing is unchanged
    to the byte; a null text stays null and has no words.  Copies within one document stay.
    doc_id is taken as unique: rows that share one are cut alike, and rows without one lose nothing.
    """
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed_words")]
    docs = docs.select(*columns)
    copied, open_runs = copied_runs(docs)
    key, cuts = free_names(docs, "doc_id", "runs")
    as_key = lambda runs: runs.withColumnRenamed("doc_id", key).hint("shuffle_hash")
    on = F.col("doc_id") == F.col(key)
    windows = docs.select("doc_id", "text").join(as_key(open_runs), on).select(F.col("doc_id").cast("long"), "text", "runs").mapInArrow(
        _windows, "doc_id long, first int, window long, check int"
    )
    windows = written(windows, "edge-windows")
    earlier = windows.groupBy("window", "check").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"))
    earlier = written(earlier.where("source < last"), "earlier-windows")
    single = windows.join(earlier, ["window", "check"]).where("source < doc_id")
    single = single.select("doc_id", F.array(F.struct("first", F.lit(1).alias("count"))).alias("runs"))
    runs = copied.unionByName(single).groupBy("doc_id").agg(F.flatten(F.collect_list("runs")).cast(RUNS).alias(cuts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(batch.schema.get_field_index("text"))
            for at, end, texts in text_slices(text):
                _, first, count = _runs(batch.column(batch.num_columns - 1), at, end, texts)
                part = batch.slice(at, end - at)
                new, removed = text.slice(at, end - at), np.zeros(end - at, np.int64)
                if len(first):
                    keep, removed = cut_words(texts, first, count)
                    cuts = np.append(0, np.cumsum(keep))[texts.offsets]
                    strings = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(cuts), pa.py_buffer(texts.buf[keep]))
                    new = pc.if_else(new.is_valid(), strings.cast(text.type), pa.scalar(None, text.type))
                out = [new if name == "text" else part.column(i) for i, name in enumerate(columns)]
                yield pa.RecordBatch.from_arrays(
                    [*out, pa.array(texts.n_words.astype(np.int64)), pa.array(removed.astype(np.int64))],
                    [*columns, "n_words", "n_removed_words"],
                )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.join(as_key(runs), on, "left").select(*columns, cuts).mapInArrow(
        run, f"{fields}, n_words long, n_removed_words long"
    )
