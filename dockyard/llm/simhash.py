"""Near-duplicate documents by SimHash fingerprints, with pigeonring filtering.

A fingerprint is the bitwise majority of the hashes of a text's word shingles.  Two
documents are linked if their fingerprints differ in few bits.  To find such pairs
without comparing all, the bits are seen as a ring of equal segments.  If two
fingerprints differ in at most d of 64 bits, then from some segment on, every chain of
consecutive segments differs in no more than its proportional share of d.  The first
segments of that chain must therefore be equal, and so must one half of the next ones, which
share a budget of one bit.  Both together give the bucket to look in, and the budgets
of longer chains rule out most of a bucket before the full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockyard.llm.links import components, in_bounded_groups, merge, whole_groups, written
from dockyard.llm.words import text_slices

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEGMENTS = 8
SEED = 42

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a whole text, A-Z lower-cased; 0 if it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - shingle_words + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[: n - 1]]).tolist()
    ends = (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=True)), np.uint64, n)
    counts = np.zeros(2048, np.int64)
    for at in range(0, n, 1 << 17):
        counts += np.bincount((hashes[at : at + (1 << 17)].view(np.uint8).reshape(-1, 8) + _BYTE).ravel(), minlength=2048)
    ones = np.einsum("jv,vk->jk", counts.reshape(8, 256), _BITS).ravel()
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, texts in text_slices(batch.column("text")):
                data, cut = texts.buf.tobytes(), texts.offsets.tolist()
                found = [fingerprint(data[a:b], shingle_words) for a, b in zip(cut[:-1], cut[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, end - at), pa.array(np.array(found, np.uint64).view(np.int64))],
                    ["doc_id", "fp"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fp long")


def _rotated(fp: Column, bits: int) -> Column:
    return F.shiftrightunsigned(fp, bits).bitwiseOR(F.shiftleft(fp, 64 - bits)) if bits else fp


def equal_bits(distance: int, segments: int) -> list[int]:
    """Masks of bits from a chain's start on; two fingerprints that keep its budgets are equal in all bits of one mask.

    The first segments have no budget.  The next ones may differ in one bit, which leaves one half of them equal.
    """
    longest = lambda budget: max((c for c in range(segments + 1) if c * distance // segments <= budget), default=0) * (64 // segments)
    exact, single = longest(0), longest(1)
    middle = (exact + single) // 2
    span = lambda a, b: (1 << b) - (1 << a)
    halves = [span(exact, middle), span(middle, single)] if exact < middle else [0]
    masks = [span(0, exact) | half for half in halves]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]  # as signed numbers


def within_distance(a: np.ndarray, b: np.ndarray, start: np.ndarray, distance: int, segments: int) -> np.ndarray:
    """Pairs that keep every chain budget from segment ``start`` on, the last of which is the whole ring."""
    width = 64 // segments
    turn = (start * width).astype(np.uint64)
    diff = a ^ b
    diff = (diff >> turn) | (diff << ((np.uint64(64) - turn) & np.uint64(63)))
    alive = np.arange(len(a))
    spent = -1
    for chain in range(1, segments + 1):
        budget = chain * distance // segments
        if budget == spent and chain < segments:
            continue  # the longest chain of a budget decides; see the loop's next change
        spent = budget
        longest = max(c for c in range(chain, segments + 1) if c * distance // segments == budget)
        mask = np.uint64((1 << (width * longest)) - 1)
        alive = alive[np.bitwise_count(diff[alive] & mask) <= budget]
    ok = np.zeros(len(a), bool)
    ok[alive] = True
    return ok


def _links(distance: int, segments: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, ends in whole_groups(batches):
            fp = table.column("fp").to_numpy().view(np.uint64)
            doc, start = table.column("doc_id").to_numpy(), table.column("start").to_numpy()
            roots, alive, step = np.arange(len(fp)), np.arange(len(fp)), 1
            while len(alive := alive[alive + step < ends[alive]]):
                other = alive + step
                ok = within_distance(fp[alive], fp[other], start[alive], distance, segments)
                merge(roots, alive[ok], other[ok])
                step += 1
            own = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.RecordBatch.from_arrays([pa.array(doc[own]), pa.array(doc[roots[own]])], ["a", "b"])

    return run


def simhash_groups(
    docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE, segments: int = SEGMENTS
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    component_id is the smallest doc_id reachable over links of at most ``distance``
    differing bits.  Texts without words share the fingerprint zero and are linked like
    any others; a null text counts as empty; repeated rows are returned as often as they stand.
    Rows without a doc_id get the component of their fingerprint, if a row with one shares it, and link no others.
    """
    rows = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = rows.groupBy("fp").agg(F.min("doc_id").alias("doc_id"))
    chains = F.array(*(
        F.struct(F.lit(i).alias("start"), F.lit(j).alias("half"), _rotated(F.col("fp"), i * (64 // segments)).bitwiseAND(F.lit(bits)).alias("head"))
        for i in range(segments) for j, bits in enumerate(equal_bits(distance, segments))
    ))
    buckets = distinct.where("doc_id is not null").select("fp", "doc_id", F.inline(chains))
    links = in_bounded_groups(buckets, ["start", "half", "head"], "fp").mapInArrow(_links(distance, segments), "a long, b long")
    linked = components(links, "fingerprint-links")
    groups = written(
        distinct.join(linked, distinct.doc_id == linked.node, "left").select(
            "fp", F.coalesce("component", "doc_id").alias("component_id")
        ),
        "fingerprint-groups",
    )
    return rows.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the component_id of its group, all columns kept."""
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)
