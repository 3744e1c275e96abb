"""Documents packed into training sequences of a fixed number of tokens.

Lengths are whole numbers up to the capacity, so how many documents there are of each
length (at most ``capacity`` numbers) is all the plan depends on, whatever the corpus
holds.  The plan is made in two steps:

1. Reduction: a document together with a partner is fixed as a finished sequence if no other
   filling with that document could be better: they fill the sequence exactly, or only one
   partner fits at all and this is the longest.  Some best packing contains every such sequence.
2. Best fit: the rest, longest first, each into the fullest open sequence that has room.

Equal fillings are planned together with a count.  Spark then numbers the documents of
each length and every document finds its own place in the plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockyard.llm.links import written
from dockyard.llm.word_ids import word_ids
from dockyard.llm.words import text_slices

CAPACITY = 2048
END_ID = b"\0\0\0\0"
NUMBERED_ROWS = 1_000_000

Filling = tuple[tuple[int, int], ...]  # (length, how often) in the order of their places


def fixed_sequences(counts: dict[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """Fillings that dominate all others with their longest document; takes them out of ``counts``."""
    fixed = []
    changed = True
    while changed:
        changed = False
        left = sorted(counts)
        for length in reversed(left[:]):
            while counts.get(length):
                room = capacity - length
                counts[length] -= 1  # a partner must be another document
                lengths = [x for x in left[:2] if counts.get(x)] or [x for x in left if counts.get(x)][:2]
                shortest = min(lengths, default=capacity + 1)
                at = bisect_right(left, room)
                while at and not counts.get(left[at - 1]):
                    at -= 1
                partner = left[at - 1] if at else 0
                counts[length] += 1
                if shortest > room or not partner:
                    fixed.append((((length, 1),), counts[length]))
                    counts[length] = 0
                elif length + partner == capacity or 2 * shortest > room:
                    if partner == length:
                        n = counts[length] // 2
                        fixed.append((((length, 2),), n))
                    else:
                        n = min(counts[length], counts[partner])
                        fixed.append((((length, 1), (partner, 1)), n))
                        counts[partner] -= n
                    counts[length] -= n * (1 + (partner == length))
                else:
                    break
                changed = True
            left = [x for x in left if counts.get(x)]
    for length in [x for x, n in counts.items() if not n]:
        del counts[length]
    return fixed


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """The documents of ``counts``, longest first, each into the fullest sequence with room."""
    rooms: list[int] = []  # sorted, of the open sequences
    opened: dict[int, list[tuple[Filling, int]]] = {}

    def put(room: int, filling: Filling, n: int) -> None:
        if n:
            if room not in opened:
                insort(rooms, room)
            opened.setdefault(room, []).append((filling, n))

    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                room, filling, free = capacity, (), n
            else:
                room = rooms[at]
                filling, free = opened[room].pop()
                if not opened[room]:
                    del opened[room], rooms[at]
            each = min(room // length, n)
            filled = min(free, n // each)
            n -= filled * each
            put(room - each * length, (*filling, (length, each)), filled)
            if filling:
                put(room, filling, free - filled)
    return [entry for entries in opened.values() for entry in entries]


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> dict[str, np.ndarray]:
    """Where the documents of each length go: the k-th one, from k = rank on, to these sequences.

    An entry has ``width`` sequences from ``sequence`` on; documents go to them in turn, and
    each full turn moves the offset by the length.
    """
    counts = {length: n for length, n in counts.items() if n}
    fillings = fixed_sequences(counts, capacity) + best_fit(counts, capacity)
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for filling, n in fillings:
        offset = 0
        for length, times in filling:
            rows.append((length, used.get(length, 0), sequence, n, offset))
            used[length] = used.get(length, 0) + n * times
            offset += length * times
        sequence += n
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "sequence", "width", "offset"), table.T, strict=True))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, *, keep_ids: bool = False) -> DataFrame:
    """Documents as token ids with the end id 0, cut only where longer than ``capacity``.

    Returns (doc_id, piece, start, length, ids_crc32), and with ``keep_ids`` the ids themselves.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, size = word_ids(tokenizer).encode, 4 * capacity
        for batch in batches:
            for at, _, texts in text_slices(batch.column("text")):
                found, cut = encode(texts)
                data, cut = found.astype("<u4").tobytes(), (4 * cut).tolist()
                rows, places, parts = [], [], []
                for i, (a, b) in enumerate(zip(cut[:-1], cut[1:], strict=True)):
                    ids = data[a:b] + END_ID
                    for k, start in enumerate(range(0, len(ids), size)):
                        part = ids[start : start + size]
                        rows.append(at + i)
                        places.append((k, start // 4, len(part) // 4, zlib.crc32(part)))
                        if keep_ids:
                            parts.append(np.frombuffer(part, "<i4"))
                numbers = np.array(places, np.int64).reshape(-1, 4).T
                out = [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(numbers[0].astype(np.int32)),
                       *map(pa.array, numbers[1:])]
                if keep_ids:
                    cuts = np.append(0, np.cumsum(numbers[2])).astype(np.int32)
                    out.append(pa.ListArray.from_arrays(cuts, np.concatenate(parts)))
                yield pa.RecordBatch.from_arrays(out, names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(run, schema + ", ids array<int>" * keep_ids)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the columns sequence_id and offset; pieces of a sequence lie gapless from 0.

    ``pieces`` must give the same rows each time it is read, as a written table does.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    plan = packing_plan(counts, capacity)
    # Number the pieces of each length without gathering a length in one task.
    shares = max(1, -(-sum(counts.values()) // NUMBERED_ROWS))
    rows = pieces.withColumn("_share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)).cast("int"))
    before = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    first = rows.groupBy("length", "_share").count().select(
        "length", "_share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first")
    )
    within = Window.partitionBy("length", "_share").orderBy("doc_id", "piece")
    ranked = (
        rows.withColumn("_rank", F.row_number().over(within) - 1)
        .join(first, ["length", "_share"])
        .select(*pieces.columns, (F.col("_first") + F.col("_rank")).alias("_rank"))
    )
    key = (plan["length"] << 44) | plan["rank"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            at = np.searchsorted(key, (length << 44) | rank, "right") - 1
            turn, place = np.divmod(rank - plan["rank"][at], plan["width"][at])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(plan["sequence"][at] + place), pa.array(plan["offset"][at] + turn * length)],
                [*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(run, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, *, keep_ids: bool = False) -> DataFrame:
    """Every document's pieces with their places in as few sequences as the plan can make.

    A null or empty text is a document of the end id alone; repeated rows are packed as
    often as they stand; columns but doc_id and text are not read.  ``tokenizer`` is the path
    of a vocabulary that drops white space.
    """
    return pack_pieces(written(token_pieces(docs, tokenizer, capacity, keep_ids=keep_ids), "token-pieces"), capacity)
