"""Near-duplicate vectors by spherical k-means cells and blocked cosine products.

Unit vectors are at home in the cell with the nearest centre, and guests of every other cell
to whose border they are close.  Of two linked vectors with different homes, at least one is no
farther from the border between them than half the greatest distance of a link, so it is a guest
where the other is at home: no link is missed, whatever the centres are.  Only vectors of a cell
(and with the same label) are compared.  Equal vectors are counted first and compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.llm.links import components, in_bounded_groups, merge, whole_groups, written

THRESHOLD = 0.98
CELL_ROWS = 2000
MOST_CELLS = 4096
SAMPLE = 50_000
STRIP = 256
ROUNDING = 1e-6


def spherical_kmeans(rows: np.ndarray, cells: int, rounds: int = 10, seed: int = 7) -> np.ndarray:
    """Unit centres of ``cells`` groups of unit vectors, by cosine."""
    centres = rows[np.random.default_rng(seed).choice(len(rows), min(cells, len(rows)), replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([np.argmax(rows[i : i + 4096] @ centres.T, 1) for i in range(0, len(rows), 4096)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-12, sums / np.maximum(norms, 1e-12), centres)
    return centres


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """List rows as unit vectors of ``width`` numbers; shorter ones end in zeros."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = place < width
    out[row[inside], place[inside]] = values[inside]
    biggest = np.maximum(np.abs(out).max(1, initial=0, keepdims=True), 1e-300)
    out /= biggest  # keeps very large and very small vectors in range
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-300)


def _visits(vectors: np.ndarray, centres: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The home cell of each unit vector, and a table of the cells in which it is compared."""
    near = vectors @ centres.T
    home = np.argmax(near, 1)
    squares = (centres**2).sum(1)
    apart = np.sqrt(np.maximum(squares[home][:, None] + squares - 2 * centres[home] @ centres.T, 0))
    # A link is at most 2 * reach long; the distance to a border is the lead in cosine over that of the centres.
    reach = np.sqrt(max(1 - threshold, 0) / 2)
    return home, near.max(1, keepdims=True) - near <= reach * apart + ROUNDING


def _without_overlap(rows: np.ndarray, centres: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The centres left when cells that share most of their rows are made one, and the rows compared in each."""
    while True:
        shared = np.zeros((len(centres), len(centres)), np.float32)
        for at in range(0, len(rows), 1000):
            home, inside = _visits(rows[at : at + 1000], centres, threshold)
            np.add.at(shared, home, inside)
        own = shared.diagonal()
        kept: list[int] = []
        for i in np.argsort(-own, kind="stable").tolist():
            if own[i] and not (shared[i, kept] > own[i] / 2).any():
                kept.append(i)
        if len(kept) == len(centres):
            return centres, shared.sum(0, dtype=np.float64)
        centres = centres[np.sort(kept)]


def fit_cells(rows: np.ndarray, n: int, cell_rows: int, threshold: float) -> np.ndarray:
    """Centres of cells for ``n`` vectors of which ``rows`` are a sample.

    A tight group stays one cell, however large.  Of several numbers of cells the one is taken
    for which the fewest rows are dealt out, as more cells are smaller but have more guests.
    """
    cells, best = min(MOST_CELLS, -(-n // cell_rows)), (np.inf, rows[:1])
    while True:
        centres, load = _without_overlap(rows, spherical_kmeans(rows, cells), threshold)
        load *= n / len(rows)
        cost = float((load * np.maximum(1, load / (2 * cell_rows))).sum())
        best = min(best, (cost, centres), key=lambda x: x[0])
        if cells == 1:
            return best[1]
        cells = -(-cells // 4)


def _assign(centres: np.ndarray, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                home, inside = _visits(_matrix(part.column("embedding"), centres.shape[1]), centres, threshold)
                ends = np.append(0, np.cumsum(inside.sum(1))).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, np.nonzero(inside)[1].astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(home.astype(np.int32)), lists], [*part.schema.names, "home", "cells"]
                )

    return run


def _compare(threshold: float, width: int):
    """Link counts of the vectors of each group, and a spanning set of its links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, ends in whole_groups(batches, 20_000):
            table = table.combine_chunks()
            vec, weight, cell, home, part = (table.column(c).to_numpy() for c in ("vec_id", "copies", "cell", "home", "part"))
            single = table.column("own_part").to_numpy(zero_copy_only=False)
            cells = table.column("cells").combine_chunks()
            sizes = cells.value_lengths().to_numpy().astype(np.int64)
            visited = np.repeat(np.arange(len(vec)), sizes) * MOST_CELLS + cells.flatten().to_numpy()
            vectors = _matrix(table.column("embedding").combine_chunks(), width)
            roots, links = np.arange(len(vec)), np.zeros(len(vec), np.int64)
            at = 0
            while at < len(vec):
                end, here = int(ends[at]), cell[at]
                residents = at + np.flatnonzero(home[at:end] == here)
                for low in range(0, len(residents), STRIP):
                    rows = residents[low : low + STRIP]
                    a, b = np.nonzero(vectors[rows] @ vectors[at:end].T >= threshold)
                    a, b = rows[a], b + at
                    # Rows of one part meet in several groups; the group of that part alone counts them.
                    ok = ((home[b] != here) | (a < b)) & (single[a] | (part[a] != part[b]))
                    a, b = a[ok], b[ok]
                    # Two vectors may each be a guest where the other is at home; the first of the two cells counts them.
                    guests = np.flatnonzero(home[b] < here)
                    there = a[guests] * MOST_CELLS + home[b[guests]]
                    place = np.minimum(np.searchsorted(visited, there), len(visited) - 1)
                    ok = np.ones(len(a), bool)
                    ok[guests] = visited[place] != there
                    a, b = a[ok], b[ok]
                    np.add.at(links, a, weight[b])
                    np.add.at(links, b, weight[a])
                    merge(roots, a, b)
                at = end
            own = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(vec[own]), pa.array(vec[roots[own]]), pa.array(links[own])], ["a", "b", "n_links"]
            )

    return run


def embedding_groups(
    rows: DataFrame, *, threshold: float = THRESHOLD, sample: int = SAMPLE, cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row with vec_id, embedding and label.

    Two vectors are linked if their labels are equal and their cosine is at least ``threshold``.
    n_links counts the other vectors linked directly, component_id is the smallest vec_id
    reachable over links, and kept marks the one representative of each group.  A vector that
    is null or zero, holds nulls or values that aren't finite, or has no label is linked with none;
    so are vectors without a vec_id and those of different lengths.  The centres are fitted on at most about ``sample``
    distinct vectors; every vector is indexed, and every link is found.
    """
    spark = rows.sparkSession
    given = rows.schema["embedding"].dataType.simpleString()
    kind = given if given == "array<float>" else "array<double>"  # rows are dealt out many times, so they stay small
    ids = rows.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast(kind))
    usable = F.coalesce(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0),
        F.lit(False),
    )
    good = ids.where(usable)
    distinct = written(
        good.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors"
    )
    n, width = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    chosen = distinct.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(1_000_000 * sample / n)) if n > sample else distinct
    fitted = _matrix(chosen.select("embedding").toArrow().column(0).combine_chunks(), width) if n else np.zeros((0, width))
    centres = fit_cells(fitted, n, cell_rows, threshold) if len(fitted) else np.ones((1, width))

    named = distinct.select(F.col("label").cast("string").alias("label"), "embedding", "vec_id", "copies")
    assigned = named.mapInArrow(
        _assign(centres, threshold),
        f"label string, embedding {kind}, vec_id long, copies long, home int, cells array<int>",
    )
    seen = assigned.select("*", F.size("embedding").alias("width"), F.explode("cells").alias("cell"))
    found = written(
        in_bounded_groups(seen, ["label", "width", "cell"], "vec_id")
        .select("group_id", "vec_id", "copies", "cell", "home", "cells", "embedding", "part", "own_part")
        .mapInArrow(_compare(threshold, width), "a long, b long, n_links long"),
        "vector-links",
    )
    groups = components(found.select("a", "b"), "vector-groups")
    counts = found.groupBy("a").agg(F.sum("n_links").alias("n"))
    judged = written(
        distinct.join(counts, F.col("vec_id") == F.col("a"), "left")
        .join(groups, F.col("vec_id") == F.col("node"), "left")
        .select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id")),
        "vector-groups",
    )
    alone = ids.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    out = good.join(judged, ["label", "embedding"]).select("vec_id", "n_links", "component_id").unionByName(alone)
    return out.select("*", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
