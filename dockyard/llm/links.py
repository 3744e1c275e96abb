"""Groups of linked rows: block-wise comparison inside large groups, and components.

Rows that share a key (a hash bucket, a cluster cell) are compared with each other.  A
key may hold a third of all rows, so groups are cut into parts of a bounded size and
every pair of parts becomes a group of its own, which Spark deals out like any other.
Tasks return a spanning set of the links they find, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.session import new_run_dir

PART_ROWS = 4096
BATCH_ROWS = 100_000


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a Parquet table in the shared work folder: later steps don't recompute it.

    Counts and minima per key are written before rows are joined to them, too: Spark can split a
    key with very many rows over tasks only if both sides of the join come straight from a shuffle.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names`` with underscores before them, so many that no column of ``df`` has one of them."""
    taken, mark = {c.lower() for c in df.columns}, "_"
    while any(mark + name in taken for name in names):
        mark += "_"
    return [mark + name for name in names]


def in_bounded_groups(rows: DataFrame, keys: list[str], member: str, part_rows: int = PART_ROWS) -> DataFrame:
    """``rows`` dealt out so that all rows of a ``group_id`` stand together in one task.

    Any two rows with equal ``keys`` share at least one group of about 2 * part_rows rows
    at most.  Rows alone with their keys are left out.  ``member`` tells rows of a key apart.
    Rows of one ``part`` may meet in several groups, but ``own_part`` is true in one only.
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("_n")).where("_n > 1")
    sizes = written(sizes, "group-sizes")
    parts = F.ceil(F.col("_n") / part_rows).cast("int")
    part = F.pmod(F.xxhash64(member), parts).cast("int")
    others = F.when(F.col("_parts") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("_parts") - 1), lambda j: j != F.col("part"))
    )
    split = (
        rows.join(sizes, keys)
        .withColumns({"_parts": parts, "part": part})
        .withColumn("_other", F.explode(others))
        .withColumn("own_part", F.col("_other") == F.pmod(F.col("part") + 1, F.col("_parts")))
        .withColumn("group_id", F.xxhash64(*keys, F.least("part", "_other"), F.greatest("part", "_other")))
        .drop("_n", "_parts", "_other")
    )
    return split.repartition("group_id").sortWithinPartitions("group_id")


def whole_groups(batches: Iterator[pa.RecordBatch], most: int = BATCH_ROWS) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """(rows, end of each row's group) with complete groups only, from batches sorted by group_id."""
    kept: list[pa.RecordBatch] = []
    waiting = 0

    def ready(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
        group = table.column("group_id").to_numpy()
        ends = np.append(np.flatnonzero(group[1:] != group[:-1]) + 1, len(group))
        return table, np.repeat(ends, np.diff(np.append(0, ends)))

    for batch in batches:
        kept.append(batch)
        waiting += batch.num_rows
        if waiting < most:
            continue
        table = pa.Table.from_batches(kept)
        group = table.column("group_id").to_numpy()
        last = int(np.searchsorted(group, group[-1]))  # the last group may go on in the next batch
        if last:
            yield ready(table.slice(0, last))
        kept, waiting = table.slice(last).combine_chunks().to_batches(), table.num_rows - last
    if waiting:
        yield ready(pa.Table.from_batches(kept))


def merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of a[i] and b[i]; ``roots`` maps every row to the first row of its set."""
    while True:
        ra, rb = roots[a], roots[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(roots, np.maximum(ra, rb), np.minimum(ra, rb))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def components(links: DataFrame, label: str, rounds: int = 100) -> DataFrame:
    """(node, component) of every linked node; component is the smallest node reachable.

    ``links`` has two long columns a and b.  Each round points the larger neighbours of a
    node, then the node with its smaller ones, at the smallest of them.  That halves
    distances, so few rounds are needed, and no node's neighbours are ever gathered.
    """
    ends = (F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = written(links.where("a <> b").select(*ends).distinct(), label)
    state = None
    for _ in range(rounds):
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = written(both.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), label)
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = written(small.where("u <> v").distinct(), label)
    else:
        raise RuntimeError(f"components did not settle in {rounds} rounds")
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
