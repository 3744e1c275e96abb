"""Loading one very large CSV file in many tasks, line breaks inside fields included.

Spark's CSV reader gives a file whose fields may hold line breaks to a single task.  Here every
task reads a split of the file line by line.  Whether a line break ends a record depends only
on whether the number of quotes before it is even.  A first pass counts quotes and records per split,
both for a split that begins between records and for one that begins inside a quoted field; adding
these up from the start of the file tells which holds, and how many records come before.  A second pass
then joins lines into numbered records.  Only records that reach over the end of a split are put together
from pieces.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from dockyard.errors import LoadError, reason
from dockyard.plans.sql import with_settings
from dockyard.session import quote_ident
from dockyard.sources.files import escape_glob
from dockyard.sources.formats import NULL_MARKER, csv_read_options
from dockyard.sources.load import ensure_replaceable, normalize_mode, register_table, version_dir
from dockyard.sources.quarantine import fits

SPLIT_BYTES = 128 << 20
LEAST_SPLIT_BYTES = 1 << 20
TASKS = 200


def _file_lines(spark: SparkSession, *files: str) -> DataFrame:
    """(line, file, split): the files' lines in order within each split, which is named by its first byte."""
    lines = spark.read.option("lineSep", "\n").text([escape_glob(f) for f in files])
    return lines.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"))


def _by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.Array, np.ndarray, np.ndarray]]:
    """((file, split), lines, quotes, blank) of consecutive lines of one split; blank lines between records are none."""
    for batch in batches:
        split, file = batch.column("split").to_numpy(), batch.column("file")
        other = np.diff(split) != 0
        if len(split) > 1:
            other |= pc.not_equal(file[1:], file[:-1]).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(other) + 1).tolist(), len(split)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a < b:
                lines = batch.column("line").slice(a, b - a)
                quotes = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False).astype(np.int64)
                blank = pc.is_in(lines, pa.array(["", "\r"], lines.type)).to_numpy(zero_copy_only=False)
                yield (file[a].as_py(), int(split[a])), lines, quotes, blank


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per split: its quotes, the records that begin in it if it begins outside (0) or inside (1) quotes, and its first line if it begins the file."""
    found: dict[tuple[str, int], list[int]] = {}
    heads: dict[tuple[str, int], str] = {}
    for split, lines, quotes, blank in _by_split(batches):
        if split not in found and split[1] == 0:
            heads[split] = lines[0].as_py()
        total = found.setdefault(split, [0, 0, 0])
        inside = (total[0] + np.cumsum(quotes) - quotes) % 2 == 1
        total[0] += int(quotes.sum())
        total[1] += int((~inside & ~blank).sum())
        total[2] += int((inside & ~blank).sum())
    rows = np.array([[at, *total] for (_, at), total in found.items()], np.int64).reshape(-1, 4)
    files, first = pa.array([file for file, _ in found], pa.string()), pa.array([heads.get(split) for split in found], pa.string())
    yield pa.RecordBatch.from_arrays([files, *(pa.array(c) for c in rows.T), first], ["file", "split", "quotes", "outside", "inside", "head"])


def _states(lines: DataFrame) -> tuple[dict[tuple[str, int], tuple[int, int]], bool, dict[str, str]]:
    """(what :func:`split_states` tells of each file's splits, whether a record crosses splits, {file: first line})."""
    counts: dict[str, list[tuple[int, int, int, int]]] = {}
    heads, states, crossing = {}, {}, False
    for file, *count, head in lines.mapInArrow(_count, "file string, split long, quotes long, outside long, inside long, head string").collect():  # one row per split
        counts.setdefault(file, []).append(tuple(count))
        heads |= {file: head} if head is not None else {}
    for file, found in counts.items():
        own, crosses = split_states(found)
        states |= {(file, split): state for split, state in own.items()}
        crossing |= crosses
    return states, crossing, heads


def split_states(counts: list[tuple[int, int, int, int]]) -> tuple[dict[int, tuple[int, int]], bool]:
    """({split: (quotes before it modulo 2, number of the last record begun before it)}, whether a record crosses splits)."""
    states, quotes, number, crossing = {}, 0, -1, False
    for split, n, *begun in sorted(counts):
        states[split] = quotes, number
        crossing |= bool(quotes)
        number += begun[quotes]
        quotes = (quotes + n) % 2
    if quotes:
        raise LoadError("the file ends inside a quoted field")
    return states, crossing


def _join_lines(states: Mapping[tuple[str, int], tuple[int, int]]):
    """(record_no, file, split, whole, record): records of each split, and pieces of those that reach beyond it."""

    def made(split: tuple[str, int], numbers: np.ndarray, lines: pa.Array, whole: np.ndarray) -> pa.RecordBatch:
        first = np.flatnonzero(np.diff(numbers, prepend=numbers[0] - 1))
        lists = pa.ListArray.from_arrays(np.append(first, len(numbers)).astype(np.int32), lines.cast(pa.string()))
        return pa.RecordBatch.from_arrays(
            [pa.array(numbers[first]), pa.array([split[0]] * len(first), pa.string()), pa.array(np.full(len(first), split[1])),
             pa.array(whole[first]), pc.binary_join(lists, "\n")],
            ["record_no", "file", "split", "whole", "record"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, quotes, number, before = ("", -1), 0, -1, -1
        open_lines: list[pa.Array] = []  # of the record that may go on

        def last() -> pa.RecordBatch:
            lines = pa.concat_arrays(open_lines)
            whole = quotes % 2 == 0 and number > before
            return made(at, np.full(len(lines), number), lines, np.full(len(lines), whole))

        for split, lines, counts, blank in _by_split(batches):
            if split != at:
                if open_lines:
                    yield last()
                at, open_lines = split, []
                quotes, number = states[split]
                before = number
            outside = (quotes + np.cumsum(counts) - counts) % 2 == 0
            quotes += int(counts.sum())
            kept = ~(outside & blank)
            lines, begins = lines.filter(pa.array(kept)), outside[kept]
            if not begins.any():
                open_lines += [lines] if len(lines) else []
                continue
            numbers = number + np.cumsum(begins)
            if open_lines:
                waiting = pa.concat_arrays(open_lines)
                lines, numbers = pa.concat_arrays([waiting, lines]), np.append(np.full(len(waiting), number), numbers)
            number = int(numbers[-1])
            end = int(np.searchsorted(numbers, number))
            if end:
                yield made(at, numbers[:end], lines.slice(0, end), numbers[:end] > before)
            open_lines = [lines.slice(end)]
        if open_lines:
            yield last()

    return run


def _records(lines: DataFrame, states: Mapping[tuple[str, int], tuple[int, int]], crossing: bool) -> DataFrame:
    """(file, record_no, record) of all records of the files."""
    found = lines.mapInArrow(_join_lines(states), "record_no long, file string, split long, whole boolean, record string")
    records = found.where("whole").select("file", "record_no", "record")
    if crossing:
        pieces = F.array_sort(F.collect_list(F.struct("split", "record")))
        joined = F.array_join(F.transform(pieces, lambda p: p["record"]), "\n").alias("record")
        records = records.unionByName(found.where("NOT whole").groupBy("file", "record_no").agg(joined))
    return records


def numbered_records(spark: SparkSession, file: str) -> DataFrame:
    """(record_no, record): the text of every record of a CSV file; the first one, a header say, is number 0.

    How the file is split must not change before the result is used, so use it under the same settings.
    """
    lines = _file_lines(spark, file)
    states, crossing, _ = _states(lines)
    return _records(lines, states, crossing).select("record_no", "record")


def shared_split_bytes(file_bytes: int) -> int:
    """Size of the splits of one file: about ``TASKS`` of them, but neither tiny ones nor any above ``SPLIT_BYTES``."""
    return min(SPLIT_BYTES, max(LEAST_SPLIT_BYTES, -(-file_bytes // TASKS)))


def split_settings(split_bytes: int = SPLIT_BYTES) -> dict[str, str]:
    """Settings under which files are split alike in every pass, however many executors there are at the time."""
    return {"spark.sql.files.maxPartitionBytes": str(split_bytes), "spark.sql.files.minPartitionNum": "1"}


def split_csv_rows(spark: SparkSession, files: list[str], schema: StructType, null_marker: str, file_column: str) -> DataFrame:
    """Rows of headed CSV files as Spark's strict reader gives them, each file shared by many tasks, with the file's name.

    Use the result under the same :func:`split_settings` as this call.
    """
    lines = _file_lines(spark, *files)
    states, crossing, heads = _states(lines)
    names = ",".join(schema.names).lower()
    for file, head in heads.items():
        if head.removeprefix("\ufeff").rstrip("\r").replace('"', "").lower() != names:
            raise LoadError(f"{file} doesn't start with the header {','.join(schema.names)}")
    options = csv_read_options(null_marker=null_marker)
    for unused in ("header", "enforceSchema"):
        del options[unused]
    row = F.from_csv(F.regexp_replace("record", r"\r\z", ""), ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields), options)
    rows = _records(lines, states, crossing).where("record_no > 0").select(row.alias("row"), F.regexp_extract("file", "[^/]*$", 0).alias(file_column))
    return rows.select(*(F.col("row")[f.name].alias(f.name) for f in schema.fields), file_column)


def load_large_csv(
    spark: SparkSession,
    file: str,
    table: str,
    *,
    schema: StructType | str,
    number_column: str = "record_no",
    null_marker: str = NULL_MARKER,
    mode: str | None = "errorifexists",
    split_bytes: int | None = None,
) -> DataFrame:
    """Load one headed CSV file into ``table``, each task reading about ``split_bytes`` of it.

    Without ``split_bytes``, the size of the file decides (see :func:`shared_split_bytes`).
    ``number_column`` tells each record's place in the file, from 1 after the header.  A record that
    doesn't fit the schema, a wrong header or an unfinished field fails the load and leaves the table as it
    was.  Quotes may only stand in quoted fields.  ``mode`` is errorifexists or overwrite.
    """
    m = normalize_mode(mode)
    if m == "append":
        raise ValueError("a numbered load replaces its table or makes a new one")
    exists = spark.catalog.tableExists(table)
    if exists and m == "errorifexists":
        raise LoadError(f"table {table} already exists; pass mode='overwrite'")
    if exists:
        ensure_replaceable(spark, table)
    want = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    options = csv_read_options(null_marker=null_marker) | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "__misfit"}
    for unused in ("header", "enforceSchema"):
        del options[unused]
    as_text = ", ".join(f"{quote_ident(f.name)} string" for f in want.fields) + ", __misfit string"
    fields = lambda record: F.from_csv(F.regexp_replace(record, r"\r\z", ""), as_text, options)
    value = lambda name: F.col("fields")[name]

    def typed(name: str, kind):
        misfit = F.raise_error(F.concat(F.lit("record "), F.col("record_no"), F.lit(f" doesn't fit the columns at {name}: "), F.substring("record", 1, 200)))
        fine = F.col("fields.__misfit").isNull() & fits(value(name), kind)
        return F.when(fine, value(name) if isinstance(kind, StringType) else value(name).try_cast(kind)).otherwise(misfit.cast(kind)).alias(name)

    target = version_dir(spark, table)
    try:
        if split_bytes is None:
            listed = spark.read.format("binaryFile").load(escape_glob(file)).select("length").first()
            split_bytes = shared_split_bytes(listed["length"])
        with with_settings(spark, split_settings(split_bytes)):
            head = _file_lines(spark, file).where("split = 0").select(fields(F.col("line")).alias("f")).first()
            if head is None or [*head["f"]] != [*want.names, None]:
                raise LoadError(f"{file} doesn't start with the header {','.join(want.names)}; table {table} left unchanged")
            records = numbered_records(spark, file).where("record_no > 0").withColumn("fields", fields(F.col("record")))
            rows = records.select(F.col("record_no").alias(number_column), *(typed(f.name, f.dataType) for f in want.fields))
            rows.write.mode("errorifexists").parquet(target)
    except LoadError:
        raise
    except Exception as exc:
        raise LoadError(f"load of {table} from {file} failed; table left unchanged: {reason(exc, 1500)}") from exc
    register_table(spark, table, target, rows.schema, [], replace=exists)
    return spark.table(table)
