"""Rewrites a table into few files of similar size, ordered along two columns at once.

Sorting by one column leaves lookups by the other to open every file.  Here rows follow a
Hilbert curve through the plane of both columns, so each file covers a small patch of it and the
smallest and largest values that Parquet keeps per file rule out most files for either column.
Places in the plane are ranks among a bounded number of quantiles, so that busy values
get room by their number of rows; a value with very many rows is spread by the other column.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from dockyard.errors import LoadError
from dockyard.session import quote_ident
from dockyard.sources.load import ensure_replaceable, finish_replacement, register_table, version_dir

BITS = 10


def n_not_above(value: Column, bounds: Sequence[str], kind: str, *, strict: bool = False) -> Column:
    """How many of the ascending ``bounds``, given as text of type ``kind``, are at most ``value`` (or below it)."""
    if not bounds:
        return F.lit(0)
    steps = F.array(*(F.lit(1 << b) for b in reversed(range(len(bounds).bit_length()))))
    typed = F.lit(list(bounds)).cast(f"array<{kind}>")

    def further(at: Column, step: Column) -> Column:
        bound = F.get(typed, at + step - 1)
        return F.when(bound < value if strict else bound <= value, at + step).otherwise(at)

    return F.aggregate(steps, F.lit(0), further)


def rank_among(value: Column, bounds: Sequence) -> Column:
    """How many of the ascending ``bounds`` are at most ``value``, a number, date or time; null has none below it."""

    def plain(values: pa.Array) -> np.ndarray:
        if pa.types.is_temporal(values.type):
            values = values.cast(pa.int32() if pa.types.is_date32(values.type) else pa.int64())
        return values.to_numpy(zero_copy_only=False)

    @F.arrow_udf("long")
    def rank(values: pa.Array) -> pa.Array:
        ranks, known = np.zeros(len(values), np.int64), values.is_valid().to_numpy(zero_copy_only=False)
        ranks[known] = np.searchsorted(plain(pa.array(bounds, values.type)), plain(values.drop_null()), side="right")
        return pa.array(ranks)

    return rank(value)


def hilbert_place(x: Column, y: Column, bits: int = BITS) -> Column:
    """Place of the point (x, y) on the Hilbert curve through a square of 2^bits by 2^bits points."""

    @F.arrow_udf("long")
    def place(x: pa.Array, y: pa.Array) -> pa.Array:
        across, along = (v.to_numpy(zero_copy_only=False).astype(np.int64) for v in (x, y))
        at, exchanged, turned = (np.zeros(len(x), np.int64) for _ in range(3))
        for bit in reversed(range(bits)):
            # Each quarter holds the curve of the whole, with its axes exchanged or turned round.
            first, second = (across >> bit & 1) ^ turned, (along >> bit & 1) ^ turned
            right, up = np.where(exchanged, second, first), np.where(exchanged, first, second)
            at = at * 4 + (right * 3 ^ up)
            exchanged, turned = exchanged ^ (1 - up), turned ^ (right * (1 - up))
        return pa.array(at)

    return place(x, y)


def in_patches(df: DataFrame, columns: tuple[str, str], files: int) -> DataFrame:
    """The rows in ``files`` partitions of similar size, each a patch of the plane of both columns.

    The columns hold numbers, dates or times; null comes before all values.
    """
    shares = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    # Two short lists, whatever the size of the table.
    found = df.agg(*(F.percentile_approx(quote_ident(c), shares, 10 << BITS) for c in columns)).first()
    x, y = (rank_among(F.col(quote_ident(c)), found[i] or []) for i, c in enumerate(columns))
    placed = df.withColumn("__place", hilbert_place(x, y))
    # Rows equal in both columns are told apart by the others, so that they too can be cut anywhere.
    plain = [quote_ident(f.name) for f in df.schema if not isinstance(f.dataType, (MapType, VariantType))]
    return placed.repartitionByRange(files, "__place", *map(quote_ident, columns), F.xxhash64(*plain)).drop("__place")


def compact_table(spark: SparkSession, table: str, columns: tuple[str, str], *, files: int) -> DataFrame:
    """Rewrite ``table`` into ``files`` files ordered along both ``columns``, and return it.

    The new files are written beside the old ones, then the catalog entry is pointed at them: readers find
    the table whole at every moment, and a run broken off changes nothing.  The old files no longer belong
    to the table; they stay for readers under way and the caller's retention policy.  Nothing else may
    write to the table meanwhile.  Partitioned tables are refused, as their folders already order their rows.
    """
    finish_replacement(spark, table)
    ensure_replaceable(spark, table)
    if any(c.isPartition for c in spark.catalog.listColumns(table)):
        raise LoadError(f"table {table} is partitioned; only tables without partitions are compacted")
    spark.catalog.refreshTable(table)
    rows, target = spark.table(table), version_dir(spark, table)
    in_patches(rows, columns, files).write.mode("errorifexists").parquet(target)
    register_table(spark, table, target, rows.schema, [], replace=True)
    return spark.table(table)


def files_per_lookup(df: DataFrame, value: Column) -> DataFrame:
    """(value, n_rows, n_files) of each value but null: its rows, and the files that a lookup can't rule out.

    A file is ruled out if the value lies outside its smallest and largest.  Only these two are
    read to the driver, once for each file.
    """
    rows = df.select(value.alias("value"), F.input_file_name().alias("file")).where("value is not null")
    kind = rows.schema["value"].dataType.simpleString()
    ranges = rows.groupBy("file").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    lows, highs = ranges.agg(*(
        F.sort_array(F.collect_list(end)).cast("array<string>") for end in ("low", "high")
    )).first()
    open_files = n_not_above(F.col("value"), lows, kind) - n_not_above(F.col("value"), highs, kind, strict=True)
    return rows.groupBy("value").agg(F.count("*").alias("n_rows")).withColumn("n_files", open_files)
