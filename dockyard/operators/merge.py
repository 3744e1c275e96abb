"""Upsert by key into a Parquet table, newest version winning.

The merged rows are ``latest_versions(stored rows + batch rows)``: a batch row
replaces the stored row only when its version is later, and replaying a batch
changes nothing.  Plain Parquet tables cannot be updated in place, so a merge
writes new folders and repoints the catalog.

* Unbucketed (``buckets=None``): the whole table is rewritten into a new
  version folder and the table entry repointed; readers see the old table or
  the new one.
* By a column (``partition="c"``): the table is partitioned by a column of the rows, such as
  the month a trip started in.  A merge rewrites the partitions of its batch and those in which
  the batch's keys are stored, found by reading keys and partition values only, so its
  cost doesn't grow with the table's history.  A key whose column changes moves.
* By key (``buckets=N``): the table is partitioned by ``key_bucket``, a hash of the key into N
  buckets, for batches that hold few keys from anywhere in the table.  Choose N so that a
  bucket holds about one large file's worth of rows.

In a partitioned table each rewritten partition is repointed with one catalog call.  A merge
stopped half way is completed by running it again, since a replay changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.operators.latest import latest_versions
from dockyard.session import quote_ident, sql_string
from dockyard.sources.load import ensure_replaceable, register_table, spread_by, version_dir

BUCKET_COLUMN = "key_bucket"


def key_bucket(keys: Sequence[str], buckets: int) -> Column:
    """The bucket of a key: a stable 64-bit hash of the key columns modulo ``buckets``."""
    return F.pmod(F.xxhash64(*[F.col(quote_ident(k)) for k in keys]), F.lit(buckets)).cast("int")


def merge_latest(
    spark: SparkSession,
    table: str,
    batch: DataFrame,
    key: str | Sequence[str],
    version: str,
    *,
    partition: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Merge ``batch`` into ``table`` (created when missing) and return the table.

    ``partition`` names a column of whole numbers or short plain text, without nulls.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if buckets is not None:
        if buckets < 1 or partition:
            raise ValueError("buckets must be at least 1 and can't be combined with a partition column")
        return _merge_partitioned(spark, table, batch.withColumn(BUCKET_COLUMN, key_bucket(keys, buckets)), keys, version, BUCKET_COLUMN)
    if partition:
        return _merge_partitioned(spark, table, batch, keys, version, partition)
    exists = spark.catalog.tableExists(table)
    if exists:
        ensure_replaceable(spark, table)
        current = spark.table(table)
        if set(current.columns) != set(batch.columns):
            raise ValueError(f"batch columns {batch.columns} differ from {table} columns {current.columns}")
        rows = current.unionByName(batch.select(*current.columns))
        columns = current.columns
    else:
        rows = batch
        columns = batch.columns
    merged = latest_versions(rows, keys, version).select(*columns)
    target = version_dir(spark, table)
    merged.write.mode("errorifexists").parquet(target)
    register_table(spark, table, target, merged.schema, [], replace=exists)
    return spark.table(table)


def _touched(current: DataFrame, rows: DataFrame, keys: list[str], part: str) -> list:
    """Partition values of the batch and of the stored rows it may replace."""
    found = rows.select(part)
    if part != BUCKET_COLUMN:  # a key never leaves its bucket
        arrived = rows.select(*[F.col(k).alias(f"_{i}") for i, k in enumerate(keys)])
        same = [F.col(k).eqNullSafe(F.col(f"_{i}")) for i, k in enumerate(keys)]
        found = found.unionByName(current.select(*keys, part).join(arrived, same, "left_semi").select(part))
    return sorted(r[0] for r in found.distinct().collect())


def _merge_partitioned(
    spark: SparkSession, table: str, rows: DataFrame, keys: list[str], version: str, part: str
) -> DataFrame:
    exists = spark.catalog.tableExists(table)
    target = version_dir(spark, table)

    def write(merged: DataFrame) -> None:
        spread_by(merged, [part]).write.mode("errorifexists").partitionBy(part).parquet(target)

    if not exists:
        merged = latest_versions(rows, keys, version)
        write(merged)
        register_table(spark, table, target, merged.schema, [part], replace=False)
        return spark.table(table)

    ensure_replaceable(spark, table)
    current = spark.table(table)
    parts = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    if parts != [part] or set(current.columns) != set(rows.columns):
        raise ValueError(f"{table} is not a table with the batch's columns, partitioned by {part}")
    touched = _touched(current, rows, keys, part)
    if not touched:
        return current
    stored = current.where(F.col(part).isin(touched))
    merged = latest_versions(stored.unionByName(rows.select(*current.columns)), keys, version)
    write(merged)
    filled = {r[0] for r in spark.read.schema(merged.schema).parquet(target).select(part).distinct().collect()}

    replace_partitions(spark, table, target, part, touched, filled)
    return spark.table(table)


def replace_partitions(spark: SparkSession, table: str, target: str, part: str, touched: Sequence, filled: set) -> None:
    """Point the ``touched`` partitions of a table at their new rows under ``target``; those not ``filled`` have none."""
    t = quote_ident(table)
    spec = lambda value: f"PARTITION ({quote_ident(part)} = '{sql_string(str(value))}')"
    place = lambda value: f"LOCATION '{sql_string(f'{target}/{part}={value}')}'"
    present = {r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {t}").collect()}
    # New partitions come first, so that a key that moves to one is never missing.
    if added := [v for v in touched if v in filled and str(v) not in present]:
        spark.sql(f"ALTER TABLE {t} ADD IF NOT EXISTS " + " ".join(f"{spec(v)} {place(v)}" for v in added))
    for value in touched:
        if str(value) in present:
            spark.sql(f"ALTER TABLE {t} {spec(value)} SET {place(value)}" if value in filled else f"ALTER TABLE {t} DROP {spec(value)}")
    spark.catalog.refreshTable(table)
