"""History of records with validity periods, whatever order their versions arrive in.

The table keeps every version with the period that it begins; one that repeats the values of the version before it
begins none, but is kept, as a version that arrives late may come between them.  A merge
looks at the buckets of keys that its batch touches, places the new versions among the stored ones and replaces
these buckets.  Versions are ordered by key and time over all tasks, so one key may have very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.operators.merge import BUCKET_COLUMN, key_bucket, replace_partitions
from dockyard.operators.previous import with_previous
from dockyard.session import stored
from dockyard.sources.load import ensure_replaceable, register_table, spread_by, version_dir

BEGINS, ENDS = "begins_period", "valid_to"


def with_periods(versions: DataFrame, key: str, time: str) -> DataFrame:
    """Distinct versions with begins_period, and valid_to where a later version ends the period."""
    others = [c for c in versions.columns if c not in (key, time)]
    packed = versions.select(key, time, F.struct(*others).alias("__values"))
    seen = with_previous(packed, key, time, "__values")
    new = F.col("is_first") | ~F.col("__values").eqNullSafe(F.col("previous___values"))
    seen = stored(seen.select(key, time, "__values", new.alias(BEGINS)), "versions")
    starts = with_previous(seen.where(BEGINS).select(key, time), key, time, time)
    ends = starts.where(~F.col("is_first")).select(key, F.col(f"previous_{time}").alias(time), F.col(time).alias(ENDS))
    return seen.join(ends, [key, time], "left").select(key, time, *(F.col("__values")[c].alias(c) for c in others), BEGINS, ENDS)


def merge_history(spark: SparkSession, table: str, batch: DataFrame, key: str, time: str, *, buckets: int = 16) -> DataFrame:
    """Merge versions into the history ``table`` (created when missing) and return the history.

    ``key`` and ``time`` are never null, and rows equal in both are copies.  A repeated batch changes nothing.
    Choose ``buckets`` so that one holds about a large file's worth of versions; it must stay the same.
    """
    columns = batch.columns
    arrived = batch.distinct()
    exists = spark.catalog.tableExists(table)
    if exists:
        ensure_replaceable(spark, table)
        touched = [r["b"] for r in arrived.select(key_bucket([key], buckets).alias("b")).distinct().collect()]
        held = spark.table(table).where(F.col(BUCKET_COLUMN).isin(touched)).select(*columns)
        new = stored(arrived.join(held.select(key, time), [key, time], "left_anti").select(*columns), "new-versions")
        touched = [r["b"] for r in new.select(key_bucket([key], buckets).alias("b")).distinct().collect()]
        if not touched:
            return history(spark, table, key, time)
        arrived = new.unionByName(spark.table(table).where(F.col(BUCKET_COLUMN).isin(touched)).select(*columns))
    rows = with_periods(arrived, key, time).withColumn(BUCKET_COLUMN, key_bucket([key], buckets))
    target = version_dir(spark, table)
    spread_by(rows, [BUCKET_COLUMN]).write.mode("errorifexists").partitionBy(BUCKET_COLUMN).parquet(target)
    if exists:
        replace_partitions(spark, table, target, BUCKET_COLUMN, touched, set(touched))
    else:
        register_table(spark, table, target, rows.schema, [BUCKET_COLUMN], replace=False)
    return history(spark, table, key, time)


def history(spark: SparkSession, table: str, key: str, time: str) -> DataFrame:
    """One row per key and period: valid_from (included), valid_to (excluded, null for the last one) and the values."""
    rows = spark.table(table).where(BEGINS)
    others = [c for c in rows.columns if c not in (key, time, BEGINS, ENDS, BUCKET_COLUMN)]
    return rows.select(key, F.col(time).alias("valid_from"), ENDS, *others)
