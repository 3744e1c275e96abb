"""As-of join: for each left row, the right row of the same key that was in
force at the left row's time (greatest right time at or before it).

Spark has no as-of join, and a window partitioned by key would sort a hot key
(an account riding far more than any other) in one task.  Instead both sides
are unioned and range-partitioned on (key, time): a hot key is cut across
several contiguous partitions.  Inside a partition each left row takes the
latest right row before it; a left row with none there takes the latest right
row of all earlier partitions when it has the same key.  That carry table
holds one row per partition, so it is broadcast.  Right rows at exactly the
left row's time count as in force.  Null keys never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockyard.session import reliable_checkpoints


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    values: Sequence[str],
    *,
    partitions: int | None = None,
) -> DataFrame:
    """``left`` plus the ``values`` columns of the right row in force (null when none)."""
    clash = [v for v in values if v in left.columns]
    if clash:
        raise ValueError(f"right value columns {clash} are also left columns; rename them first")
    lhs = left.select(
        F.struct(*[F.col(f"`{c}`") for c in left.columns]).alias("__l"),
        F.col(key).alias("__k"), F.col(left_time).alias("__t"), F.lit(1).alias("__side"),
    )
    rhs = right.where(F.col(key).isNotNull()).select(
        F.col(key).alias("__k"), F.col(right_time).alias("__t"), F.lit(0).alias("__side"),
        F.struct(*[F.col(v) for v in values]).alias("__r"),
    )
    both = lhs.unionByName(rhs, allowMissingColumns=True)
    cols = ("__k", "__t", "__side")
    ranged = both.repartitionByRange(partitions, *cols) if partitions else both.repartitionByRange(*cols)
    reliable_checkpoints(left.sparkSession)
    # The partition index is stored with the rows, so every use below sees the same assignment.
    tagged = ranged.withColumn("__part", F.spark_partition_id()).checkpoint()

    upto = Window.partitionBy("__part", "__k").orderBy("__t", "__side").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = tagged.withColumn("__got", F.last("__r", ignorenulls=True).over(upto)).where(F.col("__side") == 1)

    last_right = (
        tagged.where(F.col("__side") == 0)
        .groupBy("__part")
        .agg(F.max(F.struct(F.col("__k").alias("k"), F.col("__t").alias("t"), F.col("__r").alias("r"))).alias("__last"))
    )
    parts = tagged.select("__part").distinct().join(last_right, "__part", "left")
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    carry = parts.select("__part", F.last("__last", ignorenulls=True).over(before).alias("__carry"))

    joined = local.join(F.broadcast(carry), "__part", "left")
    carried = F.when(F.col("__carry.k") == F.col("__k"), F.col("__carry.r"))
    found = F.coalesce(F.col("__got"), carried)
    return joined.select(
        *[F.col(f"__l.`{c}`").alias(c) for c in left.columns],
        *[found.getField(v).alias(v) for v in values],
    )
