"""Previous row per key in time order, without gathering a key in one task.

A window ``lag`` partitioned by key sorts all of a key's rows in one task, so
one account or station holding a large share of all rows stalls the job.
Here rows are range-partitioned on (key, order column) instead: a hot key is
cut across several contiguous range partitions, each row's predecessor is
found inside its partition, and the first row of a key in a partition takes
the last row of the nearest earlier non-empty partition when that row has the
same key.  The boundary table holds one row per partition, a size bounded by
the partition count, so it is broadcast.  The ranged rows are checkpointed
once (to ``spark.checkpoint.dir``), which also cuts their lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockyard.session import reliable_checkpoints


def with_previous(
    df: DataFrame,
    key: str,
    order: str | Sequence[str],
    value: str | Sequence[str],
    *,
    partitions: int | None = None,
) -> DataFrame:
    """``df`` plus ``previous_<value>`` per value column and ``is_first``, per ``key`` in ``order``.

    ``order`` columns must make rows of a key unique (collapse copies first).
    ``is_first`` marks each key's earliest row, whose previous values are null.
    """
    orders = [order] if isinstance(order, str) else list(order)
    values = [value] if isinstance(value, str) else list(value)
    ranged = (df.repartitionByRange(partitions, key, *orders) if partitions
              else df.repartitionByRange(key, *orders))
    # The partition index is stored with the rows (a reliable checkpoint in the
    # shared checkpoint folder), so both uses below see the same assignment even
    # when a stage is recomputed or coalesced differently.
    reliable_checkpoints(df.sparkSession)
    tagged = ranged.withColumn("__part", F.spark_partition_id()).checkpoint()
    in_part = Window.partitionBy("__part", key).orderBy(*orders)
    local = tagged.withColumns({
        **{f"__prev_{i}": F.lag(v).over(in_part) for i, v in enumerate(values)},
        "__head": F.lag(F.lit(True)).over(in_part).isNull(),
    })
    row = F.struct(
        F.col(key).alias("k"),
        *[F.col(o).alias(f"o{i}") for i, o in enumerate(orders)],
        *[F.col(v).alias(f"v{i}") for i, v in enumerate(values)],
    )
    last = tagged.groupBy("__part").agg(F.max(row).alias("__last"))
    # One row per partition: the last row of the nearest earlier non-empty partition.
    earlier = last.select("__part", F.lag("__last").over(Window.orderBy("__part")).alias("__before"))
    joined = local.join(F.broadcast(earlier), "__part", "left")
    same_key = F.col("__before").isNotNull() & F.col("__before.k").eqNullSafe(F.col(key))
    carried = F.coalesce(F.col("__head") & same_key, F.lit(False))
    return joined.select(
        *df.columns,
        *[
            F.when(carried, F.col(f"__before.v{i}")).otherwise(F.col(f"__prev_{i}")).alias(f"previous_{v}")
            for i, v in enumerate(values)
        ],
        (F.col("__head") & ~carried).alias("is_first"),
    )
