"""Differences between two tables that should hold the same rows, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.session import quote_ident


def table_differences(table: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """(key, difference, column_name), one row per difference between ``table`` and its ``copy``.

    ``missing``: only ``table`` holds the key; ``extra``: only ``copy`` does; ``changed``: both
    do, with one row per column that differs.  Two nulls are equal; a null differs from
    every value.  ``key`` must be unique and not null on both sides, and both must have the
    same columns.  One full join on the key; rows without differences go no further.
    """
    columns = [c for c in table.columns if c != key]
    if sorted(copy.columns) != sorted(table.columns):
        raise ValueError(f"the columns differ: {sorted(table.columns)} and {sorted(copy.columns)}")
    packed = lambda df, name: df.select(key, F.struct(F.lit(True).alias("held"), *map(quote_ident, columns)).alias(name))
    both = packed(table, "__ours").join(packed(copy, "__theirs"), key, "full")
    found = lambda difference, column: F.struct(
        F.lit(difference).alias("difference"), F.lit(column).cast("string").alias("column_name")
    )
    changed = F.array_compact(F.array(*(
        F.when(~F.col("__ours")[c].eqNullSafe(F.col("__theirs")[c]), found("changed", c)) for c in columns
    )))
    all_found = (
        F.when(F.col("__theirs").isNull(), F.array(found("missing", None)))
        .when(F.col("__ours").isNull(), F.array(found("extra", None)))
        .otherwise(changed)
    )
    return both.select(key, F.inline(all_found))
