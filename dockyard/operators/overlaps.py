"""Pairs of periods that overlap, without comparing all periods of a group.

Time is cut into bins, in several widths.  A period belongs to the narrowest width that it doesn't outlast, so
it touches two bins at most.  Every period also stands in the one bin of each width in which it starts.
Of two overlapping periods the later one starts while the earlier one lasts, that is, in a bin that the
earlier one touches: an ordinary join on group, width and bin finds each pair exactly once.  Periods
that meet in a bin but don't overlap are few, as no bin is much wider than the periods in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NARROWEST = 900
STEP = 4
WIDTHS = 14  # the widest bins last some two thousand years


def _seconds(time: Column) -> Column:
    """Whole seconds of wall-clock time since 2000."""
    days = F.datediff(time, F.lit("2000-01-01").cast("date")).cast("long")
    return days * 86_400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.floor(F.date_part(F.lit("SECOND"), time)).cast("long")


def overlapping_pairs(df: DataFrame, group: str, key: str, start: str, end: str) -> DataFrame:
    """(key, other_key, group, overlap_from, overlap_to): each pair of periods of one group with a common moment.

    A period holds its start but not its end.  ``key`` is the period that starts earlier, or the smaller key if
    both start together; keys are unique.  Periods without a group, start or end, or that end before they have lasted, have no pairs.
    """
    periods = df.where(F.col(group).isNotNull() & (F.col(end) > F.col(start))).select(
        F.col(group).alias("g"), F.col(key).alias("k"), F.col(start).alias("a"), F.col(end).alias("b"),
        _seconds(F.col(start)).alias("first"), _seconds(F.col(end)).alias("last"),
    )
    widths = [NARROWEST * STEP**i for i in range(WIDTHS)]
    width = F.coalesce(*(F.when(F.col("last") - F.col("first") < w, F.lit(w)) for w in widths), F.lit(widths[-1]))
    earlier = periods.withColumn("width", width).withColumn(
        "bin", F.explode(F.sequence(F.floor(F.col("first") / F.col("width")), F.floor(F.col("last") / F.col("width"))))
    )
    used = sorted(r["width"] for r in earlier.select("width").distinct().collect())  # WIDTHS at most
    later = periods.withColumn("width", F.explode(F.array(*(F.lit(w) for w in used)) if used else F.array().cast("array<bigint>")))
    later = later.withColumn("bin", F.floor(F.col("first") / F.col("width")))
    x, y = earlier.alias("x"), later.alias("y")
    same = (F.col("x.g") == F.col("y.g")) & (F.col("x.width") == F.col("y.width")) & (F.col("x.bin") == F.col("y.bin"))
    order = F.struct("x.a", "x.k") < F.struct("y.a", "y.k")
    return x.join(y, same & order & (F.col("y.a") < F.col("x.b"))).select(
        F.col("x.k").alias(key), F.col("y.k").alias(f"other_{key}"), F.col("x.g").alias(group),
        F.col("y.a").alias("overlap_from"), F.least("x.b", "y.b").alias("overlap_to"),
    )
