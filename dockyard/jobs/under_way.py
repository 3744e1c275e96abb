"""The largest number of trips under way at one moment of each day.

Every trip adds one at its start and takes one away at its end, so the number under
way is a running total over time.  The total is cut into minutes: one small row per
minute carries it forward, and the moments inside a minute are summed on their own.
A minute holds at most 60 million distinct microseconds, however many trips there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockyard.jobs.common import read_feed
from dockyard.operators.latest import LATEST_BY_JOIN_SQL, latest_versions

PEAK_TRIPS_UNDER_WAY_SQL = """
WITH latest AS (""" + LATEST_BY_JOIN_SQL.format(table="trips", key="trip_id", version="recorded_at") + """),
ridden AS (SELECT start_time, end_time FROM latest WHERE end_time > start_time),
midnights AS (
  SELECT unnest(generate_series(date_trunc('day', MIN(start_time)), date_trunc('day', MAX(end_time)),
                                INTERVAL 1 DAY)) AS moment
  FROM ridden),
changes AS (
  SELECT moment, SUM(change) AS change
  FROM (SELECT start_time AS moment, 1 AS change FROM ridden
        UNION ALL SELECT end_time, -1 FROM ridden
        UNION ALL SELECT moment, 0 FROM midnights) c
  GROUP BY moment),
running AS (SELECT moment, SUM(change) OVER (ORDER BY moment) AS n FROM changes),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY CAST(moment AS DATE) ORDER BY n DESC, moment) AS place FROM running)
SELECT CAST(moment AS DATE) AS trip_date, CAST(n AS BIGINT) AS peak_trips, CAST(moment AS TIMESTAMP) AS peak_at
FROM ranked WHERE place = 1
"""


def peak_trips_under_way_of(trips: DataFrame) -> DataFrame:
    """Peaks per calendar date of a trip-records DataFrame (any number of versions per trip).

    A trip counts from its start up to, not including, its end.  Days without trips
    between the first and the last one have a peak of 0 at midnight.
    """
    times = latest_versions(trips.select("trip_id", "recorded_at", "start_time", "end_time"), "trip_id", "recorded_at")
    ridden = times.where(F.col("end_time") > F.col("start_time"))
    moment = lambda at, change: F.struct(F.col(at).alias("moment"), F.lit(change).cast("bigint").alias("change"))
    changes = (
        ridden.select(F.inline(F.array(moment("start_time", 1), moment("end_time", -1))))
        .groupBy("moment").agg(F.sum("change").alias("change"))
    )
    days = changes.agg(F.to_date(F.min("moment")).alias("first"), F.to_date(F.max("moment")).alias("last"))
    midnights = days.select(F.explode(F.sequence("first", "last").cast("array<timestamp_ntz>")).alias("moment"))
    minute = F.struct(F.to_date("moment").alias("day"), (F.hour("moment") * 60 + F.minute("moment")).alias("of_day"))
    changes = changes.unionByName(midnights.withColumn("change", F.lit(0).cast("bigint"))).withColumn("minute", minute)

    # One row per minute of the calendar: half a million a year, so one task can sum them.
    before = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = changes.groupBy("minute").agg(F.sum("change").alias("net")).select(
        "minute", F.coalesce(F.sum("net").over(before), F.lit(0)).alias("carried")
    )
    # Several changes at one moment (a midnight and a trip's start) take effect together.
    so_far = Window.partitionBy("minute").orderBy("moment").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = changes.join(carried, "minute").select(
        "moment", (F.col("carried") + F.sum("change").over(so_far)).alias("n")
    )
    # The least of (-n, moment) is the greatest n at its earliest moment.
    peak = F.min(F.struct((-F.col("n")).alias("n"), "moment")).alias("peak")
    return running.groupBy(F.to_date("moment").alias("trip_date")).agg(peak).select(
        "trip_date", (-F.col("peak.n")).alias("peak_trips"), F.col("peak.moment").alias("peak_at")
    )


def peak_trips_under_way(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, the most trips under way at once and when that was reached first."""
    return peak_trips_under_way_of(read_feed(spark, source_dir, "trips"))
