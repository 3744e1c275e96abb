"""Trip durations per start station and hour of day.

Over the current version of each closed trip: how many trips, how many end
before they start (clock or dock faults, kept as a count, left out of the
figures), and the median, 90th percentile and longest duration in whole
seconds of the exact elapsed time.

Percentiles are exact at every group size.  Spark's ``percentile_disc`` counts
equal values and combines the counts map side, so a station holding a large
share of all trips costs one entry per distinct second, not per trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.jobs.common import read_feed
from dockyard.operators.latest import LATEST_BY_JOIN_SQL, latest_versions

# The percentile is the value at 1-based rank ceil(p * n) among the
# non-negative durations in ascending order.
TRIP_DURATION_PROFILE_SQL = """
WITH latest AS (""" + LATEST_BY_JOIN_SQL.format(table="trips", key="trip_id", version="recorded_at") + """),
closed AS (
  SELECT start_station_id, CAST(hour(start_time) AS INTEGER) AS start_hour,
         date_diff('microsecond', start_time, end_time) AS us
  FROM latest WHERE end_time IS NOT NULL),
whole AS (SELECT *, CASE WHEN us >= 0 THEN us // 1000000 END AS d FROM closed),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY start_station_id, start_hour ORDER BY d) AS rn,
         COUNT(*) OVER (PARTITION BY start_station_id, start_hour) AS n
  FROM whole WHERE us >= 0)
SELECT c.start_station_id, c.start_hour, c.n_trips, c.n_negative,
       r.median_sec, r.p90_sec, r.max_sec
FROM (SELECT start_station_id, start_hour, COUNT(*) AS n_trips,
             COUNT(*) FILTER (WHERE us < 0) AS n_negative
      FROM whole GROUP BY 1, 2) c
LEFT JOIN (SELECT start_station_id, start_hour,
                  MAX(d) FILTER (WHERE rn = CAST(ceil(0.5 * n) AS BIGINT)) AS median_sec,
                  MAX(d) FILTER (WHERE rn = CAST(ceil(0.9 * n) AS BIGINT)) AS p90_sec,
                  MAX(d) AS max_sec
           FROM ranked GROUP BY 1, 2) r
  ON c.start_station_id IS NOT DISTINCT FROM r.start_station_id AND c.start_hour = r.start_hour
"""


def trip_duration_profile_of(trips: DataFrame) -> DataFrame:
    """The duration profile of a trip-records DataFrame (any number of versions per trip)."""
    keep = ["trip_id", "recorded_at", "start_station_id", "start_time", "end_time"]
    closed = (
        latest_versions(trips.select(*keep), "trip_id", "recorded_at")
        .where(F.col("end_time").isNotNull())
        .select(
            "start_station_id",
            F.hour("start_time").alias("start_hour"),
            F.timestamp_diff("MICROSECOND", F.col("start_time"), F.col("end_time")).alias("us"),
        )
    )
    # Whole seconds of the exact elapsed time; a trip ending before it starts has none.
    valid = F.when(F.col("us") >= 0, F.floor(F.col("us") / F.lit(1_000_000)).cast("bigint"))
    return closed.withColumn("sec", valid).groupBy("start_station_id", "start_hour").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_if(F.col("us") < 0).alias("n_negative"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY sec)").cast("bigint").alias("median_sec"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY sec)").cast("bigint").alias("p90_sec"),
        F.max("sec").alias("max_sec"),
    )


def trip_duration_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed-trip durations per start station and hour: counts, median, p90, longest."""
    return trip_duration_profile_of(read_feed(spark, source_dir, "trips"))
