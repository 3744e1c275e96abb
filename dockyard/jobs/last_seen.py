"""Where each bike was last seen, and bikes to look for.

Per bike of the fleet list or seen in trips: closed trips (latest version),
the last one (greatest end_time, trip_id breaking ties) with its end dock,
whether the bike rode after its retirement day, and whether it has been
unseen for 30 days before the end of the data (the greatest end_time of all
closed trips, so the report is the same whenever it runs).  A bike holding a
large share of all trips is combined map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.jobs.common import read_feed
from dockyard.operators.latest import LATEST_BY_JOIN_SQL, latest_versions
from dockyard.session import reliable_checkpoints

UNSEEN_DAYS = 30

BIKE_LAST_SEEN_SQL = """
WITH latest AS (""" + LATEST_BY_JOIN_SQL.format(table="trips", key="trip_id", version="recorded_at") + """),
closed AS (SELECT * FROM latest WHERE end_time IS NOT NULL),
data_end AS (SELECT MAX(end_time) AS t FROM closed),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY bike_id ORDER BY end_time DESC, trip_id DESC) AS rn
  FROM closed WHERE bike_id IS NOT NULL),
per_bike AS (
  SELECT bike_id, COUNT(*) AS n_trips,
         MAX(CASE WHEN rn = 1 THEN trip_id END) AS last_trip_id,
         MAX(end_time) AS last_end_time,
         MAX(CASE WHEN rn = 1 THEN end_station_id END) AS last_end_station_id,
         MAX(start_time) AS last_start_time
  FROM ranked GROUP BY bike_id)
SELECT COALESCE(p.bike_id, b.bike_id) AS bike_id,
       b.bike_id IS NOT NULL AS is_listed,
       COALESCE(p.n_trips, 0) AS n_trips,
       p.last_trip_id, p.last_end_time, p.last_end_station_id,
       CASE WHEN b.bike_id IS NULL THEN NULL
            ELSE COALESCE(b.retired_on IS NOT NULL AND CAST(p.last_start_time AS DATE) > b.retired_on, false)
       END AS rode_after_retirement,
       p.last_end_time IS NULL
         OR p.last_end_time < (SELECT t FROM data_end) - INTERVAL 30 DAY AS unseen_30_days
FROM per_bike p FULL OUTER JOIN bikes b ON p.bike_id = b.bike_id
"""


def bike_last_seen_of(trips: DataFrame, bikes: DataFrame) -> DataFrame:
    keep = ["trip_id", "recorded_at", "bike_id", "start_time", "end_time", "end_station_id"]
    closed = latest_versions(trips.select(*keep), "trip_id", "recorded_at").where(F.col("end_time").isNotNull())
    reliable_checkpoints(trips.sparkSession)
    # One row per bike, kept, so that the trips are worked through once for both results.
    per_bike = (
        closed.groupBy("bike_id")
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.max(F.struct("end_time", "trip_id", "end_station_id")).alias("last"),
            F.max("start_time").alias("last_start_time"),
        )
        .checkpoint()
    )
    # The end of the data: one value, read on the driver as text, which no session time zone changes.
    data_end = per_bike.agg(F.max("last.end_time").cast("string")).first()[0]
    per_bike = per_bike.where(F.col("bike_id").isNotNull())
    listed = bikes.select("bike_id", F.lit(True).alias("listed"), "retired_on")
    joined = per_bike.join(listed, "bike_id", "full_outer")
    cutoff = F.lit(data_end).cast("timestamp_ntz") - F.expr(f"INTERVAL '{UNSEEN_DAYS}' DAY")
    rode_after = F.coalesce(
        F.col("retired_on").isNotNull() & (F.to_date("last_start_time") > F.col("retired_on")), F.lit(False)
    )
    return joined.select(
        "bike_id",
        F.coalesce("listed", F.lit(False)).alias("is_listed"),
        F.coalesce("n_trips", F.lit(0)).cast("bigint").alias("n_trips"),
        F.col("last.trip_id").alias("last_trip_id"),
        F.col("last.end_time").alias("last_end_time"),
        F.col("last.end_station_id").alias("last_end_station_id"),
        F.when(F.col("listed").isNotNull(), rode_after).alias("rode_after_retirement"),
        (F.col("last.end_time").isNull() | (F.col("last.end_time") < cutoff)).alias("unseen_30_days"),
    )


def bike_last_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per bike: trips, last trip and dock, riding after retirement, unseen for 30 days."""
    return bike_last_seen_of(read_feed(spark, source_dir, "trips"), read_feed(spark, source_dir, "bikes"))
