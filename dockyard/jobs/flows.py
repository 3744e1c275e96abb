"""Daily flow balance per dock station: departures, arrivals and their net.

Over the current version of each closed trip: a departure counts on the
start station and the day of start_time, an arrival on the end station and
the day of end_time; off-dock ends and starts count nowhere.  Stations
missing from the station list (workshop docks) are kept and flagged.  Both
sides are aggregated before they meet, so the join only pairs one row per
station and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.jobs.common import read_feed
from dockyard.operators.latest import LATEST_BY_JOIN_SQL, latest_versions

STATION_FLOW_BALANCE_SQL = """
WITH latest AS (""" + LATEST_BY_JOIN_SQL.format(table="trips", key="trip_id", version="recorded_at") + """),
closed AS (SELECT * FROM latest WHERE end_time IS NOT NULL),
dep AS (SELECT start_station_id AS station_id, CAST(start_time AS DATE) AS day, COUNT(*) AS departures
        FROM closed WHERE start_station_id IS NOT NULL GROUP BY 1, 2),
arr AS (SELECT end_station_id AS station_id, CAST(end_time AS DATE) AS day, COUNT(*) AS arrivals
        FROM closed WHERE end_station_id IS NOT NULL GROUP BY 1, 2),
f AS (SELECT COALESCE(d.station_id, a.station_id) AS station_id, COALESCE(d.day, a.day) AS day,
             COALESCE(departures, 0) AS departures, COALESCE(arrivals, 0) AS arrivals
      FROM dep d FULL OUTER JOIN arr a ON d.station_id = a.station_id AND d.day = a.day)
SELECT station_id, day, departures, arrivals, arrivals - departures AS net,
       station_id IN (SELECT station_id FROM stations) AS is_known
FROM f
"""


def station_flow_balance_of(trips: DataFrame, stations: DataFrame) -> DataFrame:
    keep = ["trip_id", "recorded_at", "start_time", "end_time", "start_station_id", "end_station_id"]
    closed = latest_versions(trips.select(*keep), "trip_id", "recorded_at").where(F.col("end_time").isNotNull())
    dep = (
        closed.where(F.col("start_station_id").isNotNull())
        .groupBy(F.col("start_station_id").alias("station_id"), F.to_date("start_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    arr = (
        closed.where(F.col("end_station_id").isNotNull())
        .groupBy(F.col("end_station_id").alias("station_id"), F.to_date("end_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    known = stations.select("station_id").distinct().withColumn("is_known", F.lit(True))
    flows = dep.join(arr, ["station_id", "day"], "full_outer").select(
        "station_id", "day",
        F.coalesce("departures", F.lit(0)).alias("departures"),
        F.coalesce("arrivals", F.lit(0)).alias("arrivals"),
    )
    return flows.join(known, "station_id", "left").select(
        "station_id", "day", "departures", "arrivals",
        (F.col("arrivals") - F.col("departures")).alias("net"),
        F.coalesce("is_known", F.lit(False)).alias("is_known"),
    )


def station_flow_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departures, arrivals and net flow per station and day; unknown docks flagged."""
    return station_flow_balance_of(read_feed(spark, source_dir, "trips"), read_feed(spark, source_dir, "stations"))
