"""The busiest routes between two stations, to plan cycle lanes and new docks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockyard.jobs.common import read_feed
from dockyard.operators.latest import latest_by_join_sql, latest_versions

MOST_ROUTES = 100

BUSIEST_ROUTES_SQL = f"""
SELECT month, start_station_id, end_station_id, n_trips, route_rank FROM (
  SELECT *, RANK() OVER (PARTITION BY month ORDER BY n_trips DESC) AS route_rank FROM (
    SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, start_station_id, end_station_id, COUNT(*) AS n_trips
    FROM ({latest_by_join_sql("trips", "trip_id", "recorded_at")}) l
    WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY ALL) c) r
WHERE route_rank <= {MOST_ROUTES}
"""


def busiest_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, the routes with the most trips; routes with equal numbers share a rank, and all of them appear.

    Trips are counted map side, so a month's ranking sees one row per route, and each task passes on only its own best.
    """
    trips = read_feed(spark, source_dir, "trips").select("trip_id", "start_station_id", "end_station_id", "start_time", "recorded_at")
    month = F.trunc("start_time", "month").alias("month")
    current = latest_versions(trips, "trip_id", "recorded_at").dropna(subset=["start_station_id", "end_station_id"])
    counts = current.groupBy(month, "start_station_id", "end_station_id").agg(F.count("*").alias("n_trips"))
    place = F.rank().over(Window.partitionBy("month").orderBy(F.desc("n_trips")))
    return counts.withColumn("route_rank", place.cast("long")).where(F.col("route_rank") <= MOST_ROUTES)
