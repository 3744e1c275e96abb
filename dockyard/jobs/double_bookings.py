"""Trips that claim the same bike at the same time: wrong bike numbers or wrong return times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockyard.jobs.common import read_feed
from dockyard.operators.latest import latest_by_join_sql, latest_versions
from dockyard.operators.overlaps import overlapping_pairs

BIKE_DOUBLE_BOOKINGS_SQL = f"""
WITH t AS (
  SELECT trip_id, bike_id, start_time, end_time FROM ({latest_by_join_sql("trips", "trip_id", "recorded_at")}) l
  WHERE bike_id IS NOT NULL AND end_time > start_time)
SELECT a.trip_id, b.trip_id AS other_trip_id, a.bike_id, b.start_time AS overlap_from, LEAST(a.end_time, b.end_time) AS overlap_to
FROM t a JOIN t b ON a.bike_id = b.bike_id AND b.start_time < a.end_time
 AND (a.start_time < b.start_time OR a.start_time = b.start_time AND a.trip_id < b.trip_id)
"""


def bike_double_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per pair of trips with the same bike and a common moment, each trip in its latest version."""
    trips = read_feed(spark, source_dir, "trips").select("trip_id", "bike_id", "start_time", "end_time", "recorded_at")
    return overlapping_pairs(latest_versions(trips, "trip_id", "recorded_at"), "bike_id", "trip_id", "start_time", "end_time")
