"""Bike relocations: a bike starting a trip at another dock than where its
previous trip ended, so it was moved in between (by staff or by a van).

Over the current version of each closed trip with a known bike, in order of
start_time (trip_id breaks ties).  Both docks must be known: off-dock starts
and ends are not counted as moves.  The previous trip of a bike is found
without gathering a bike's history in one task (see
:mod:`dockyard.operators.previous`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.jobs.common import read_feed
from dockyard.operators.latest import LATEST_BY_JOIN_SQL, latest_versions
from dockyard.operators.previous import with_previous

BIKE_RELOCATIONS_SQL = """
WITH latest AS (""" + LATEST_BY_JOIN_SQL.format(table="trips", key="trip_id", version="recorded_at") + """),
l AS (SELECT bike_id, trip_id, start_time, start_station_id,
             LAG(trip_id) OVER w AS previous_trip_id,
             LAG(end_station_id) OVER w AS previous_end_station_id,
             LAG(end_time) OVER w AS previous_end_time
      FROM latest
      WHERE end_time IS NOT NULL AND bike_id IS NOT NULL
      WINDOW w AS (PARTITION BY bike_id ORDER BY start_time, trip_id))
SELECT * FROM l
WHERE previous_end_station_id IS NOT NULL AND start_station_id IS NOT NULL
  AND previous_end_station_id <> start_station_id
"""


def bike_relocations_of(trips: DataFrame, *, partitions: int | None = None) -> DataFrame:
    keep = ["trip_id", "recorded_at", "bike_id", "start_time", "end_time", "start_station_id", "end_station_id"]
    closed = (
        latest_versions(trips.select(*keep), "trip_id", "recorded_at")
        .where(F.col("end_time").isNotNull() & F.col("bike_id").isNotNull())
    )
    chained = with_previous(
        closed, "bike_id", ["start_time", "trip_id"], ["trip_id", "end_station_id", "end_time"],
        partitions=partitions,
    )
    moved = (
        F.col("previous_end_station_id").isNotNull()
        & F.col("start_station_id").isNotNull()
        & (F.col("previous_end_station_id") != F.col("start_station_id"))
    )
    return chained.where(moved).select(
        "bike_id", "trip_id", "start_time", "start_station_id",
        "previous_trip_id", "previous_end_station_id", "previous_end_time",
    )


def bike_relocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trip whose bike starts at another dock than where its previous trip ended."""
    return bike_relocations_of(read_feed(spark, source_dir, "trips"))
