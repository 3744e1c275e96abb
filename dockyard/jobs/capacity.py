"""Dock counts above station capacity, per station and day.

A snapshot breaches capacity when its bikes plus free docks exceed the
station's docks (``capacity``), which points at a faulty dock controller or a
stale station list.  Snapshots are counted once (copies collapse per
station_id and reported_at); uncounted readings (-1 bikes) never breach;
virtual stations have no capacity and never breach, and are flagged by
``is_virtual``.  Stations missing from the station list keep their rows with
null capacity.  The station list is joined after copies collapse; adaptive
execution broadcasts it when its measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.jobs.common import read_feed

STATION_CAPACITY_BREACHES_SQL = """
WITH s AS (SELECT DISTINCT station_id, reported_at, bikes_available, docks_available FROM station_status),
j AS (SELECT s.*, st.capacity, st.is_virtual FROM s LEFT JOIN stations st ON s.station_id = st.station_id),
b AS (SELECT *, bikes_available >= 0 AND bikes_available + docks_available > capacity AS over FROM j)
SELECT station_id, CAST(reported_at AS DATE) AS report_date, capacity, is_virtual,
       COUNT(*) AS n_snapshots,
       COUNT(*) FILTER (WHERE over) AS n_over_capacity,
       MAX(bikes_available + docks_available - capacity) FILTER (WHERE over) AS max_excess
FROM b
GROUP BY 1, 2, 3, 4
"""


def station_capacity_breaches_of(status: DataFrame, stations: DataFrame) -> DataFrame:
    snaps = status.groupBy("station_id", "reported_at").agg(
        F.first("bikes_available").alias("bikes"), F.first("docks_available").alias("docks")
    )
    listed = stations.select("station_id", "capacity", "is_virtual")
    joined = snaps.join(listed, "station_id", "left")
    over = (F.col("bikes") >= 0) & (F.col("bikes") + F.col("docks") > F.col("capacity"))
    return joined.groupBy(
        "station_id", F.to_date("reported_at").alias("report_date"), "capacity", "is_virtual"
    ).agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.count_if(over).alias("n_over_capacity"),
        F.max(F.when(over, F.col("bikes") + F.col("docks") - F.col("capacity"))).alias("max_excess"),
    )


def station_capacity_breaches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshots and capacity breaches per station and day."""
    return station_capacity_breaches_of(
        read_feed(spark, source_dir, "station_status"), read_feed(spark, source_dir, "stations")
    )
