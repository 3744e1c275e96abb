"""Dock availability per station and day, from the dock snapshots.

Snapshots arrive out of order, late and sometimes twice; rows equal in
(station_id, reported_at) are copies, so each snapshot is counted once.  A
reading of -1 means the dock could not count its bikes: such snapshots are
counted apart and left out of the bike figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.jobs.common import read_feed

# Per station and report day: snapshots, uncounted (-1) readings, snapshots with
# no bike to rent, with no free dock, and the mean count of bikes among valid readings.
STATION_DAILY_AVAILABILITY_SQL = """
WITH snap AS (SELECT DISTINCT * FROM station_status)
SELECT station_id, CAST(reported_at AS DATE) AS report_date,
       COUNT(*) AS n_snapshots,
       COUNT(*) FILTER (WHERE bikes_available < 0) AS n_uncounted,
       COUNT(*) FILTER (WHERE bikes_available = 0) AS n_empty,
       COUNT(*) FILTER (WHERE docks_available = 0) AS n_full,
       AVG(bikes_available) FILTER (WHERE bikes_available >= 0) AS avg_bikes
FROM snap
GROUP BY station_id, CAST(reported_at AS DATE)
"""


def station_daily_availability_of(status: DataFrame) -> DataFrame:
    """The availability summary of a snapshot DataFrame.

    Two aggregations, each combined map side: copies collapse per
    (station_id, reported_at), so a station or a day holding a large share of
    all snapshots is spread over its many report times; the daily figures then
    shuffle only one partial row per task and (station, day).
    """
    snaps = status.groupBy("station_id", "reported_at").agg(
        F.first("bikes_available").alias("bikes"), F.first("docks_available").alias("docks")
    )
    valid = F.col("bikes") >= 0
    return snaps.groupBy("station_id", F.to_date("reported_at").alias("report_date")).agg(
        F.count(F.lit(1)).alias("n_snapshots"),
        F.count_if(F.col("bikes") < 0).alias("n_uncounted"),
        F.count_if(F.col("bikes") == 0).alias("n_empty"),
        F.count_if(F.col("docks") == 0).alias("n_full"),
        F.avg(F.when(valid, F.col("bikes"))).alias("avg_bikes"),
    )


def station_daily_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station and day: snapshots, uncounted readings, empty and full docks, mean bikes."""
    return station_daily_availability_of(read_feed(spark, source_dir, "station_status"))
