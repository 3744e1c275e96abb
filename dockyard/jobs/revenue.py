"""Daily trips and fares per rider type, over the current version of each trip.

Re-delivered and open records are first collapsed to each trip's latest
version; trips still open (no end_time) are left out.  Rider types arrive as
``member``, `` Member``, ``MEMBER`` and so on: they are trimmed and lower-cased,
and a missing type stays a group of its own.  Fares are summed as decimals, so
the totals are exact to the cent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions.text import clean_label
from dockyard.functions.time import calendar_date
from dockyard.jobs.common import read_feed
from dockyard.operators.latest import LATEST_BY_JOIN_SQL, latest_versions

# Per start day and cleaned rider type: closed trips, fares charged, refunds.
DAILY_RIDER_TYPE_REVENUE_SQL = """
WITH latest AS (""" + LATEST_BY_JOIN_SQL.format(table="trips", key="trip_id", version="recorded_at") + """)
SELECT CAST(start_time AS DATE) AS trip_date,
       lower(regexp_replace(rider_type, '^\\s+|\\s+$', '', 'g')) AS rider_type,
       COUNT(*) AS n_trips,
       SUM(fare) AS revenue,
       COUNT(*) FILTER (WHERE fare < 0) AS n_refunds
FROM latest
WHERE end_time IS NOT NULL
GROUP BY 1, 2
"""


def daily_rider_type_revenue_of(trips: DataFrame) -> DataFrame:
    """The daily summary of a trip-records DataFrame (any number of versions per trip)."""
    keep = ["trip_id", "recorded_at", "start_time", "end_time", "rider_type", "fare"]
    current = latest_versions(trips.select(*keep), "trip_id", "recorded_at")
    return (
        current.where(F.col("end_time").isNotNull())
        .groupBy(calendar_date("start_time").alias("trip_date"), clean_label("rider_type").alias("rider_type"))
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.sum("fare").alias("revenue"),
            F.count_if(F.col("fare") < 0).alias("n_refunds"),
        )
    )


def daily_rider_type_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed trips, fares and refunds per start day and rider type."""
    return daily_rider_type_revenue_of(read_feed(spark, source_dir, "trips"))
