"""Member trips per day and the rider's plan at trip time.

Each closed trip (latest version) of a member account is joined as of its
start_time with the rider profile version in force then, so a trip counts
under the plan the rider had when riding, not under today's plan.  Plan
labels are normalised as in :mod:`dockyard.jobs.rider_plans`; trips before an
account's first profile version have no plan (null).  The few very active
corporate accounts are spread by the as-of join's range partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.jobs.common import read_feed
from dockyard.jobs.rider_plans import normalize_plan
from dockyard.operators.asof import asof_join
from dockyard.operators.latest import LATEST_BY_JOIN_SQL, latest_versions

TRIPS_BY_RIDER_PLAN_SQL = """
WITH latest AS (""" + LATEST_BY_JOIN_SQL.format(table="trips", key="trip_id", version="recorded_at") + """),
t AS (SELECT * FROM latest WHERE end_time IS NOT NULL AND rider_id IS NOT NULL),
v AS (SELECT DISTINCT rider_id, updated_at, plan FROM riders),
j AS (SELECT t.start_time, t.fare, t.rider_id, v.plan
      FROM t ASOF LEFT JOIN v ON t.rider_id = v.rider_id AND t.start_time >= v.updated_at)
SELECT CAST(start_time AS DATE) AS trip_date,
       trim(regexp_replace(lower(plan), '[\\s_-]+', ' ', 'g')) AS plan,
       COUNT(*) AS n_trips, COUNT(DISTINCT rider_id) AS n_riders, SUM(fare) AS revenue
FROM j
GROUP BY 1, 2
"""


def trips_by_rider_plan_of(trips: DataFrame, riders: DataFrame, *, partitions: int | None = None) -> DataFrame:
    keep = ["trip_id", "recorded_at", "rider_id", "start_time", "end_time", "fare"]
    member_trips = (
        latest_versions(trips.select(*keep), "trip_id", "recorded_at")
        .where(F.col("end_time").isNotNull() & F.col("rider_id").isNotNull())
        .select("rider_id", "start_time", "fare")
    )
    versions = riders.select("rider_id", F.col("updated_at"), F.col("plan").alias("plan_then"))
    joined = asof_join(member_trips, versions, "rider_id", "start_time", "updated_at", ["plan_then"],
                       partitions=partitions)
    return joined.groupBy(
        F.to_date("start_time").alias("trip_date"), normalize_plan("plan_then").alias("plan")
    ).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_distinct("rider_id").alias("n_riders"),
        F.sum("fare").alias("revenue"),
    )


def trips_by_rider_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Member trips, riders and fares per day and plan held at trip time."""
    return trips_by_rider_plan_of(read_feed(spark, source_dir, "trips"), read_feed(spark, source_dir, "riders"))
