"""Rider retention by signup month.

Accounts are grouped by the month of signup_date in their current profile
(latest version).  For each later (or the same) calendar month in which an
account made at least one closed trip (latest trip version, by start month),
the account counts once as active.  Trips are reduced to distinct (rider,
month) pairs before meeting the profiles, so the very active accounts
collapse early.  Trips by accounts missing from the rider feed are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.jobs.common import read_feed
from dockyard.operators.latest import LATEST_BY_JOIN_SQL, latest_versions

RIDER_RETENTION_SQL = """
WITH latest AS (""" + LATEST_BY_JOIN_SQL.format(table="trips", key="trip_id", version="recorded_at") + """),
profiles AS (""" + LATEST_BY_JOIN_SQL.format(table="riders", key="rider_id", version="updated_at") + """),
cohort AS (SELECT rider_id, strftime(signup_date, '%Y-%m') AS signup_month FROM profiles),
sizes AS (SELECT signup_month, COUNT(*) AS cohort_size FROM cohort GROUP BY 1),
active AS (SELECT DISTINCT rider_id, strftime(start_time, '%Y-%m') AS activity_month
           FROM latest WHERE end_time IS NOT NULL AND rider_id IS NOT NULL)
SELECT c.signup_month, a.activity_month, COUNT(*) AS n_active, s.cohort_size
FROM active a JOIN cohort c ON a.rider_id = c.rider_id JOIN sizes s ON c.signup_month = s.signup_month
WHERE a.activity_month >= c.signup_month
GROUP BY 1, 2, 4
"""


def rider_retention_of(trips: DataFrame, riders: DataFrame) -> DataFrame:
    profiles = latest_versions(riders.select("rider_id", "updated_at", "signup_date"), "rider_id", "updated_at")
    cohort = profiles.select("rider_id", F.date_format("signup_date", "yyyy-MM").alias("signup_month"))
    sizes = cohort.groupBy("signup_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    keep = ["trip_id", "recorded_at", "rider_id", "start_time", "end_time"]
    active = (
        latest_versions(trips.select(*keep), "trip_id", "recorded_at")
        .where(F.col("end_time").isNotNull() & F.col("rider_id").isNotNull())
        .select("rider_id", F.date_format("start_time", "yyyy-MM").alias("activity_month"))
        .distinct()
    )
    return (
        active.join(cohort, "rider_id")
        .where(F.col("activity_month") >= F.col("signup_month"))
        .groupBy("signup_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("n_active"))
        .join(sizes, "signup_month")
        .select("signup_month", "activity_month", "n_active", "cohort_size")
    )


def rider_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active accounts per signup month and later month, with the cohort size."""
    return rider_retention_of(read_feed(spark, source_dir, "trips"), read_feed(spark, source_dir, "riders"))
