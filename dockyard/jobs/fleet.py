"""Fleet use per bike and day: trips, seconds ridden, and whether the bike was in service.

Over the current version of each closed trip with a known bike, counted on
the day of start_time.  Seconds ridden are whole seconds of the exact elapsed
time; a trip ending before it starts adds none.  ``in_service`` tells whether
the day lies between the bike's commissioned_on and retired_on (open end when
not retired); it is null for bikes missing from the fleet list, which are
kept and flagged by ``is_known``.  Trips are aggregated per bike and day before
meeting the fleet list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.jobs.common import read_feed
from dockyard.operators.latest import LATEST_BY_JOIN_SQL, latest_versions

BIKE_DAILY_USE_SQL = """
WITH latest AS (""" + LATEST_BY_JOIN_SQL.format(table="trips", key="trip_id", version="recorded_at") + """),
closed AS (SELECT bike_id, CAST(start_time AS DATE) AS day,
                  date_diff('microsecond', start_time, end_time) AS us
           FROM latest WHERE end_time IS NOT NULL AND bike_id IS NOT NULL),
agg AS (SELECT bike_id, day, COUNT(*) AS n_trips,
               CAST(SUM(CASE WHEN us >= 0 THEN us // 1000000 ELSE 0 END) AS BIGINT) AS ride_sec
        FROM closed GROUP BY 1, 2)
SELECT a.bike_id, a.day, a.n_trips, a.ride_sec,
       b.bike_id IS NOT NULL AS is_known,
       CASE WHEN b.bike_id IS NULL THEN NULL
            ELSE a.day >= b.commissioned_on AND (b.retired_on IS NULL OR a.day <= b.retired_on) END AS in_service
FROM agg a LEFT JOIN bikes b ON a.bike_id = b.bike_id
"""


def bike_daily_use_of(trips: DataFrame, bikes: DataFrame) -> DataFrame:
    keep = ["trip_id", "recorded_at", "bike_id", "start_time", "end_time"]
    closed = (
        latest_versions(trips.select(*keep), "trip_id", "recorded_at")
        .where(F.col("end_time").isNotNull() & F.col("bike_id").isNotNull())
        .select(
            "bike_id",
            F.to_date("start_time").alias("day"),
            F.timestamp_diff("MICROSECOND", F.col("start_time"), F.col("end_time")).alias("us"),
        )
    )
    whole_sec = F.when(F.col("us") >= 0, F.floor(F.col("us") / F.lit(1_000_000))).otherwise(F.lit(0)).cast("bigint")
    used = closed.groupBy("bike_id", "day").agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum(whole_sec).alias("ride_sec")
    )
    fleet = bikes.select(
        "bike_id", F.lit(True).alias("known"), "commissioned_on", "retired_on"
    )
    joined = used.join(fleet, "bike_id", "left")
    in_service = F.when(
        F.col("known").isNotNull(),
        (F.col("day") >= F.col("commissioned_on"))
        & (F.col("retired_on").isNull() | (F.col("day") <= F.col("retired_on"))),
    )
    return joined.select(
        "bike_id", "day", "n_trips", "ride_sec",
        F.coalesce("known", F.lit(False)).alias("is_known"),
        in_service.alias("in_service"),
    )


def bike_daily_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips and seconds ridden per bike and day, with the bike's service status."""
    return bike_daily_use_of(read_feed(spark, source_dir, "trips"), read_feed(spark, source_dir, "bikes"))
