"""Hourly departure demand per station and weekday, for rebalancing plans.

Over the current version of each closed trip starting at a listed station on
a day the station was open (opened_on up to closed_on, or open-ended): the
departures per ISO weekday (1 = Monday) and hour, the number of such open
days of that weekday within the trip data's days, and their mean.  The
calendar is built per station from the station list (stations x days rows),
and both sides are aggregated before they meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.jobs.common import read_feed
from dockyard.operators.latest import LATEST_BY_JOIN_SQL, latest_versions
from dockyard.session import reliable_checkpoints

STATION_HOURLY_DEMAND_SQL = """
WITH latest AS (""" + LATEST_BY_JOIN_SQL.format(table="trips", key="trip_id", version="recorded_at") + """),
closed AS (SELECT * FROM latest WHERE end_time IS NOT NULL),
span AS (SELECT MIN(CAST(start_time AS DATE)) AS d0, MAX(CAST(start_time AS DATE)) AS d1 FROM closed),
open_days AS (
  SELECT s.station_id, CAST(g.d AS DATE) AS day
  FROM stations s, span,
       LATERAL (SELECT unnest(generate_series(CAST(GREATEST(s.opened_on, span.d0) AS TIMESTAMP),
                                              CAST(LEAST(COALESCE(s.closed_on, span.d1), span.d1) AS TIMESTAMP),
                                              INTERVAL 1 DAY)) AS d) g),
days AS (SELECT station_id, CAST(isodow(day) AS INTEGER) AS weekday, COUNT(*) AS open_days
         FROM open_days GROUP BY 1, 2),
dep AS (SELECT c.start_station_id AS station_id, CAST(isodow(CAST(c.start_time AS DATE)) AS INTEGER) AS weekday,
               CAST(hour(c.start_time) AS INTEGER) AS start_hour, COUNT(*) AS departures
        FROM closed c JOIN open_days o
          ON c.start_station_id = o.station_id AND CAST(c.start_time AS DATE) = o.day
        GROUP BY 1, 2, 3)
SELECT d.station_id, d.weekday, d.start_hour, d.departures, n.open_days,
       d.departures / n.open_days AS mean_departures
FROM dep d JOIN days n ON d.station_id = n.station_id AND d.weekday = n.weekday
"""


def iso_weekday(day):
    """ISO weekday of a date: 1 = Monday ... 7 = Sunday."""
    return ((F.dayofweek(day) + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")


def station_hourly_demand_of(trips: DataFrame, stations: DataFrame) -> DataFrame:
    keep = ["trip_id", "recorded_at", "start_station_id", "start_time", "end_time"]
    closed = latest_versions(trips.select(*keep), "trip_id", "recorded_at").where(F.col("end_time").isNotNull())
    reliable_checkpoints(trips.sparkSession)
    # Departures per station, day and hour, kept, so that the trips are worked through once for both results.
    starts = (
        closed.groupBy(
            F.col("start_station_id").alias("station_id"),
            F.to_date("start_time").alias("day"),
            F.hour("start_time").alias("start_hour"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    # The days the trip data covers: two values, read on the driver.
    span = starts.agg(F.min("day").alias("d0"), F.max("day").alias("d1")).first()
    d0, d1 = F.lit(span.d0), F.lit(span.d1)
    first = F.greatest(F.col("opened_on"), d0)
    last = F.least(F.coalesce(F.col("closed_on"), d1), d1)
    open_days = stations.where(first <= last).select(
        "station_id", F.explode(F.sequence(first, last)).alias("day")
    )
    days = open_days.groupBy("station_id", iso_weekday(F.col("day")).alias("weekday")).agg(
        F.count(F.lit(1)).alias("open_days")
    )
    dep = (
        starts.join(open_days, ["station_id", "day"], "left_semi")
        .groupBy("station_id", iso_weekday(F.col("day")).alias("weekday"), "start_hour")
        .agg(F.sum("n").alias("departures"))
    )
    return dep.join(days, ["station_id", "weekday"]).select(
        "station_id", "weekday", "start_hour", "departures", "open_days",
        (F.col("departures") / F.col("open_days")).alias("mean_departures"),
    )


def station_hourly_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departures per station, weekday and hour over the station's open days, and their mean."""
    return station_hourly_demand_of(read_feed(spark, source_dir, "trips"), read_feed(spark, source_dir, "stations"))
