"""How many different riders were active lately, from daily summaries that can be added up.

A summary is a HyperLogLog sketch of a day's riders in one district: a few kilobytes, however many
riders there are.  Sketches of several days merge into one that counts a rider once, so any period
is answered from the summaries alone.  Estimates have a standard error of 0.8 percent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.jobs.common import read_feed
from dockyard.session import new_run_dir
from dockyard.sources.load import spread_by

LG_REGISTERS = 14
SUMMARY = "district string, riders binary, trip_date date"

# Exact numbers, which the estimates stay close to.
ACTIVE_RIDERS_EXACT_SQL = """
WITH a AS (
  SELECT DISTINCT CAST(start_time AS DATE) AS trip_date, s.district, t.rider_id
  FROM trips t LEFT JOIN stations s ON t.start_station_id = s.station_id WHERE t.rider_id IS NOT NULL),
d AS (SELECT DISTINCT trip_date, district FROM a)
SELECT d.trip_date, d.district, CAST(COUNT(DISTINCT rider_id) FILTER (WHERE a.trip_date > d.trip_date - 7) AS DOUBLE) AS riders_7d,
       CAST(COUNT(DISTINCT rider_id) AS DOUBLE) AS riders_28d
FROM d JOIN a ON a.district IS NOT DISTINCT FROM d.district AND a.trip_date BETWEEN d.trip_date - 27 AND d.trip_date
GROUP BY ALL
"""


def summarise_days(trips: DataFrame, stations: DataFrame, folder: str) -> None:
    """Store one summary per district and date of ``trips``; those of other dates stay as they are."""
    places = stations.select("station_id", "district")  # a list of stations, some hundred rows
    days = (
        trips.where("rider_id IS NOT NULL").select("start_station_id", "rider_id", F.to_date("start_time").alias("trip_date")).distinct()
        .join(places, F.col("start_station_id") == F.col("station_id"), "left")
        .groupBy("trip_date", "district").agg(F.hll_sketch_agg("rider_id", LG_REGISTERS).alias("riders"))
    )
    writer = spread_by(days, ["trip_date"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("trip_date").parquet(folder)


def active_riders(spark: SparkSession, folder: str, periods: dict[str, int]) -> DataFrame:
    """Per summarised date and district, the riders active on that date or the days before it.

    ``periods`` maps the name of a result column to its number of days.
    """
    days = spark.read.schema(SUMMARY).parquet(folder)
    longest = max(periods.values())
    # A day's summary counts for the dates that follow it; only dates with activity of their own are reported.
    ahead = days.withColumn("ago", F.explode(F.sequence(F.lit(0), F.lit(longest - 1))))
    ahead = ahead.withColumn("trip_date", F.date_add("trip_date", F.col("ago")))
    merged = ahead.groupBy("trip_date", "district").agg(
        F.min("ago").alias("last"),
        *(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < n, F.col("riders")))).cast("double").alias(name)
          for name, n in periods.items()),
    )
    return merged.where("last = 0").select("trip_date", "district", *periods)


def active_riders_rolling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Riders active in the last 7 and 28 days, per district and date."""
    folder = new_run_dir(spark, "active-riders")
    summarise_days(read_feed(spark, source_dir, "trips"), read_feed(spark, source_dir, "stations"), folder)
    return active_riders(spark, folder, {"riders_7d": 7, "riders_28d": 28})
