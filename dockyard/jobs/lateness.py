"""Late trip records per export day.

A record is late when it was exported (recorded_at) more than a day after the
trip ended; late records matter to every daily result built before they
arrived.  Record versions are counted once (copies collapse per trip_id and
recorded_at); open records have no end and are never late.  Late records are
binned by how late they came: up to two days, up to seven, beyond.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.jobs.common import read_feed

DAY_US = 86_400_000_000

LATE_RECORD_REPORT_SQL = f"""
WITH v AS (SELECT DISTINCT trip_id, recorded_at, end_time FROM trips),
d AS (SELECT recorded_at, end_time, date_diff('microsecond', end_time, recorded_at) AS us FROM v)
SELECT CAST(recorded_at AS DATE) AS export_date,
       COUNT(*) AS n_records,
       COUNT(end_time) AS n_closed,
       COUNT(*) FILTER (WHERE us > {DAY_US}) AS n_late,
       COUNT(*) FILTER (WHERE us > {DAY_US} AND us <= {2 * DAY_US}) AS late_1_2_days,
       COUNT(*) FILTER (WHERE us > {2 * DAY_US} AND us <= {7 * DAY_US}) AS late_2_7_days,
       COUNT(*) FILTER (WHERE us > {7 * DAY_US}) AS late_over_7_days
FROM d
GROUP BY 1
"""


def late_record_report_of(trips: DataFrame) -> DataFrame:
    versions = trips.groupBy("trip_id", "recorded_at").agg(F.first("end_time").alias("end_time"))
    us = F.timestamp_diff("MICROSECOND", F.col("end_time"), F.col("recorded_at"))
    return versions.groupBy(F.to_date("recorded_at").alias("export_date")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count("end_time").alias("n_closed"),
        F.count_if(us > DAY_US).alias("n_late"),
        F.count_if((us > DAY_US) & (us <= 2 * DAY_US)).alias("late_1_2_days"),
        F.count_if((us > 2 * DAY_US) & (us <= 7 * DAY_US)).alias("late_2_7_days"),
        F.count_if(us > 7 * DAY_US).alias("late_over_7_days"),
    )


def late_record_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records, closed records and late records (binned by lateness) per export day."""
    return late_record_report_of(read_feed(spark, source_dir, "trips"))
