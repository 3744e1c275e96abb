"""Current state of the feeds and reference validation.

* latest trip version per trip, current rider profile per account and latest
  dock snapshot per station, whatever order the records arrived in;
* keeping a current-trips or current-riders table up to date by merging
  delivery batches into it, in any order and with replays;
* trip records naming unknown stations, bikes or riders.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.jobs.common import read_feed
from dockyard.operators.latest import latest_by_join_sql, latest_versions
from dockyard.operators.merge import BUCKET_COLUMN, merge_latest
from dockyard.operators.references import MISSING_REFERENCES_SQL, missing_references

LATEST_TRIP_VERSIONS_SQL = latest_by_join_sql("trips", "trip_id", "recorded_at")
CURRENT_RIDER_PROFILES_SQL = latest_by_join_sql("riders", "rider_id", "updated_at")
LATEST_STATION_STATUS_SQL = latest_by_join_sql("station_status", "station_id", "reported_at")
TRIP_REFERENCE_CHECK_SQL = MISSING_REFERENCES_SQL


def latest_trip_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per trip: the record version with the latest recorded_at."""
    return latest_versions(read_feed(spark, source_dir, "trips"), "trip_id", "recorded_at")


def current_rider_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per account: the profile version with the latest updated_at."""
    return latest_versions(read_feed(spark, source_dir, "riders"), "rider_id", "updated_at")


def latest_station_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per station: the snapshot with the greatest reported_at."""
    return latest_versions(read_feed(spark, source_dir, "station_status"), "station_id", "reported_at")


def trip_reference_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trip record and check where a named station, bike or rider is unknown."""
    refs = {name: read_feed(spark, source_dir, name) for name in ("stations", "bikes", "riders")}
    return missing_references(read_feed(spark, source_dir, "trips"), refs)


START_MONTH = "start_month"


def upsert_trip_deliveries(spark: SparkSession, table: str, batches: Iterable[DataFrame]) -> DataFrame:
    """Merge trip delivery batches, one after another, into ``table`` keyed by trip_id.

    Each trip keeps the version with the latest ``recorded_at`` whatever order
    the batches come in; a replayed batch changes nothing.  The table is partitioned by
    ``start_month``, so a batch rewrites only the months its trips started in.  Returns
    the table's trip columns.
    """
    for batch in batches:
        rows = batch.withColumn(START_MONTH, F.date_format("start_time", "yyyy-MM"))
        merge_latest(spark, table, rows, "trip_id", "recorded_at", partition=START_MONTH)
    return spark.table(table).drop(START_MONTH)


def merge_rider_changes(
    spark: SparkSession, table: str, changes: DataFrame, *, buckets: int | None = None
) -> DataFrame:
    """Upsert rider profile changes into ``table`` by rider_id, newest version winning.

    New accounts are inserted; a change older than the stored version of its
    account is ignored, so applying the same changes twice is a no-op.
    Changes come from accounts of every age, so by default the table is rewritten whole; with
    ``buckets`` only the touched ones are, which pays off when a batch has far fewer accounts
    than the table has buckets.  Returns the table's rider columns.
    """
    merge_latest(spark, table, changes, "rider_id", "updated_at", buckets=buckets)
    return spark.table(table).drop(BUCKET_COLUMN)
