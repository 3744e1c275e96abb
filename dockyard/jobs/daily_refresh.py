"""Daily trip figures kept up to date as trip files land.

Each run loads the files that are new, finds the days on which they change a trip, and
works out only those days again: first their figures, then the current trips (each trip once, in its
latest version, by start day).  Then the files count as loaded.  The export comes last: days
whose exported figures differ are replaced.  A run that was broken off anywhere has exported nothing
new, or part of the days at the very end, and can simply be started again with the same number.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.jobs.arrivals import commit_staged, stage_new_trip_files
from dockyard.operators.latest import latest_versions
from dockyard.session import stored
from dockyard.sources.formats import NULL_MARKER
from dockyard.sources.incremental import StagedLoad
from dockyard.sources.load import spread_by

CURRENT = "trip_id bigint, recorded_at timestamp_ntz, end_time timestamp_ntz, fare decimal(9,2), trip_date date"
DAILY = "n_trips bigint, n_open bigint, fare_total decimal(19,2), refreshed_in int, trip_date date"


def _replace_days(df: DataFrame, folder: str) -> None:
    writer = spread_by(df, ["trip_date"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("trip_date").parquet(folder)


def changed_trips(arrived: DataFrame, current: DataFrame) -> DataFrame:
    """(trip_id, last, days): trips that ``arrived`` adds to or changes in ``current``.

    ``last`` is the latest version, ``days`` the start days under which the trip is stored.
    A run broken off between two days can leave a moved trip under both; it counts as changed.
    """
    version = F.struct("recorded_at", "end_time", "fare", "trip_date")
    known = current.join(arrived.select("trip_id"), "trip_id", "left_semi")
    both = arrived.withColumn("known", F.lit(False)).unionByName(known.withColumn("known", F.lit(True)))
    trips = both.groupBy("trip_id").agg(
        F.max(version).alias("last"),
        F.max(F.when(F.col("known"), F.col("recorded_at"))).alias("exported"),
        F.collect_set(F.when(F.col("known"), F.col("trip_date"))).alias("days"),
    )
    newer = F.col("exported").isNull() | (F.col("exported") < F.col("last.recorded_at")) | (F.size("days") > 1)
    return trips.where(newer).select("trip_id", "last", "days")


def refresh_daily_trips(
    spark: SparkSession, landing: str, table: str, current: str, export: str, *, run: int, null_marker: str = NULL_MARKER
) -> int:
    """Load new trip files into ``table`` and bring the daily figures in ``export`` up to date.

    ``current`` and ``export`` are folders that only this job writes.  ``run`` numbers the
    run and is kept on the days it changes.  Returns the number of exported days rewritten; without new
    files, and with nothing left over from a broken-off run, nothing is touched.
    """
    trips, figures = f"{current.rstrip('/')}/trips", f"{current.rstrip('/')}/figures"
    staged = stage_new_trip_files(spark, landing, table, null_marker=null_marker)
    if not staged.empty:
        _refresh(spark, staged, trips, figures, first=not spark.catalog.tableExists(table), run=run)
        commit_staged(spark, staged)
    elif not spark.catalog.tableExists(table):
        return 0
    return _export_days(spark, figures, export)


def _export_days(spark: SparkSession, figures: str, export: str) -> int:
    """Replace the exported days that differ from ``figures``; there is one row per day."""
    ours, theirs = _figures(spark, figures), _figures(spark, export)
    days = [r["trip_date"] for r in ours.exceptAll(theirs).select("trip_date").distinct().collect()]
    if days:
        _replace_days(ours.where(F.col("trip_date").isin(days)), export)
    return len(days)


def _exists(spark: SparkSession, folder: str) -> bool:
    try:
        return bool(spark.read.text(folder).columns)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return False
        raise


def _figures(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(DAILY).parquet(folder) if _exists(spark, folder) else spark.createDataFrame([], DAILY)


def _refresh(spark: SparkSession, staged: StagedLoad, current: str, figures: str, *, first: bool, run: int) -> None:
    """Work out the days that the staged files change."""
    rows = staged.rows(spark).select("trip_id", "recorded_at", "end_time", "fare", "start_time")
    arrived = latest_versions(rows, "trip_id", "recorded_at").withColumn("trip_date", F.to_date("start_time")).drop("start_time")
    # Before the first finished run every landed file is new, so nothing stored is needed.
    known = not first and _exists(spark, current)
    held = spark.read.schema(CURRENT).parquet(current) if known else spark.createDataFrame([], CURRENT)

    changed = stored(changed_trips(arrived, held), "changed-trips")
    touched = changed.select(F.explode(F.array_union("days", F.array("last.trip_date"))).alias("trip_date")).distinct()
    days = [r.trip_date for r in touched.collect()]  # calendar days, however many trips
    if days:
        others = held.where(F.col("trip_date").isin(days) & F.col("trip_id").isNotNull()).join(changed, "trip_id", "left_anti")
        # A row without a trip stands for the day itself, so that a day that lost all its trips is replaced too.
        markers = spark.createDataFrame([(d,) for d in days], "trip_date date")
        fresh = others.unionByName(changed.select("trip_id", "last.*")).unionByName(markers, allowMissingColumns=True)
        fresh = stored(fresh, "refreshed-days")
        _replace_days(
            fresh.groupBy("trip_date").agg(
                F.count("trip_id").alias("n_trips"),
                F.count_if(F.col("trip_id").isNotNull() & F.col("end_time").isNull()).alias("n_open"),
                F.coalesce(F.sum("fare"), F.lit(0)).cast("decimal(19,2)").alias("fare_total"),
                F.lit(run).alias("refreshed_in"),
            ),
            figures,
        )
        _replace_days(fresh, current)


def exported_daily_trips(spark: SparkSession, export: str) -> DataFrame:
    """The exported figures, one row per day with trips."""
    daily = _figures(spark, export).where("n_trips > 0")
    return daily.select("trip_date", "n_trips", "n_open", "fare_total", "refreshed_in")
