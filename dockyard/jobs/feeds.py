"""The bike-share feeds as they land, and loading them into typed tables.

Upstream exporters deliver trips and riders as headed CSV, stations and bikes
as JSON lines and dock snapshots as Parquet.  Text feeds are read with the
declared column types (never guessed); Parquet keeps the types stored in the
files.  Every load fails on a malformed record instead of turning it into
nulls, and leaves an existing table unchanged unless a mode is given.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard import schemas
from dockyard.plans.batch import FileSet
from dockyard.sources.formats import NULL_MARKER
from dockyard.sources.load import load_table
from dockyard.sources.quarantine import load_with_quarantine

# How each feed lands: table, prefix under the landing folder, file format, types.
FEEDS = (
    FileSet("trips", "trips", "csv", schemas.TRIPS),
    FileSet("riders", "riders", "csv", schemas.RIDERS),
    FileSet("stations", "stations", "json", schemas.STATIONS),
    FileSet("bikes", "bikes", "json", schemas.BIKES),
    FileSet("station_status", "station_status", "parquet", None),
)


def feeds_with(null_marker: str) -> tuple[FileSet, ...]:
    """The feeds as an exporter lands them that writes ``null_marker`` for null."""
    return tuple(replace(f, null_marker=null_marker) for f in FEEDS)


def load_trips_csv(
    spark: SparkSession, landing: str, table: str, *, mode: str | None = None, null_marker: str = NULL_MARKER
) -> DataFrame:
    """Trip CSV files (LF or CRLF line ends) into a typed table, every value kept."""
    return load_table(spark, landing, table, format="csv", schema=schemas.TRIPS, mode=mode, null_marker=null_marker)


def load_trips_with_quarantine(
    spark: SparkSession, landing: str, table: str, quarantine: str, *, null_marker: str = NULL_MARKER
) -> DataFrame:
    """Trip CSV files into a typed table, malformed records into a quarantine, which is returned."""
    return load_with_quarantine(
        spark, landing, table, quarantine, schema=schemas.TRIPS, key="trip_id", null_marker=null_marker
    )


def load_riders_json(spark: SparkSession, landing: str, table: str, *, mode: str | None = None) -> DataFrame:
    """Rider profile versions from JSON-lines files, every version and repeat kept."""
    return load_table(spark, landing, table, format="json", schema=schemas.RIDERS, mode=mode)


def load_status_parquet(spark: SparkSession, landing: str, table: str, *, mode: str | None = None) -> DataFrame:
    """Dock snapshot Parquet files, with the column types stored in the files."""
    return load_table(spark, landing, table, format="parquet", mode=mode)


def load_trips_partitioned(
    spark: SparkSession, landing: str, table: str, *, mode: str | None = None, null_marker: str = NULL_MARKER
) -> DataFrame:
    """Trips into a table partitioned by ``start_date``, the date of ``start_time``.

    The partition value is computed from the rows, never taken from file or
    folder names, so a filter on ``start_date`` reads only those days' folders.
    """
    return load_table(
        spark, landing, table, format="csv", schema=schemas.TRIPS,
        derived={"start_date": F.to_date("start_time")}, partition_by=["start_date"], mode=mode, null_marker=null_marker,
    )


def load_stations_csv(spark: SparkSession, landing: str, table: str, *, mode: str | None = None) -> DataFrame:
    """The station list from headed CSV files."""
    return load_table(spark, landing, table, format="csv", schema=schemas.STATIONS, mode=mode)
