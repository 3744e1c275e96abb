"""Daily station activity: the flagship load -> transform -> export run.

Trip records landed as headed CSV files are loaded into a typed table
(malformed records fail the load), summarised per start day and start station
by one SQL statement, exported as Parquet and read back from the export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockyard.jobs.feeds import load_trips_csv
from dockyard.plans.sql import run_sql
from dockyard.session import quote_ident
from dockyard.sinks.export import export_table
from dockyard.sinks.sink import Sink
from dockyard.sources.formats import NULL_MARKER

# Per (start day, start station): records, distinct trips, bikes and riders.
# COUNT(DISTINCT) is planned as an aggregation on (keys, value) followed by a
# partial count, so a station holding a large share of all trips is spread
# over many tasks before its final count.
DAILY_STATION_TRIPS_SELECT = """
SELECT CAST(start_time AS DATE)   AS trip_date,
       start_station_id,
       COUNT(*)                   AS n_records,
       COUNT(DISTINCT trip_id)    AS n_trips,
       COUNT(DISTINCT bike_id)    AS n_bikes,
       COUNT(DISTINCT rider_id)   AS n_riders
FROM {trips}
GROUP BY CAST(start_time AS DATE), start_station_id
"""

# The same summary over the raw trips table, for checking a run.
DAILY_STATION_TRIPS_SQL = DAILY_STATION_TRIPS_SELECT.format(trips="trips")


def daily_station_trips_statement(trips_table: str, target_table: str) -> str:
    return (
        f"CREATE TABLE {quote_ident(target_table)} USING parquet AS "
        + DAILY_STATION_TRIPS_SELECT.format(trips=quote_ident(trips_table))
    )


def daily_station_trips(
    spark: SparkSession, landing: str, database: str, export_folder: str, *, null_marker: str = NULL_MARKER
) -> DataFrame:
    """Load the landed trip CSV files, summarise with SQL, export as Parquet, read back.

    ``database`` receives the ``trips`` and ``daily_station_trips`` tables;
    ``export_folder`` must not exist yet.
    """
    trips = f"{database}.trips"
    summary = f"{database}.daily_station_trips"
    load_trips_csv(spark, landing, trips, null_marker=null_marker)
    run_sql(spark, [daily_station_trips_statement(trips, summary)])
    export_table(spark.table(summary), Sink.files("parquet", export_folder))
    return spark.read.parquet(export_folder)
