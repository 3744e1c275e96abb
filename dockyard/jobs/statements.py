"""Ordered SQL statements over the warehouse tables.

The statements read tables of a work database that expose the raw feed files
directly (no copy); later statements read the views and tables earlier ones
made.
"""

from __future__ import annotations

import datetime as _dt
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from dockyard.errors import StatementError
from dockyard.jobs.common import attach_feeds, report, work_space
from dockyard.plans.sql import run_script, run_sql, write_script

DISTRICT_TRIPS_STATEMENTS = [
    "CREATE VIEW closed_trips AS SELECT * FROM trips WHERE end_time IS NOT NULL",
    "CREATE TABLE district_trips USING parquet AS "
    "SELECT s.district, COUNT(DISTINCT t.trip_id) AS n_trips "
    "FROM closed_trips t JOIN stations s ON t.start_station_id = s.station_id "
    "GROUP BY s.district",
    "SELECT district, n_trips FROM district_trips",
]

# Distinct trips per start hour for one rider type within a date range.  The
# range is written on start_time itself so Parquet statistics can skip data.
TRIPS_PER_HOUR = """
SELECT hour(start_time) AS start_hour, COUNT(DISTINCT trip_id) AS n_trips
FROM trips
WHERE start_time >= CAST(:from_date AS TIMESTAMP_NTZ)
  AND start_time < CAST(date_add(:to_date, 1) AS TIMESTAMP_NTZ)
  AND lower(regexp_replace(rider_type, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '')) = :kind
GROUP BY hour(start_time)
"""

TRIPS_PER_HOUR_ARGS = {"from_date": _dt.date(2025, 6, 1), "to_date": _dt.date(2025, 6, 30), "kind": "member"}

SQL_STATEMENT_CHAIN_SQL = """
SELECT s.district, COUNT(DISTINCT t.trip_id) AS n_trips
FROM trips t JOIN stations s ON t.start_station_id = s.station_id
WHERE t.end_time IS NOT NULL
GROUP BY s.district
"""
SQL_SCRIPT_FILE_SQL = """
SELECT s.district, COUNT(DISTINCT t.trip_id) AS n_trips, 'per; district -- all' AS note
FROM trips t JOIN stations s ON t.start_station_id = s.station_id
WHERE t.end_time IS NOT NULL
GROUP BY s.district
"""
SQL_PARAMETERIZED_SQL = """
SELECT CAST(hour(start_time) AS INTEGER) AS start_hour, COUNT(DISTINCT trip_id) AS n_trips
FROM trips
WHERE CAST(start_time AS DATE) BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
  AND lower(regexp_replace(rider_type, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')) = 'member'
GROUP BY hour(start_time)
"""
SQL_SCRIPT_WITH_SETTINGS_SQL = """
SELECT b.model, COUNT(DISTINCT t.trip_id) AS n_trips, 'Asia/Tokyo' AS session_zone
FROM trips t JOIN bikes b ON t.bike_id = b.bike_id
WHERE CAST(t.start_time AS DATE) BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
GROUP BY b.model
"""


def district_trips_script() -> str:
    return resources.files("dockyard.sql").joinpath("district_trips.sql").read_text(encoding="utf-8")


def sql_statement_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three statements in order: a view, a table built on it, a query of the table."""
    ws = work_space(spark, "sql_statement_chain")
    attach_feeds(spark, ws, source_dir, ("trips", "stations"))
    return run_sql(spark, DISTRICT_TRIPS_STATEMENTS, database=ws.database)


def sql_script_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same statements run from one script file with comments and literals."""
    ws = work_space(spark, "sql_script_file")
    attach_feeds(spark, ws, source_dir, ("trips", "stations"))
    folder = write_script(spark, district_trips_script(), ws.path("scripts", "district_trips"))
    return run_script(spark, folder, database=ws.database)


def trips_per_hour(spark: SparkSession, database: str, **args) -> DataFrame:
    """Distinct trips per start hour; parameters are bound, never pasted."""
    return run_sql(spark, [TRIPS_PER_HOUR], args=args, database=database)


def sql_parameterized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct member trips per start hour in June 2025, with bound parameters."""
    ws = work_space(spark, "sql_parameterized")
    attach_feeds(spark, ws, source_dir, ("trips",))
    return trips_per_hour(spark, ws.database, **TRIPS_PER_HOUR_ARGS)


def sql_script_with_settings(spark: SparkSession, source_dir: str) -> DataFrame:
    """June trips per bike model, from a script file that begins with its own settings."""
    ws = work_space(spark, "sql_script_with_settings")
    attach_feeds(spark, ws, source_dir, ("trips", "bikes"))
    script = resources.files("dockyard.sql").joinpath("model_trips.sql").read_text(encoding="utf-8")
    return run_script(spark, write_script(spark, script, ws.path("scripts", "model_trips")), database=ws.database)


# Trips per day, loaded in two overlapping parts; each part replaces the months it has days for.
SQL_SCRIPT_PARTITION_RELOAD_SQL = """
SELECT CAST(start_time AS DATE) AS trip_date, COUNT(DISTINCT trip_id) AS n_trips,
       CASE WHEN start_time >= TIMESTAMP '2025-06-01' THEN '2025-06-15' ELSE '2025-03-01' END AS loaded_from,
       strftime(start_time, '%Y-%m') AS trip_month
FROM trips WHERE start_time >= TIMESTAMP '2025-03-01' AND start_time < TIMESTAMP '2025-09-01'
 AND NOT (start_time >= TIMESTAMP '2025-06-01' AND start_time < TIMESTAMP '2025-06-15') GROUP BY ALL
"""


def sql_script_partition_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily trips per month, from a script that changes its settings and loads some months again."""
    ws = work_space(spark, "sql_script_partition_reload")
    attach_feeds(spark, ws, source_dir, ("trips",))
    script = resources.files("dockyard.sql").joinpath("monthly_reload.sql").read_text(encoding="utf-8")
    return run_script(spark, write_script(spark, script, ws.path("scripts", "monthly_reload")), database=ws.database)


STOP_ON_FAILURE_STATEMENTS = [
    "CREATE TABLE s1 USING parquet AS SELECT COUNT(*) AS n_rows FROM trips",
    "SELECT * FROM trips_that_do_not_exist",
    "CREATE TABLE s3 USING parquet AS SELECT COUNT(*) AS n_rows FROM stations",
]


def statement_outcomes(spark: SparkSession, statements: list[str], tables: list[str | None],
                       database: str) -> tuple[DataFrame, StatementError | None]:
    """Run statements; report (idx, status, table_exists, error) per statement, and the error raised."""
    error = None
    try:
        run_sql(spark, statements, database=database)
    except StatementError as exc:
        error = exc
    rows = []
    for idx, table in enumerate(tables, start=1):
        if error is None or idx < error.index:
            status = "done"
        elif idx == error.index:
            status = "failed"
        else:
            status = "not_run"
        exists = bool(table) and spark.catalog.tableExists(f"{database}.{table}")
        rows.append((idx, status, exists, str(error) if status == "failed" else None))
    return report(spark, rows, "idx int, status string, table_exists boolean, error string"), error


def sql_stop_on_failure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three statements, the second invalid: the first stays, the third never runs."""
    ws = work_space(spark, "sql_stop_on_failure")
    attach_feeds(spark, ws, source_dir, ("trips", "stations"))
    outcome, _ = statement_outcomes(spark, STOP_ON_FAILURE_STATEMENTS, ["s1", None, "s3"], ws.database)
    return outcome
