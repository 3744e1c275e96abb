"""Ordered statements and script files."""

from __future__ import annotations

import os

import pytest

from dockyard.errors import StatementError
from dockyard.plans.sql import run_script, run_sql, write_script


@pytest.fixture()
def trips_db(spark, database):
    spark.createDataFrame(
        [(1, 10, None), (2, 10, "x"), (2, 10, "x"), (3, 11, "y"), (4, None, "z")],
        "trip_id bigint, station_id bigint, end_note string",
    ).write.saveAsTable(f"{database}.trips")
    return database


def test_later_statements_see_earlier_ones(spark, trips_db):
    out = run_sql(spark, [
        "CREATE VIEW closed AS SELECT * FROM trips WHERE end_note IS NOT NULL",
        "CREATE TABLE per_station USING parquet AS "
        "SELECT station_id, COUNT(DISTINCT trip_id) AS n FROM closed GROUP BY station_id",
        "SELECT * FROM per_station",
    ], database=trips_db)
    assert sorted(out.collect(), key=lambda r: (r.station_id is None, r.station_id)) == [
        (10, 1), (11, 1), (None, 1)]
    assert spark.catalog.currentDatabase() == "default"


def test_stops_at_first_failure_without_rollback(spark, trips_db):
    with pytest.raises(StatementError) as err:
        run_sql(spark, [
            "CREATE TABLE s1 USING parquet AS SELECT COUNT(*) AS n FROM trips",
            "SELECT * FROM no_such_table",
            "CREATE TABLE s3 USING parquet AS SELECT 1 AS n",
        ], database=trips_db)
    assert err.value.index == 2
    assert "statement 2" in str(err.value)
    assert spark.catalog.tableExists(f"{trips_db}.s1")
    assert not spark.catalog.tableExists(f"{trips_db}.s3")


def test_empty_list_and_plain_text_are_errors(spark):
    with pytest.raises(ValueError):
        run_sql(spark, [])
    with pytest.raises(TypeError):
        run_sql(spark, "SELECT 1; SELECT 2")


def test_parameters_are_bound_not_pasted(spark, trips_db):
    stmt = "SELECT COUNT(*) AS n FROM trips WHERE end_note = :note"
    assert run_sql(spark, [stmt], args={"note": "x"}, database=trips_db).first().n == 2
    assert run_sql(spark, [stmt], args={"note": "o'brien"}, database=trips_db).first().n == 0


def test_script_keeps_literals_and_comments(spark, trips_db, scratch):
    script = """
-- a line comment; with a semicolon
CREATE TABLE t1 USING parquet AS SELECT 'a;b' AS v, '-- not a comment' AS w;
/* a block comment;
   over two lines */
SELECT v, w, (SELECT COUNT(*) FROM trips) AS n FROM t1;
"""
    folder = write_script(spark, script, os.path.join(scratch, "script"))
    row = run_script(spark, folder, database=trips_db).first()
    assert (row.v, row.w, row.n) == ("a;b", "-- not a comment", 5)
    text_row = run_script(spark, "SELECT 'x;y' AS v;", is_path=False).first()
    assert text_row.v == "x;y"


def test_script_failure_is_reported(spark, trips_db):
    with pytest.raises(StatementError):
        run_script(spark, "SELECT * FROM missing_table;", is_path=False, database=trips_db)


def test_script_with_inserts_and_variables(spark, trips_db):
    script = """
DECLARE min_trip BIGINT DEFAULT 2;
CREATE TABLE picked (trip_id BIGINT, station_id BIGINT) USING parquet;
INSERT INTO picked SELECT trip_id, station_id FROM trips WHERE trip_id >= min_trip;
INSERT INTO picked SELECT trip_id, station_id FROM trips;
INSERT OVERWRITE TABLE picked SELECT DISTINCT trip_id, station_id FROM trips WHERE trip_id >= min_trip;
SELECT COUNT(*) AS n FROM picked;
"""
    assert run_script(spark, script, is_path=False, database=trips_db).first().n == 3
