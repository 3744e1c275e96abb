"""Jobs that read the feed tables directly, compared with DuckDB over the same files."""

from __future__ import annotations

import duckdb
import pytest

from dockyard.jobs import (
    statements,
)

FEEDS = ("trips", "stations", "bikes", "riders", "station_status")


def duck_frame(spark, sql: str, data_dir: str, schema):
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return spark.createDataFrame(con.execute(sql).fetchall(), schema)


def test_parameters_with_a_quote_return_nothing(spark, sf0001):
    from dockyard.jobs.common import attach_feeds, work_space

    ws = work_space(spark, "quote_param")
    attach_feeds(spark, ws, sf0001, ("trips",))
    args = dict(statements.TRIPS_PER_HOUR_ARGS, kind="o'brien")
    assert statements.trips_per_hour(spark, ws.database, **args).count() == 0


def test_stop_on_failure_report(spark, sf0001):
    rows = sorted(tuple(r) for r in statements.sql_stop_on_failure(spark, sf0001).collect())
    assert [r[:3] for r in rows] == [(1, "done", True), (2, "failed", False), (3, "not_run", False)]
    assert rows[1][3].startswith("statement 2 failed") and rows[0][3] is rows[2][3] is None
