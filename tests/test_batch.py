"""The scripted batch run: scan, load, statements, export; and a rerun after a stop."""

from __future__ import annotations

import os

import pytest

from dockyard.errors import RunError
from dockyard.plans.batch import FileSet, run_batch
from dockyard.sinks.export import export_table
from dockyard.sinks.sink import Sink
from helpers import ROWS_DDL, odd_frame

SETS = (FileSet("rows", "rows", "csv", ROWS_DDL), FileSet("more", "more", "json", ROWS_DDL))
GOOD = [
    "CREATE TABLE res_count USING parquet AS SELECT COUNT(*) AS n FROM rows",
    "CREATE TABLE res_labels USING parquet AS SELECT DISTINCT label FROM more",
]


@pytest.fixture()
def landing(spark, scratch):
    rows = odd_frame(spark)
    root = os.path.join(scratch, "landing")
    os.makedirs(root)
    for name, fmt in (("rows", "csv"), ("more", "json")):
        written = os.path.join(scratch, name)
        export_table(rows, Sink.files(fmt, written))
        for file in os.listdir(written):
            if file.startswith("part-"):
                os.rename(os.path.join(written, file), os.path.join(root, f"{name}-{file}"))
    return root


def test_rerun_after_a_stop_rebuilds_helper_tables_and_views(spark, database, landing, scratch):
    sink = Sink.files("parquet", os.path.join(scratch, "export"))
    helpers = ["CREATE TABLE helper USING parquet AS SELECT * FROM rows", "CREATE VIEW res_view AS SELECT 1 AS one"]
    with pytest.raises(RunError):
        run_batch(spark, landing, database, SETS, sink, statements=[*helpers, "SELECT * FROM missing"])
    spark.sql(f"CREATE TABLE {database}.other USING parquet AS SELECT 5 AS own")
    got = run_batch(spark, landing, database, SETS, sink, statements=[*helpers, *GOOD], mode="overwrite").collect()
    assert [r.table_name for r in got] == ["res_count", "res_labels"]  # a view is no table to export
    assert spark.table(f"{database}.helper").count() == odd_frame(spark).count()
    assert spark.table(f"{database}.other").count() == 1


def test_run_exports_every_result_table(spark, database, landing, scratch):
    sink = Sink.files("parquet", os.path.join(scratch, "export"))
    got = [tuple(r) for r in run_batch(spark, landing, database, SETS, sink, statements=GOOD).collect()]
    n = odd_frame(spark).count()
    assert got == [("res_count", 1), ("res_labels", odd_frame(spark).select("label").distinct().count())]
    assert spark.read.parquet(sink.for_table("res_count").path).first().n == n


def test_failed_statement_exports_nothing_and_rerun_replaces(spark, database, landing, scratch):
    export = os.path.join(scratch, "export")
    sink = Sink.files("parquet", export)
    broken = [GOOD[0], GOOD[1].replace("FROM more", "FROM missing")]
    with pytest.raises(RunError) as err:
        run_batch(spark, landing, database, SETS, sink, statements=broken)
    assert err.value.step == "statement 2"
    assert not os.path.exists(export)
    got = run_batch(spark, landing, database, SETS, sink, statements=GOOD, mode="overwrite").collect()
    assert [r.table_name for r in got] == ["res_count", "res_labels"]
    assert spark.read.parquet(sink.for_table("res_count").path).first().n == odd_frame(spark).count()
    assert spark.table(f"{database}.rows").count() == odd_frame(spark).count()


def test_missing_file_set_stops_before_any_load(spark, database, landing, scratch):
    sets = SETS + (FileSet("absent", "absent", "csv", ROWS_DDL),)
    with pytest.raises(RunError) as err:
        run_batch(spark, landing, database, sets, Sink.files("parquet", os.path.join(scratch, "e")),
                  statements=GOOD)
    assert "scan" in err.value.step
    assert not spark.catalog.tableExists(f"{database}.rows")
