"""Exports: file and JDBC destinations, modes, the type guard, multi-table runs."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from dockyard.errors import ExportError, ExportTablesError, TypeGuardError
from dockyard.sinks.export import destination_rows, export_table, export_tables, guard_report, read_back
from dockyard.sinks.sink import Sink
from helpers import ROWS_DDL, assert_same_rows, odd_frame

# A made-up password for an in-process test database.
TEST_PASSWORD = "not-a-real-secret-42"


def derby(table: str = "T") -> Sink:
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex[:10]};create=true"
    return Sink.jdbc(url, table, user="tester", password=TEST_PASSWORD)


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_file_export_round_trip(spark, scratch, fmt):
    rows = odd_frame(spark)
    sink = Sink.files(fmt, os.path.join(scratch, fmt))
    assert export_table(rows, sink) == rows.count()
    back = read_back(spark, sink, None if fmt == "parquet" else ROWS_DDL)
    assert_same_rows(back.select(*rows.columns), rows)


def test_jdbc_round_trip_with_renamed_columns(spark):
    rows = odd_frame(spark)
    sink = derby()
    export_table(rows, sink, columns={"id": "key", "label": "text", "amount": "money", "ts": "at"})
    back = read_back(spark, sink)
    expected = rows.select(F.col("id").alias("key"), F.col("label").alias("text"),
                           F.col("amount").alias("money"), F.col("ts").alias("at"))
    assert_same_rows(back, expected)


@pytest.mark.parametrize("fmt", ["parquet", "jdbc"])
def test_modes(spark, scratch, fmt):
    rows = odd_frame(spark)
    sink = derby() if fmt == "jdbc" else Sink.files(fmt, os.path.join(scratch, "out"))
    n = rows.count()
    export_table(rows, sink)
    with pytest.raises(ExportError):
        export_table(rows, sink)
    assert destination_rows(spark, sink) == n
    export_table(rows, sink, mode="append")
    assert destination_rows(spark, sink) == 2 * n
    export_table(rows, sink, mode="overwrite")
    assert destination_rows(spark, sink) == n


def test_type_guard_refuses_before_writing(spark):
    rows = odd_frame(spark).withColumns({
        "wide": F.col("amount").cast("decimal(38,2)"),
        "tags": F.array("label"),
        "pos": F.struct("id", "label"),
    })
    sink = derby()
    with pytest.raises(TypeGuardError) as err:
        export_table(rows, sink)
    assert sorted(c for c, _, _ in err.value.refused) == ["pos", "tags", "wide"]
    assert destination_rows(spark, sink) is None
    report = {r.column_name: r.accepted for r in guard_report(spark, rows, sink).collect()}
    assert [c for c, ok in report.items() if not ok] == ["wide", "tags", "pos"]
    assert guard_report(spark, rows, Sink.files("parquet", "/unused")).where("NOT accepted").count() == 0
    assert {r.column_name for r in guard_report(spark, rows, Sink.files("csv", "/unused"))
            .where("NOT accepted").collect()} == {"tags", "pos"}


def test_credentials_stay_out_of_errors(spark):
    sink = Sink.jdbc("jdbc:derby:memory:nowhere_db;user=u;password=" + TEST_PASSWORD, "T",
                     user="u", password=TEST_PASSWORD)
    assert TEST_PASSWORD not in repr(sink) and TEST_PASSWORD not in sink.describe()
    bad = spark.createDataFrame([(1,)], "id bigint")
    with pytest.raises(ExportError) as err:
        export_table(bad, sink)
    assert TEST_PASSWORD not in str(err.value)


def test_export_tables_matching(spark, database, scratch):
    rows = odd_frame(spark)
    rows.write.saveAsTable(f"{database}.trips_a")
    rows.limit(0).write.saveAsTable(f"{database}.trips_empty")
    rows.write.saveAsTable(f"{database}.other")
    rows.createOrReplaceTempView("trips_view")
    sink = Sink.files("parquet", os.path.join(scratch, "export"))
    got = [tuple(r) for r in export_tables(spark, database, sink, pattern="trips*").collect()]
    assert got == [("trips_a", rows.count()), ("trips_empty", 0)]
    assert spark.read.parquet(sink.for_table("trips_a").path).count() == rows.count()
    with pytest.raises(ExportError):
        export_tables(spark, database, sink, pattern="nothing*")


def test_export_tables_stops_at_first_failure(spark, database):
    rows = odd_frame(spark)
    rows.write.saveAsTable(f"{database}.t_a")
    rows.withColumn("flags", F.array(F.lit(1))).write.saveAsTable(f"{database}.t_b")
    rows.write.saveAsTable(f"{database}.t_c")
    sink = derby()
    with pytest.raises(ExportTablesError) as err:
        export_tables(spark, database, sink, pattern="t_*")
    assert err.value.table == "t_b"
    assert [(r["table_name"], r["status"]) for r in err.value.report] == [
        ("t_a", "exported"), ("t_b", "failed"), ("t_c", "not_run")]
    assert destination_rows(spark, sink.for_table("t_a")) == rows.count()
    assert destination_rows(spark, sink.for_table("t_c")) is None


def test_exported_csv_files_have_a_bounded_number_of_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr("dockyard.sinks.export.CSV_ROWS_PER_FILE", 40)
    sink = Sink.files("csv", f"{scratch}/out")
    assert export_table(spark.range(100).coalesce(1), sink) == 100
    back = read_back(spark, sink, "id long")
    assert back.count() == 100 and len(back.inputFiles()) == 3
