"""Bulk loads: exact round trips, failures that leave the table unchanged, modes."""

from __future__ import annotations

import os

import pytest

from dockyard.errors import LoadError
from dockyard.sinks.export import export_table
from dockyard.sinks.sink import Sink
from dockyard.sources.load import load_table
from helpers import ROWS_DDL, assert_same_rows, odd_frame, write_file


def _land(df, folder, fmt, **kw):
    export_table(df.repartition(2), Sink.files(fmt, folder, **kw))
    return folder


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_round_trip_keeps_every_value(spark, scratch, database, fmt):
    rows = odd_frame(spark)
    folder = _land(rows, os.path.join(scratch, fmt), fmt)
    schema = None if fmt == "parquet" else ROWS_DDL
    loaded = load_table(spark, folder, f"{database}.rows_{fmt}", format=fmt, schema=schema)
    assert_same_rows(loaded, rows)


def test_lf_and_crlf_files_give_the_same_rows(spark, scratch, database):
    rows = odd_frame(spark)
    lf = _land(rows, os.path.join(scratch, "lf"), "csv")
    crlf = _land(rows, os.path.join(scratch, "crlf"), "csv", line_sep="\r\n")
    with open(next(os.path.join(crlf, f) for f in os.listdir(crlf) if f.endswith(".csv")), "rb") as fh:
        assert b"\r\n" in fh.read()
    a = load_table(spark, lf, f"{database}.lf", format="csv", schema=ROWS_DDL)
    b = load_table(spark, crlf, f"{database}.crlf", format="csv", schema=ROWS_DDL)
    assert_same_rows(a, b)


def test_text_loads_need_a_schema(spark, scratch, database):
    folder = _land(odd_frame(spark), os.path.join(scratch, "csv"), "csv")
    with pytest.raises(ValueError):
        load_table(spark, folder, f"{database}.t", format="csv")


def test_modes(spark, scratch, database):
    rows = odd_frame(spark)
    folder = _land(rows, os.path.join(scratch, "csv"), "csv")
    table = f"{database}.t"
    kw = dict(format="csv", schema=ROWS_DDL)
    load_table(spark, folder, table, **kw)
    with pytest.raises(LoadError):
        load_table(spark, folder, table, **kw)
    assert spark.table(table).count() == rows.count()
    load_table(spark, folder, table, mode="append", **kw)
    assert spark.table(table).count() == 2 * rows.count()
    load_table(spark, folder, table, mode="overwrite", **kw)
    assert_same_rows(spark.table(table), rows)


def _bad_inputs(scratch):
    header = "id,label,amount,day,ts\n"
    good = "1,a,1.00,2025-03-01,2025-03-01T08:00:00.000001\n"
    return {
        "bad_value": header + good + "x12,b,2.00,2025-03-02,2025-03-02T08:00:00.000001\n",
        "reordered_header": "label,id,amount,day,ts\na,1,1.00,2025-03-01,2025-03-01T08:00:00.000001\n",
        "bad_decimal": header + "1,a,not money,2025-03-01,2025-03-01T08:00:00.000001\n",
    }


@pytest.mark.parametrize("case", ["bad_value", "reordered_header", "bad_decimal", "no_file"])
def test_bad_input_fails_and_keeps_the_table(spark, scratch, database, case):
    rows = odd_frame(spark)
    table = f"{database}.t"
    load_table(spark, _land(rows, os.path.join(scratch, "good"), "csv"), table, format="csv", schema=ROWS_DDL)
    folder = os.path.join(scratch, case)
    if case == "no_file":
        write_file(os.path.join(folder, "noext"), b"1,a\n")
        write_file(os.path.join(folder, ".hidden.csv"), b"1,a\n")
    else:
        write_file(os.path.join(folder, "part.csv"), _bad_inputs(scratch)[case].encode())
    with pytest.raises(LoadError) as err:
        load_table(spark, folder, table, format="csv", schema=ROWS_DDL, mode="overwrite")
    assert case != "no_file" or "no file" in str(err.value)
    assert_same_rows(spark.table(table), rows)


def test_bad_json_line_fails(spark, scratch, database):
    folder = os.path.join(scratch, "json")
    write_file(os.path.join(folder, "a.json"), b'{"id": 1, "label": "a"}\nnot json\n')
    with pytest.raises(LoadError):
        load_table(spark, folder, f"{database}.t", format="json", schema=ROWS_DDL)
    assert not spark.catalog.tableExists(f"{database}.t")


def test_partitioned_load_prunes_partitions(spark, scratch, database):
    from pyspark.sql import functions as F

    rows = odd_frame(spark).where(F.col("day").isNotNull())
    folder = _land(rows, os.path.join(scratch, "csv"), "csv")
    table = f"{database}.p"
    loaded = load_table(
        spark, folder, table, format="csv", schema=ROWS_DDL,
        derived={"d": F.col("day")}, partition_by=["d"],
    )
    assert [c.name for c in spark.catalog.listColumns(table) if c.isPartition] == ["d"]
    picked = loaded.where(F.col("d") == F.lit("2025-03-02").cast("date"))
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(d" in plan
    assert picked.count() == rows.where(F.col("day") == F.lit("2025-03-02").cast("date")).count()


def test_csv_value_equal_to_null_marker_is_refused(spark, scratch):
    from dockyard.errors import ExportError

    rows = spark.createDataFrame([(1, "\\N"), (2, None)], "id bigint, label string")
    with pytest.raises(ExportError, match="null marker"):
        export_table(rows, Sink.files("csv", os.path.join(scratch, "clash")))


def test_other_null_marker_round_trips_the_default_one(spark, scratch, database):
    rows = spark.createDataFrame([(1, "\\N"), (2, None), (3, "")], "id bigint, label string")
    folder = os.path.join(scratch, "marker")
    export_table(rows, Sink.files("csv", folder, null_marker="<no value>"))
    loaded = load_table(spark, folder, f"{database}.m", format="csv", schema="id bigint, label string",
                        null_marker="<no value>")
    assert_same_rows(loaded, rows)


def test_managed_table_is_never_replaced(spark, scratch, database):
    rows = odd_frame(spark)
    table = f"{database}.managed"
    rows.write.saveAsTable(table)
    folder = _land(rows, os.path.join(scratch, "csv"), "csv")
    with pytest.raises(LoadError, match="managed"):
        load_table(spark, folder, table, format="csv", schema=ROWS_DDL, mode="overwrite")
    assert_same_rows(spark.table(table), rows)


def test_overwrite_with_other_columns_recreates_the_table(spark, scratch, database):
    rows = odd_frame(spark)
    table = f"{database}.t"
    load_table(spark, _land(rows, os.path.join(scratch, "a"), "csv"), table, format="csv", schema=ROWS_DDL)
    fewer = rows.select("id", "label")
    load_table(spark, _land(fewer, os.path.join(scratch, "b"), "parquet"), table, format="parquet",
               mode="overwrite")
    assert_same_rows(spark.table(table), fewer)
