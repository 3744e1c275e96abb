"""Differences between a table and its copy, worked out by hand."""

from __future__ import annotations

from dockyard.operators.differences import table_differences

SCHEMA = "id bigint, name string, code string"


def test_differences_name_each_column(spark):
    ours = [(1, "a", "x"), (2, " a", ""), (3, None, None), (4, "é", "01"), (5, "a", "x")]
    theirs = [(1, "a", "x"), (2, "a", None), (3, None, None), (4, "e", "01"), (6, None, None)]
    got = table_differences(spark.createDataFrame(ours, SCHEMA), spark.createDataFrame(theirs, SCHEMA), "id")
    assert sorted((tuple(r) for r in got.collect()), key=str) == [
        (2, "changed", "code"), (2, "changed", "name"), (4, "changed", "name"), (5, "missing", None), (6, "extra", None),
    ]


def test_equal_tables_have_no_differences(spark):
    df = spark.createDataFrame([(1, None, ""), (2, "b", None)], SCHEMA)
    assert table_differences(df, df, "id").count() == 0
