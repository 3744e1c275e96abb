"""CSV files shared by several tasks load as they do when one task reads each whole."""

from __future__ import annotations

from decimal import Decimal

import pytest
from helpers import assert_same_rows, write_file
from test_large_csv import DDL, as_csv, made_up_records

from dockyard import LoadError
from dockyard.sources import load
from dockyard.sources.incremental import load_new_files, loaded_rows


def test_large_files_are_shared_by_tasks(spark, database, scratch, monkeypatch):
    landing, kw = f"{scratch}/in", {"format": "csv", "schema": DDL, "null_marker": "NIL"}
    landed = [(300, "\n"), (280, "\r\n"), (3, "\n")]
    for i, (n, line_end) in enumerate(landed):
        write_file(f"{landing}/trips {i}.csv", as_csv(made_up_records(n), line_end))
    rows = [(i, text, Decimal(amount) if amount else None, end) for n, _ in landed for i, text, amount, end in made_up_records(n)]
    expected = spark.createDataFrame(rows, DDL)
    monkeypatch.setattr(load, "LARGE_CSV_BYTES", 1000)
    with load.landed_rows(spark, load.landed_paths(spark, landing), **kw) as found:
        assert found.rdd.getNumPartitions() > 8
    assert_same_rows(load.load_table(spark, landing, f"{database}.shared", **kw), expected)
    assert load_new_files(spark, landing, f"{database}.arrived", **kw) == 3
    assert_same_rows(loaded_rows(spark, f"{database}.arrived"), expected)
    assert spark.table(f"{database}.arrived").select("source_file").distinct().count() == 3
    assert load_new_files(spark, landing, f"{database}.arrived", **kw) == 0


@pytest.mark.parametrize("spoilt", ["x,a,1.00,end", "1,a,1.005,end", "1,a,1.00", "1,a,1.00,end,more", '1,"a,1.00,end'])
def test_malformed_records_of_large_files_fail_the_load(spark, database, scratch, monkeypatch, spoilt):
    monkeypatch.setattr(load, "LARGE_CSV_BYTES", 1000)
    # Deliberately malformed, made up for this test.
    write_file(f"{scratch}/bad/bad.csv", as_csv(made_up_records(300)) + spoilt.encode() + b"\n")
    with pytest.raises(LoadError):
        load.load_table(spark, f"{scratch}/bad", f"{database}.bad", format="csv", schema=DDL, null_marker="NIL")
    assert not spark.catalog.tableExists(f"{database}.bad")


def test_large_files_need_their_header(spark, database, scratch, monkeypatch):
    monkeypatch.setattr(load, "LARGE_CSV_BYTES", 1000)
    write_file(f"{scratch}/in/good.csv", as_csv(made_up_records(300)))
    with pytest.raises(LoadError, match="header"):
        load.load_table(spark, f"{scratch}/in", f"{database}.other", format="csv", schema="id bigint, text string", null_marker="NIL")
    assert not spark.catalog.tableExists(f"{database}.other")
