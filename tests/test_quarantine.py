"""Malformed records go to the quarantine, all others to the table."""

from __future__ import annotations

import datetime as _dt
import decimal

import pytest

from dockyard.errors import LoadError
from dockyard.sources.quarantine import load_with_quarantine
from helpers import write_file

SCHEMA = "id bigint, amount decimal(5,2), at timestamp_ntz, note string"
HEADER = "id,amount,at,note\n"
GOOD = '1,2.50,2025-03-01T08:00:00.000001,"a, b\r\nc ""d"" "\n2,\\N,\\N,""\n2,\\N,\\N,""\n'
# Made-up records, each malformed in one way.
BAD = [
    (3, "amount", "12.345", '3,12.345,\\N,"x\ny"'),
    (4, "at", "2025-02-30 08:00:00", "4,1.00,2025-02-30 08:00:00,z"),
    (4, "at", "2025-02-30 08:00:00", "4,1.00,2025-02-30 08:00:00,z"),
    (None, "id", "B7", "B7,1.00,\\N,z"),
    (5, None, None, "5,1.00"),
    (6, None, None, "6"),
    (7, None, None, "7,1.00,\\N,z,more"),
    (8, "amount", "1234.00", "8,1234.00,\\N,z"),
]


def load(spark, folder, database):
    return load_with_quarantine(spark, folder, f"{database}.kept", f"{database}.bad", schema=SCHEMA, key="id")


def test_every_record_ends_in_one_of_the_two_tables(spark, scratch, database):
    write_file(f"{scratch}/in/a.csv", (HEADER + GOOD).encode())
    write_file(f"{scratch}/in/b b.csv", (HEADER + "".join(r[3] + "\n" for r in BAD)).encode())
    got = [tuple(r) for r in load(spark, f"{scratch}/in", database).collect()]
    assert sorted(got, key=str) == sorted(BAD, key=str)
    kept = sorted((tuple(r) for r in spark.table(f"{database}.kept").collect()), key=str)
    first = (1, decimal.Decimal("2.50"), _dt.datetime(2025, 3, 1, 8, 0, 0, 1), 'a, b\r\nc "d" ')
    assert kept == [first, (2, None, None, ""), (2, None, None, "")]


def test_clean_files_leave_an_empty_quarantine(spark, scratch, database):
    write_file(f"{scratch}/in/a.csv", (HEADER + GOOD).encode())
    assert load(spark, f"{scratch}/in", database).count() == 0
    assert spark.table(f"{database}.kept").count() == 3


def test_a_file_without_its_header_makes_no_table(spark, scratch, database):
    write_file(f"{scratch}/in/a.csv", (HEADER + GOOD).encode())
    write_file(f"{scratch}/in/b.csv", GOOD.encode())
    with pytest.raises(LoadError, match="header"):
        load(spark, f"{scratch}/in", database)
    assert not spark.catalog.tableExists(f"{database}.kept")
