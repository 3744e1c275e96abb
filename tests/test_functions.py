"""Column helpers for loosely typed feed text and wall-clock times."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import functions as F

from dockyard.functions.text import clean_label
from dockyard.functions.time import calendar_date, within_days


def test_clean_label(spark):
    rows = [(" Member",), ("MEMBER",), ("member\t",), ("\r\ncasual ",), (None,), ("",)]
    got = [r.v for r in spark.createDataFrame(rows, "t string").select(clean_label("t").alias("v")).collect()]
    assert got == ["member", "member", "member", "casual", None, ""]


def test_within_days_includes_both_ends(spark):
    base = _dt.datetime(2025, 6, 1)
    rows = [(base - _dt.timedelta(microseconds=1),), (base,), (_dt.datetime(2025, 6, 30, 23, 59, 59, 999999),),
            (_dt.datetime(2025, 7, 1),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    cond = within_days("ts", F.lit(_dt.date(2025, 6, 1)), F.lit(_dt.date(2025, 6, 30)))
    assert [r.ts for r in df.where(cond).collect()] == [rows[1][0], rows[2][0]]
    assert [r.d for r in df.select(calendar_date("ts").alias("d")).collect()][1] == _dt.date(2025, 6, 1)
