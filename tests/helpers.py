"""Comparison helpers and small row fixtures for the library tests."""

from __future__ import annotations

import datetime as _dt
import decimal
import os

from pyspark.sql import DataFrame, SparkSession

# Row fixture columns: odd text, exact decimals, dates and microsecond times.
ROWS_DDL = "id bigint, label string, amount decimal(18,2), day date, ts timestamp_ntz"

# Made-up labels chosen to break naive CSV handling.
ODD_LABELS = [
    None,
    "",
    "  padded  ",
    "Brückenviertel ☕",
    "comma, inside",
    'quote " inside',
    "line\nbreak",
    "crlf\r\nbreak",
    "\ttab",
    "NULL",
    "null",
]


def odd_rows() -> list[tuple]:
    rows = []
    for i, label in enumerate(ODD_LABELS):
        rows.append((
            i,
            label,
            None if i == 3 else decimal.Decimal(f"{i * 11 - 20}.{i:02d}"),
            None if i == 4 else _dt.date(2025, 3, 1 + i),
            _dt.datetime(2025, 3, 1, 8, 0, i, 123456 + i),
        ))
    rows.append(rows[2])  # an exact repeat
    return rows


def odd_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(odd_rows(), ROWS_DDL)


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Equal as multisets: same columns and types, same rows, same copies."""
    assert actual.columns == expected.columns, (actual.columns, expected.columns)
    assert [f.dataType for f in actual.schema] == [f.dataType for f in expected.schema]
    assert actual.count() == expected.count()
    assert actual.exceptAll(expected).count() == 0
    assert expected.exceptAll(actual).count() == 0


def write_file(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as out:
        out.write(data)
