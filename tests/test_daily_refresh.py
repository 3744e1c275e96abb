"""Daily figures after each wave of made-up trip files, worked out by hand."""

from __future__ import annotations

import datetime as _dt
import os
from decimal import Decimal

import pytest

from dockyard import schemas
from dockyard.jobs import daily_refresh
from dockyard.jobs.daily_refresh import exported_daily_trips, refresh_daily_trips
from helpers import write_file


def land(folder: str, name: str, trips: list[tuple]) -> None:
    columns = schemas.struct("trips").names
    lines = [",".join(columns)]
    for trip, start, end, fare, exported in trips:
        held = {"trip_id": trip, "start_time": start, "end_time": end, "fare": fare, "recorded_at": exported}
        lines.append(",".join("\\N" if held.get(c) is None else str(held[c]) for c in columns))
    write_file(f"{folder}/{name}", ("\n".join(lines) + "\n").encode())


def day_files(folder: str) -> dict[str, list[str]]:
    return {d: sorted(os.listdir(f"{folder}/{d}")) for d in os.listdir(folder) if d.startswith("trip_date=")}


def test_only_changed_days_are_rewritten(spark, scratch, database, monkeypatch):
    landing, current, export = (f"{scratch}/{n}" for n in ("landing", "current", "export"))
    refresh = lambda run: refresh_daily_trips(spark, landing, f"{database}.trips", current, export, run=run)
    result = lambda: sorted(tuple(r) for r in exported_daily_trips(spark, export).collect())
    d = lambda day: _dt.date(2025, 3, day)
    at = lambda day, hour=8: f"2025-03-{day:02d}T{hour:02d}:00:00.000000"

    land(landing, "a.csv", [(1, at(1), None, None, at(1)), (2, at(2), at(2, 9), "2.50", at(2)), (3, at(3), None, None, at(3))])
    assert refresh(1) == 3
    assert result() == [(d(1), 1, 1, Decimal(0), 1), (d(2), 1, 0, Decimal("2.50"), 1), (d(3), 1, 1, Decimal(0), 1)]
    before = day_files(export)

    # Trip 1 closes, an older version and a copy of trip 2 arrive, and trip 3 turns out to have begun on day 4.
    land(landing, "b.csv", [(1, at(1), at(1, 9), "1.25", at(5)), (2, at(2), None, None, at(1)),
                            (2, at(2), at(2, 9), "2.50", at(2)), (3, at(4), None, None, at(5))])
    for step in ("commit_staged", "_export_days"):  # runs broken off before the last two steps have exported nothing
        with monkeypatch.context() as patch:
            patch.setattr(daily_refresh, step, lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                refresh(2)
        assert day_files(export) == before
    assert refresh(2) == 3
    assert result() == [(d(1), 1, 0, Decimal("1.25"), 2), (d(2), 1, 0, Decimal("2.50"), 1), (d(4), 1, 1, Decimal(0), 2)]
    after = day_files(export)
    assert after["trip_date=2025-03-02"] == before["trip_date=2025-03-02"]
    assert after["trip_date=2025-03-01"] != before["trip_date=2025-03-01"]

    assert refresh(3) == 0
    land(landing, "no-rows.csv", [])
    assert refresh(4) == 0
    assert day_files(export) == after
    land(landing, "c.csv", [(9, at(1), at(1, 9), "1.00", at(6))])
    assert refresh(5) == 1
    assert result()[0] == (d(1), 2, 0, Decimal("2.25"), 5)


def test_a_first_file_without_rows(spark, scratch, database):
    land(f"{scratch}/in", "a.csv", [])
    assert refresh_daily_trips(spark, f"{scratch}/in", f"{database}.trips", f"{scratch}/c", f"{scratch}/e", run=1) == 0
    assert exported_daily_trips(spark, f"{scratch}/e").count() == 0
