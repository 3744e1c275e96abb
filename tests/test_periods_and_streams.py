"""Overlaps, profile history, rolling counts and returns against plain Python over small rows."""

from __future__ import annotations

import datetime as _dt
import itertools
import random

import pytest

from dockyard import schemas
from dockyard.jobs.active_riders import active_riders, summarise_days
from dockyard.operators.history import merge_history
from dockyard.operators.overlaps import overlapping_pairs
from dockyard.sinks.export import export_table
from dockyard.sinks.sink import Sink
from dockyard.streaming.returns import RETURNS, end_feed, follow_returns

NOON = _dt.datetime(2025, 3, 30, 1, 59, 59, 999_999)


def after(seconds: float) -> _dt.datetime:
    return NOON + _dt.timedelta(seconds=seconds)


def test_each_overlap_is_found_once(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([1, 1, 2, None]), after(s := rng.randrange(0, 90_000)), after(s + rng.choice([-5, 0, 1, 600, 899, 900, 4000, 70_000, 10**9]))) for i in range(300)]
    rows += [(900, 7, after(0), after(60)), (901, 7, after(60), after(90)), (902, 7, after(0), after(60)), (903, 7, None, after(1)), (904, 7, after(1), None)]
    df = spark.createDataFrame(rows, "id long, bike int, a timestamp_ntz, b timestamp_ntz")
    found = sorted(tuple(r) for r in overlapping_pairs(df, "bike", "id", "a", "b").collect())
    live = [r for r in rows if r[1] is not None and r[2] and r[3] and r[3] > r[2]]
    want = []
    for x, y in itertools.combinations(sorted(live, key=lambda r: (r[2], r[0])), 2):
        if x[1] == y[1] and y[2] < x[3]:
            want.append((x[0], y[0], x[1], y[2], min(x[3], y[3])))
    assert found == sorted(want) and (900, 902, 7, after(0), after(60)) in found
    assert overlapping_pairs(df.where("false"), "bike", "id", "a", "b").count() == 0


def periods(versions: set[tuple]) -> list[tuple]:
    """(id, from, to, plan) worked out version by version."""
    out = []
    for key, group in itertools.groupby(sorted(versions, key=lambda v: v[:2]), key=lambda v: v[0]):
        mine = []
        for _, time, plan in group:
            if not mine or mine[-1][3] != plan:
                if mine:
                    mine[-1] = (*mine[-1][:2], time, mine[-1][3])
                mine.append((key, time, None, plan))
        out += mine
    return out


def test_history_is_the_same_in_any_order(spark, database):
    rng = random.Random(4)
    versions = {(rng.randrange(12), after(s), rng.choice(["a", "b", None, "A"])) for s in range(140)}
    late = {(1, after(1000), "a"), (1, after(1020), "a"), (1, after(1010), "b")}  # the last one splits a period
    order = sorted(versions, key=lambda v: v[1]) + sorted(late, key=lambda v: v[2])
    batches = [order[70:142], order[:30], order[:30], order[30:70], order[142:]]
    table, seen = f"{database}.history", set()
    for batch in batches:
        df = spark.createDataFrame(batch + batch[:3], "id long, at timestamp_ntz, plan string")
        seen |= set(batch)
        found = merge_history(spark, table, df, "id", "at", buckets=3)
        assert sorted(map(tuple, found.collect()), key=str) == sorted(periods(seen), key=str)
    assert found.columns == ["id", "valid_from", "valid_to", "plan"]


def test_riders_of_several_days_count_once(spark, scratch):
    day = lambda d: _dt.datetime(2025, 3, d, 23, 59)
    stations = spark.createDataFrame([(1, "Süd"), (2, None)], "station_id long, district string")
    trips = [(1, r, day(1)) for r in range(3000)] + [(1, r, day(3)) for r in range(2000, 4000)] + [(2, 5, day(3)), (None, 6, day(3)), (9, 5, day(3)), (1, None, day(4))]
    df = spark.createDataFrame(trips, "start_station_id long, rider_id long, start_time timestamp_ntz")
    summarise_days(df.where("start_time < '2025-03-02'"), stations, scratch)
    summarise_days(df.where("start_time >= '2025-03-02'"), stations, scratch)
    found = {(r["trip_date"].day, r["district"]): (r["two"], r["three"]) for r in active_riders(spark, scratch, {"two": 2, "three": 3}).collect()}
    exact = {(1, "Süd"): (3000, 3000), (3, "Süd"): (2000, 4000), (3, None): (2, 2)}
    assert found.keys() == exact.keys()
    assert all(v == pytest.approx(exact[k], rel=0.05) for k, v in found.items())


def test_returns_are_paired_over_restarts(spark, scratch):
    hour, columns = 3600, schemas.struct("trips")

    def land(*rows):
        """(trip, hours after noon, closed?) as one landed file."""
        full = []
        for trip, at, closed in rows:
            row = dict.fromkeys(columns.names) | {"trip_id": trip, "bike_id": trip, "start_time": NOON, "recorded_at": after(at * hour)}
            full.append(tuple((row | {"end_time": NOON if closed else None}).values()))
        export_table(spark.createDataFrame(full, columns).coalesce(1), Sink.files("csv", f"{scratch}/in"), mode="append")

    def run():
        query = follow_returns(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/progress", max_files_per_trigger=1)
        assert query.awaitTermination(300) and query.exception() is None
        return sorted((r["trip_id"], r["opened_at"], r["returned_at"]) for r in spark.read.schema(RETURNS).parquet(f"{scratch}/out").collect())

    land((1, 0, False), (1, 0, False), (2, 0, False), (3, 0, False), (3, 30, True))
    land((1, 24, True), (1, 20, True), (2, 24.001, True), (4, 50, False), (4, 49, True))
    run()
    land((5, 200, False), (5, 200.5, True))
    early = run()
    assert {r[0] for r in early} == {1, 2, 3, 4}  # decided before the feed ends
    end_feed(spark, f"{scratch}/in", after(201 * hour))
    assert run() == [
        (1, NOON, after(20 * hour)), (2, NOON, None), (3, NOON, None), (4, after(50 * hour), None), (5, after(200 * hour), after(200.5 * hour))
    ]
