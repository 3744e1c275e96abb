"""Trip reference checks against a brute-force answer."""

from __future__ import annotations

import datetime as _dt

from dockyard.operators.references import missing_references
from helpers import assert_same_rows

TRIPS = "trip_id bigint, recorded_at timestamp_ntz, start_station_id bigint, end_station_id bigint, " \
        "bike_id bigint, rider_id bigint"


def test_missing_references(spark):
    t = _dt.datetime(2025, 3, 1)
    trips = [
        (1, t, 10, 11, 100, 1000),
        (2, t, 99, 99, 100, None),      # unknown station twice
        (2, t, 99, 99, 100, None),      # repeated record
        (3, t, None, None, None, None),  # nulls never fail
        (4, t, 10, 12, 999, 1001),      # unknown end station and bike
        (5, t, 10, 10, 100, 5555),      # unknown rider
    ]
    stations, bikes, riders = [10, 11], [100], [1000, 1001, 1001]
    refs = {
        "stations": spark.createDataFrame([(s,) for s in stations], "station_id bigint"),
        "bikes": spark.createDataFrame([(b,) for b in bikes], "bike_id bigint"),
        "riders": spark.createDataFrame([(r,) for r in riders], "rider_id bigint"),
    }
    expected = []
    for tid, rec, ss, es, b, r in trips:
        for check, value, known in (("start_station", ss, stations), ("end_station", es, stations),
                                    ("bike", b, bikes), ("rider", r, riders)):
            if value is not None and value not in known:
                expected.append((tid, rec, check, value))
    got = missing_references(spark.createDataFrame(trips, TRIPS), refs)
    want = spark.createDataFrame(expected, "trip_id bigint, recorded_at timestamp_ntz, failed_check string, "
                                           "bad_id bigint")
    assert_same_rows(got, want)
