"""Reports over a few made-up trips, with results worked out by hand."""

from __future__ import annotations

import datetime as _dt

from dockyard.jobs.durations import trip_duration_profile_of
from dockyard.jobs.feedback import feedback_terms_of, terms
from dockyard.jobs.under_way import peak_trips_under_way_of

T = lambda text: _dt.datetime.fromisoformat(text)


def test_peak_trips(spark):
    rows = [
        (1, "2025-03-01T10:00", "2025-03-01T11:00", 1),
        (2, "2025-03-01T11:00", "2025-03-01T12:00", 1),  # starts as trip 1 ends
        (3, "2025-03-01T23:00", "2025-03-02T00:00", 1),  # over at midnight
        (4, "2025-03-01T23:30:00.000001", "2025-03-02T09:00", 1),
        (5, "2025-03-02T08:00", "2025-03-02T08:00", 1),  # no time at all
        (6, "2025-03-04T08:00", None, 1),
        (6, "2025-03-04T08:00", "2025-03-04T08:30", 2),
        (6, "2025-03-04T08:00", "2025-03-04T08:30", 2),
    ]
    trips = spark.createDataFrame(
        [(i, T(a), b and T(b), _dt.datetime(2025, 4, v)) for i, a, b, v in rows],
        "trip_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, recorded_at timestamp_ntz",
    )
    got = sorted(tuple(r) for r in peak_trips_under_way_of(trips).collect())
    assert got == [
        (_dt.date(2025, 3, 1), 2, T("2025-03-01T23:30:00.000001")),
        (_dt.date(2025, 3, 2), 1, T("2025-03-02T00:00")),
        (_dt.date(2025, 3, 3), 0, T("2025-03-03T00:00")),
        (_dt.date(2025, 3, 4), 1, T("2025-03-04T08:00")),
    ]
    assert peak_trips_under_way_of(trips.limit(0)).count() == 0


def test_terms_are_words_and_whole_emoji():
    assert terms("Straße, STRASSE x2-y") == ["strasse", "strasse", "x2", "y"]
    assert terms("ok👍🏽👨‍👩‍👧🇩🇪🇫🇷ok ❤️!") == ["ok", "👍🏽", "👨‍👩‍👧", "🇩🇪", "🇫🇷", "ok", "❤️"]
    assert terms(" \r\n.,") == []


def test_feedback_terms_rank_ties_alike(spark):
    rows = [(1, 1, "old"), (1, 2, "Good good bike"), (1, 2, "Good good bike"), (2, 1, "bike"), (3, 1, "slow"), (4, 1, None)]
    trips = spark.createDataFrame(
        [(i, _dt.datetime(2025, 4, v), _dt.datetime(2025, 3, 31, 23, 59), text) for i, v, text in rows],
        "trip_id bigint, recorded_at timestamp_ntz, start_time timestamp_ntz, feedback string",
    )
    month = _dt.date(2025, 3, 1)
    assert sorted(tuple(r) for r in feedback_terms_of(trips).collect()) == [
        (month, "bike", 2, 2, 1), (month, "good", 2, 1, 1), (month, "slow", 1, 1, 3),
    ]


def test_durations_ignore_the_session_time_zone(spark):
    trips = spark.createDataFrame(
        [(1, 7, T("2025-03-30T01:30"), T("2025-03-30T03:30"), T("2025-04-01T00:00"))],
        "trip_id bigint, start_station_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, recorded_at timestamp_ntz",
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")  # clocks go forward that night
    try:
        assert trip_duration_profile_of(trips).first().max_sec == 7200
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
