"""Station, fleet and rider reports over a few made-up trips, with results worked out by hand."""

from __future__ import annotations

import datetime as _dt
import decimal

import pytest

from dockyard.jobs.availability import station_daily_availability_of
from dockyard.jobs.capacity import station_capacity_breaches_of
from dockyard.jobs.demand import station_hourly_demand_of
from dockyard.jobs.fleet import bike_daily_use_of
from dockyard.jobs.flows import station_flow_balance_of
from dockyard.jobs.last_seen import bike_last_seen_of
from dockyard.jobs.lateness import late_record_report_of
from dockyard.jobs.retention import rider_retention_of
from dockyard.jobs.revenue import daily_rider_type_revenue_of

D = lambda text: text and _dt.date.fromisoformat(f"2025-{text}")
T = lambda text: text and _dt.datetime.fromisoformat(f"2025-{text}")

# trip, bike, rider, rider type, start and end station, start, end, fare, recorded at
TRIPS = [
    (1, 10, 1, " Member", 1, None, "03-03T08:10", None, None, "03-03T08:10"),  # delivered open first
    (1, 10, 1, " Member", 1, 2, "03-03T08:10", "03-03T08:40:00.900000", "2.50", "03-03T09:00"),
    (1, 10, 1, " Member", 1, 2, "03-03T08:10", "03-03T08:40:00.900000", "2.50", "03-03T09:00"),  # a copy
    (2, 10, 2, "member", 2, 1, "03-03T23:50", "03-04T00:10", "-1.00", "03-06T00:10"),  # past midnight; a refund
    (3, 11, 1, None, 1, None, "03-10T08:59", "03-10T08:50", None, "03-11T08:50"),  # ends before it starts
    (4, 12, 3, "casual", 9, 1, "04-05T10:00", "04-05T10:00:30", "0.10", "04-20T00:00"),  # unlisted station and bike
    (5, 11, 2, "casual", 1, None, "04-06T10:00", None, None, "04-06T10:00"),  # still open
    (6, None, None, "member ", None, 2, "04-06T07:00", "04-06T07:30", "1.00", "04-06T08:00"),
]
STATIONS = [(1, 10, False, "03-05", None), (2, None, True, "01-01", "03-10"), (3, 8, False, "01-01", None)]
BIKES = [(10, "03-04", None), (11, "01-01", "03-10"), (13, "01-01", None)]
RIDERS = [(1, "01-01", "02-01"), (1, "02-01", "03-15"), (2, "01-01", "04-01"), (3, "01-01", "03-20"), (4, "01-01", "03-31")]
SNAPSHOTS = [
    (1, "03-03T08:00", 0, 10), (1, "03-03T08:00", 0, 10), (1, "03-03T09:00", -1, 0), (1, "03-03T10:00", 3, 0),
    (1, "03-04T00:00", 4, 9), (2, "03-03T08:00", -1, 5), (7, "03-03T10:00", 50, 50),
]


@pytest.fixture(scope="module")
def trips(spark):
    money = lambda text: text and decimal.Decimal(text)
    return spark.createDataFrame(
        [(*r[:6], T(r[6]), T(r[7]), money(r[8]), T(r[9])) for r in TRIPS],
        "trip_id bigint, bike_id bigint, rider_id bigint, rider_type string, start_station_id bigint, end_station_id bigint, "
        "start_time timestamp_ntz, end_time timestamp_ntz, fare decimal(9,2), recorded_at timestamp_ntz",
    )


@pytest.fixture(scope="module")
def stations(spark):
    ddl = "station_id bigint, capacity int, is_virtual boolean, opened_on date, closed_on date"
    return spark.createDataFrame([(*r[:3], D(r[3]), D(r[4])) for r in STATIONS], ddl)


@pytest.fixture(scope="module")
def bikes(spark):
    return spark.createDataFrame([(b, D(a), D(z)) for b, a, z in BIKES], "bike_id bigint, commissioned_on date, retired_on date")


@pytest.fixture(scope="module")
def snapshots(spark):
    ddl = "station_id bigint, reported_at timestamp_ntz, bikes_available int, docks_available int"
    return spark.createDataFrame([(s, T(at), b, d) for s, at, b, d in SNAPSHOTS], ddl)


def check(df, expected):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(expected)
    assert set(rows) == set(expected)


def test_revenue(trips):
    m = decimal.Decimal
    check(daily_rider_type_revenue_of(trips), [
        (D("03-03"), "member", 2, m("1.50"), 1), (D("03-10"), None, 1, None, 0),
        (D("04-05"), "casual", 1, m("0.10"), 0), (D("04-06"), "member", 1, m("1.00"), 0),
    ])


def test_flows(trips, stations):
    check(station_flow_balance_of(trips, stations), [
        (1, D("03-03"), 1, 0, -1, True), (1, D("03-04"), 0, 1, 1, True), (1, D("03-10"), 1, 0, -1, True),
        (1, D("04-05"), 0, 1, 1, True), (2, D("03-03"), 1, 1, 0, True), (2, D("04-06"), 0, 1, 1, True),
        (9, D("04-05"), 1, 0, -1, False),
    ])


def test_bike_use(trips, bikes):
    check(bike_daily_use_of(trips, bikes), [
        (10, D("03-03"), 2, 3000, True, False), (11, D("03-10"), 1, 0, True, True), (12, D("04-05"), 1, 30, False, None),
    ])


def test_late_records(trips):
    check(late_record_report_of(trips), [
        (D("03-03"), 2, 1, 0, 0, 0, 0),
        (D("03-06"), 1, 1, 1, 1, 0, 0),  # two days to the microsecond
        (D("03-11"), 1, 1, 0, 0, 0, 0),  # one day to the microsecond
        (D("04-06"), 2, 1, 0, 0, 0, 0), (D("04-20"), 1, 1, 1, 0, 0, 1),
    ])


def test_last_seen(trips, bikes):
    check(bike_last_seen_of(trips, bikes), [
        (10, True, 2, 2, T("03-04T00:10"), 1, False, True), (11, True, 1, 3, T("03-10T08:50"), None, False, False),
        (12, False, 1, 4, T("04-05T10:00:30"), 1, None, False), (13, True, 0, None, None, None, False, True),
    ])


def test_hourly_demand(trips, stations):
    # Station 1 opens after its first departure and then sees four Mondays, station 2 two.
    check(station_hourly_demand_of(trips, stations), [(1, 1, 8, 1, 4, 0.25), (2, 1, 23, 1, 2, 0.5)])


def test_retention(spark, trips):
    riders = spark.createDataFrame(
        [(i, _dt.datetime.combine(D(at), _dt.time()), D(signup)) for i, at, signup in RIDERS],
        "rider_id bigint, updated_at timestamp_ntz, signup_date date",
    )
    check(rider_retention_of(trips, riders), [("2025-03", "2025-03", 1, 3), ("2025-03", "2025-04", 1, 3)])


def test_availability_and_capacity(snapshots, stations):
    check(station_daily_availability_of(snapshots), [
        (1, D("03-03"), 3, 1, 1, 2, 1.5), (1, D("03-04"), 1, 0, 0, 0, 4.0), (2, D("03-03"), 1, 1, 0, 0, None),
        (7, D("03-03"), 1, 0, 0, 0, 50.0),
    ])
    check(station_capacity_breaches_of(snapshots, stations), [
        (1, D("03-03"), 10, False, 3, 0, None), (1, D("03-04"), 10, False, 1, 1, 3), (2, D("03-03"), None, True, 1, 0, None),
        (7, D("03-03"), None, None, 1, 0, None),
    ])


def test_reports_without_trips(trips, stations, bikes):
    none = trips.limit(0)
    for report in (station_hourly_demand_of(none, stations), station_flow_balance_of(none, stations),
                   bike_daily_use_of(none, bikes), daily_rider_type_revenue_of(none), late_record_report_of(none)):
        assert report.count() == 0
    assert bike_last_seen_of(none, bikes).where("n_trips = 0 and unseen_30_days").count() == len(BIKES)
