"""Forecasts of departures: worked by hand on small rows, and better than last week's figures on the trips."""

from __future__ import annotations

import datetime as _dt

import pytest
from pyspark.sql import functions as F

from dockyard.jobs.common import read_feed
from dockyard.jobs.forecast import HALF_LIFE_DAYS, PRIOR_DEPARTURES, forecast, hourly_departures, learn_demand, station_demand_forecast

MONDAY = _dt.date(2025, 3, 3)
DEPARTURES = "station_id long, trip_date date, hour int, n long"


def test_a_station_is_drawn_to_the_common_week(spark, scratch):
    day = lambda n: MONDAY + _dt.timedelta(days=n)
    rows = [(1, day(0), 8, 6), (2, day(0), 8, 1), (2, day(1), 9, 3), (3, day(7), 8, 50)]  # the last one comes too late
    model = learn_demand(spark.createDataFrame(rows, DEPARTURES), day(7), scratch + "/model")
    found = {tuple(r)[:3]: r["predicted"] for r in forecast(model, day(7), day(8)).collect()}
    assert len(found) == 2 * 2 * 24  # both stations, two days
    weight = lambda n: 0.5 ** ((7 - n) / HALF_LIFE_DAYS)
    monday, tuesday = 7 * weight(0), 3 * weight(1)
    own = weight(0) + tuesday
    usual = own * monday / (monday + tuesday)
    want = usual * (weight(0) + PRIOR_DEPARTURES) / (usual + PRIOR_DEPARTURES) / weight(0)
    assert found[2, day(7), 8] == pytest.approx(want)
    assert found[1, day(8), 9] > 0 and found[1, day(8), 10] == 0  # it never had a departure on a Tuesday
    assert spark.read.parquet(scratch + "/model").count() == 2 * 7 * 24


def test_nothing_to_learn_from(spark, scratch):
    model = learn_demand(spark.createDataFrame([(1, MONDAY, 8, 6)], DEPARTURES), MONDAY, scratch + "/model")
    assert forecast(model, MONDAY, MONDAY).count() == 0


def test_forecast_beats_the_week_before(spark, sf0001):
    found = station_demand_forecast(spark, sf0001)
    trips = hourly_departures(read_feed(spark, sf0001, "trips"))
    week = trips.where("trip_date between '2025-07-25' and '2025-07-31'")
    plain = week.select("station_id", F.dayofweek("trip_date").alias("weekday"), "hour", F.col("n").alias("plain"))
    both = found.withColumn("weekday", F.dayofweek("trip_date")).join(plain, ["station_id", "weekday", "hour"], "left").fillna(0, ["plain"])
    error = lambda guess: F.avg((F.col(guess) - F.col("actual")) ** 2)
    ours, last_week, least, n = both.agg(error("predicted"), error("plain"), F.min("predicted"), F.count("predicted")).first()
    assert ours <= 0.75 * last_week and least >= 0
    stations = trips.where("trip_date < '2025-08-01'").select("station_id").distinct().count()
    assert n == found.count() == stations * 31 * 24
