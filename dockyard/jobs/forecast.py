"""Forecast of the departures of each station per hour, to plan where bikes are needed.

Most stations see less than one departure an hour, so the same hour of past weeks says little by itself.
The model therefore starts from what such a station would see if its departures were spread over
the week like those of all stations, and moves towards the station's own mean of that hour the more
weeks it has seen.  Recent weeks count more, so that the forecast follows the season.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.jobs.common import read_feed
from dockyard.jobs.demand import iso_weekday
from dockyard.operators.latest import latest_versions
from dockyard.session import new_run_dir, stored

HALF_LIFE_DAYS = 56
# The common week counts as much as this many departures expected of the station in that hour.
PRIOR_DEPARTURES = 4.0
MODEL = "station_id bigint, weekday int, hour int, expected double"


def hourly_departures(trips: DataFrame) -> DataFrame:
    """(station_id, trip_date, hour, n): departures of current trips with a start station."""
    current = latest_versions(trips.select("trip_id", "recorded_at", "start_station_id", "start_time"), "trip_id", "recorded_at")
    return current.where("start_station_id is not null").groupBy(
        F.col("start_station_id").alias("station_id"), F.to_date("start_time").alias("trip_date"), F.hour("start_time").alias("hour")
    ).agg(F.count("*").alias("n"))


def _weight(day: Column, until: _dt.date) -> Column:
    return F.pow(F.lit(0.5), F.datediff(F.lit(until), day) / HALF_LIFE_DAYS)


def learn_demand(departures: DataFrame, until: _dt.date, folder: str) -> DataFrame:
    """Learn each station's expected departures per weekday and hour from the days before ``until``.

    The model is kept in ``folder``, a new one, and returned as stored: one row per station, weekday
    (1 is Monday) and hour.  Stations without a departure before that day have none.
    """
    spark = departures.sparkSession
    past = departures.where(F.col("trip_date") < F.lit(until))
    first = past.agg(F.min("trip_date")).first()[0]
    if first is None:
        spark.createDataFrame([], MODEL).write.mode("errorifexists").parquet(folder)
        return spark.read.schema(MODEL).parquet(folder)
    days = spark.range((until - first).days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"))
    seen = days.groupBy(iso_weekday(F.col("day")).alias("weekday")).agg(F.sum(_weight(F.col("day"), until)).alias("days"))

    own = past.groupBy("station_id", iso_weekday(F.col("trip_date")).alias("weekday"), "hour").agg(
        F.sum(F.col("n") * _weight(F.col("trip_date"), until)).alias("n")
    )
    own = stored(own, "station-weeks")  # at most 168 rows a station
    # At most 168 rows: what share of a week's departures falls into each hour.
    week = spark.range(7 * 24).select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday"), (F.col("id") % 24).cast("int").alias("hour")
    )
    week = week.join(own.groupBy("weekday", "hour").agg(F.sum("n").alias("all")), ["weekday", "hour"], "left").join(seen, "weekday", "left")
    hours = [
        (r["weekday"], r["hour"], float(r["all"] or 0), float(r["days"] or 0)) for r in week.collect()
    ]
    total = sum(r[2] for r in hours)
    common = F.array(*(
        F.struct(F.lit(d).alias("weekday"), F.lit(h).alias("hour"), F.lit(n / total).alias("share"), F.lit(seen_days).alias("days"))
        for d, h, n, seen_days in hours
    ))
    stations = own.groupBy("station_id").agg(F.sum("n").alias("station_n")).select("station_id", "station_n", F.inline(common))
    # Expected in all days seen, if the station's week were like the common one.
    usual = F.col("station_n") * F.col("share")
    pull = F.lit(PRIOR_DEPARTURES)
    blended = F.when(usual > 0, usual * (F.coalesce("n", F.lit(0.0)) + pull) / (usual + pull)).otherwise(F.lit(0.0))
    expected = F.when(F.col("days") > 0, blended / F.col("days")).otherwise(F.lit(0.0))
    model = stations.join(own, ["station_id", "weekday", "hour"], "left").select("station_id", "weekday", "hour", expected.alias("expected"))
    model.write.mode("errorifexists").parquet(folder)
    return spark.read.schema(MODEL).parquet(folder)


def forecast(model: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """(station_id, trip_date, hour, predicted) for every station of the model and every hour from ``first`` to ``last``."""
    days = F.explode(F.sequence(F.lit(first), F.lit(last)))
    dates = model.sparkSession.range(1).select(days.alias("trip_date")).withColumn("weekday", iso_weekday(F.col("trip_date")))
    return model.join(F.broadcast(dates), "weekday").select("station_id", "trip_date", "hour", F.col("expected").alias("predicted"))


def station_demand_forecast(
    spark: SparkSession, source_dir: str, first: _dt.date = _dt.date(2025, 8, 1), last: _dt.date = _dt.date(2025, 8, 31)
) -> DataFrame:
    """Forecast departures per station, day and hour of a month, learned from the days before, beside the actual ones."""
    departures = stored(hourly_departures(read_feed(spark, source_dir, "trips")), "hourly-departures")
    predicted = forecast(learn_demand(departures, first, new_run_dir(spark, "demand-model")), first, last)
    return predicted.join(departures, ["station_id", "trip_date", "hour"], "left").select(
        "station_id", "trip_date", "hour", F.coalesce("n", F.lit(0)).cast("long").alias("actual"), "predicted"
    )
