"""Trips followed as a stream: each one reported open is paired with its return, or reported missing.

Two reads of the feed, open and closed records, are joined on the trip and a time limit.  Spark keeps
a record only until the watermark says that no partner can come any more, and writes a trip as soon as its outcome is certain.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockyard import schemas
from dockyard.plans.sql import with_settings
from dockyard.sinks.export import export_table
from dockyard.sinks.sink import Sink
from dockyard.sources.formats import NULL_MARKER
from dockyard.streaming.landing import append_stream, landing_stream

TIME_TO_RETURN = "24 hours"
LATENESS = "3 days"  # files of a day may come two days late, and hold records from its first minute on
END_OF_FEED = -(2**63)  # no trip has this number
RETURNS = "trip_id bigint, opened_at timestamp_ntz, bike_id bigint, start_station_id bigint, returned_at timestamp_ntz"


def paired_returns(records: DataFrame, *, limit: str = TIME_TO_RETURN, lateness: str = LATENESS) -> DataFrame:
    """(trip_id, opened_at, bike_id, start_station_id, returned_at) of every open record of a stream of trips.

    returned_at is the first closed record of the trip after it and at most ``limit`` later, null if there is none.
    Repeated records count once, and END_OF_FEED only moves time on.  The session's time zone must be UTC.
    """

    def side(at: str, is_open: bool) -> DataFrame:
        timed = records.withColumn(at, F.col("recorded_at").cast("timestamp")).withWatermark(at, lateness)
        # As the condition needs the time, Spark leaves it behind the watermark, which so sees every record.
        return timed.where(F.when(F.col(at).isNotNull(), (F.col("end_time").isNull() == is_open) & (F.col("trip_id") != END_OF_FEED)))

    opened = side("opened_at", True).select("trip_id", "opened_at", "bike_id", "start_station_id")
    closed = side("closed_at", False).select(F.col("trip_id").alias("closed_trip"), "closed_at")
    in_time = (F.col("closed_at") > F.col("opened_at")) & (F.col("closed_at") <= F.col("opened_at") + F.expr(f"INTERVAL {limit}"))
    pairs = opened.join(closed, (F.col("trip_id") == F.col("closed_trip")) & in_time, "left")
    first = pairs.groupBy("trip_id", "opened_at", "bike_id", "start_station_id").agg(F.min("closed_at").alias("returned_at"))
    ntz = lambda name: F.col(name).cast("timestamp_ntz").alias(name)
    return first.select("trip_id", ntz("opened_at"), "bike_id", "start_station_id", ntz("returned_at"))


def follow_returns(
    spark: SparkSession, landing: str, folder: str, checkpoint: str, *, max_files_per_trigger: int | None = None,
    null_marker: str = NULL_MARKER,
) -> StreamingQuery:
    """Read the trip files landed so far and append the trips decided by then to ``folder``.

    A later start, also after a stop or failure, goes on from ``checkpoint``.
    """
    with with_settings(spark, {"spark.sql.session.timeZone": "UTC"}):  # wall-clock times have no gaps there
        trips = landing_stream(
            spark, landing, format="csv", schema=schemas.TRIPS, max_files_per_trigger=max_files_per_trigger, null_marker=null_marker
        )
        return append_stream(paired_returns(trips), folder, checkpoint)


def end_feed(spark: SparkSession, landing: str, last: _dt.datetime, *, null_marker: str = NULL_MARKER) -> None:
    """Land a record of no trip, days after the ``last`` one, so that every open trip is decided."""
    columns = schemas.struct("trips")
    row = {name: None for name in columns.names} | {
        "trip_id": END_OF_FEED, "recorded_at": last + _dt.timedelta(days=8), "start_time": last,
    }
    end = spark.createDataFrame([tuple(row[name] for name in columns.names)], columns)
    export_table(end.coalesce(1), Sink.files("csv", landing, null_marker=null_marker), mode="append")
