"""Column types of the bike-share feeds, as Spark DDL.

Text feeds (CSV, JSON lines) are always read with these declared types; types
are never guessed from the data.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

TRIPS = (
    "trip_id bigint, bike_id bigint, rider_id bigint, rider_type string, "
    "start_station_id bigint, end_station_id bigint, start_time timestamp_ntz, "
    "end_time timestamp_ntz, start_lat double, start_lon double, end_lat double, "
    "end_lon double, fare decimal(9,2), feedback string, recorded_at timestamp_ntz"
)
STATIONS = (
    "station_id bigint, code string, name string, district string, lat double, "
    "lon double, capacity int, is_virtual boolean, opened_on date, closed_on date"
)
BIKES = (
    "bike_id bigint, serial string, model string, is_electric boolean, "
    "battery_wh int, commissioned_on date, retired_on date"
)
RIDERS = (
    "rider_id bigint, updated_at timestamp_ntz, display_name string, email string, "
    "plan string, signup_date date, birth_year int, gender string, postcode string"
)
STATION_STATUS = (
    "station_id bigint, reported_at timestamp_ntz, bikes_available int, "
    "ebikes_available int, docks_available int, is_renting boolean, is_returning boolean"
)

DDL = {
    "trips": TRIPS,
    "stations": STATIONS,
    "bikes": BIKES,
    "riders": RIDERS,
    "station_status": STATION_STATUS,
}

# Version keys: rows equal in (key, version column) are copies of one record.
VERSION_KEYS = {
    "trips": ("trip_id", "recorded_at"),
    "riders": ("rider_id", "updated_at"),
    "station_status": ("station_id", "reported_at"),
}


def struct(name: str) -> StructType:
    return StructType.fromDDL(DDL[name])
