"""Keeps the trips table quick to search by station and by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.operators.layout import compact_table, files_per_lookup

FILES = 64


def compact_trips(spark: SparkSession, table: str, files: int = FILES) -> DataFrame:
    """Rewrite the trips table into ``files`` files, each with few stations and a short time."""
    return compact_table(spark, table, ("start_station_id", "start_time"), files=files)


def trip_lookups(trips: DataFrame) -> DataFrame:
    """Per start station and per start date: the trips found, and how many files a search has to open."""
    lookups = {"start_station_id": F.col("start_station_id"), "start_date": F.to_date("start_time")}
    stations, dates = (
        files_per_lookup(trips, value).select(F.lit(name).alias("column_name"), F.col("value").cast("string"), "n_rows", "n_files")
        for name, value in lookups.items()
    )
    return stations.unionByName(dates)
