"""Reference checks: trip records naming a station, bike or rider that is unknown.

Plan, chosen for skew: the ids a trip names are unpivoted into (check, id)
pairs; the distinct pairs (map-side combined, so a hot station or account
collapses early) are anti-joined with the reference keys, each side holding
every key once; only then are the few bad pairs joined back to the trip
records.  Adaptive execution broadcasts the bad pairs when they turn out small
and splits skewed partitions when they do not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (check name, trips column, reference table name, reference key column)
TRIP_REFERENCES = (
    ("start_station", "start_station_id", "stations", "station_id"),
    ("end_station", "end_station_id", "stations", "station_id"),
    ("bike", "bike_id", "bikes", "bike_id"),
    ("rider", "rider_id", "riders", "rider_id"),
)


def missing_references(trips: DataFrame, references: dict[str, DataFrame]) -> DataFrame:
    """``trip_id, recorded_at, failed_check, bad_id``: one row per record and failed check."""
    pairs = F.array(*[
        F.struct(F.lit(check).alias("failed_check"), F.col(col).cast("bigint").alias("bad_id"))
        for check, col, _, _ in TRIP_REFERENCES
    ])
    named = (
        trips.select("trip_id", "recorded_at", F.inline(pairs))
        .where(F.col("bad_id").isNotNull())
    )
    known = None
    for check, _, ref_table, ref_key in TRIP_REFERENCES:
        part = references[ref_table].select(
            F.lit(check).alias("failed_check"), F.col(ref_key).cast("bigint").alias("bad_id")
        )
        known = part if known is None else known.unionByName(part)
    known = known.distinct()
    bad = named.select("failed_check", "bad_id").distinct().join(known, ["failed_check", "bad_id"], "left_anti")
    return named.join(bad, ["failed_check", "bad_id"], "inner").select(
        "trip_id", "recorded_at", "failed_check", "bad_id"
    )


# The same rows in plain SQL, one UNION ALL branch per check, for checking.
MISSING_REFERENCES_SQL = """
SELECT trip_id, recorded_at, 'start_station' AS failed_check, start_station_id AS bad_id
FROM trips WHERE start_station_id IS NOT NULL
  AND start_station_id NOT IN (SELECT station_id FROM stations)
UNION ALL
SELECT trip_id, recorded_at, 'end_station', end_station_id
FROM trips WHERE end_station_id IS NOT NULL
  AND end_station_id NOT IN (SELECT station_id FROM stations)
UNION ALL
SELECT trip_id, recorded_at, 'bike', bike_id
FROM trips WHERE bike_id IS NOT NULL
  AND bike_id NOT IN (SELECT bike_id FROM bikes)
UNION ALL
SELECT trip_id, recorded_at, 'rider', rider_id
FROM trips WHERE rider_id IS NOT NULL
  AND rider_id NOT IN (SELECT rider_id FROM riders)
"""
