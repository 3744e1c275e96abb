"""The history of rider profiles, with the time each one was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockyard.operators.history import merge_history

COLUMNS = ("rider_id", "valid_from", "valid_to", "display_name", "email", "plan", "signup_date", "birth_year", "gender", "postcode")

RIDER_PROFILE_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT * FROM riders),
p AS (
  SELECT *, LAG({values}) OVER w AS before, ROW_NUMBER() OVER w AS n FROM v
  WINDOW w AS (PARTITION BY rider_id ORDER BY updated_at))
SELECT rider_id, updated_at AS valid_from, LEAD(updated_at) OVER (PARTITION BY rider_id ORDER BY updated_at) AS valid_to, {columns}
FROM p WHERE n = 1 OR before IS DISTINCT FROM {values}
""".format(columns=", ".join(COLUMNS[3:]), values="struct_pack(" + ", ".join(f"{c} := {c}" for c in COLUMNS[3:]) + ")")


def merge_profiles(spark: SparkSession, table: str, riders: DataFrame) -> DataFrame:
    """Merge rider feed rows into the history, whatever order they arrive in; returns one row per account and period."""
    return merge_history(spark, table, riders, "rider_id", "updated_at").select(*COLUMNS)
