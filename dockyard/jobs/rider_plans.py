"""Plan changes per rider account, in time order.

Profile versions are collapsed to one per (rider_id, updated_at), plan labels
are normalised (lower case, blanks, hyphens and underscores folded to single
spaces, trimmed), and every version is kept whose plan differs from the
account's previous version, a null plan included; each account's first
version is always kept.  The previous version is found without gathering an
account's history in one task (see :mod:`dockyard.operators.previous`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.jobs.common import read_feed
from dockyard.operators.previous import with_previous

RIDER_PLAN_CHANGES_SQL = """
WITH v AS (SELECT DISTINCT rider_id, updated_at, plan FROM riders),
n AS (SELECT rider_id, updated_at,
             trim(regexp_replace(lower(plan), '[\\s_-]+', ' ', 'g')) AS plan FROM v),
l AS (SELECT *, LAG(plan) OVER w AS previous_plan, ROW_NUMBER() OVER w AS rn
      FROM n WINDOW w AS (PARTITION BY rider_id ORDER BY updated_at))
SELECT rider_id, updated_at, previous_plan, plan
FROM l
WHERE rn = 1 OR previous_plan IS DISTINCT FROM plan
"""


def normalize_plan(col: str | Column) -> Column:
    """``' Day-Pass'``, ``'DAY PASS'`` and ``'day_pass'`` all become ``'day pass'``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(F.regexp_replace(F.lower(c), r"[\s_-]+", " "))


def rider_plan_changes_of(riders: DataFrame, *, partitions: int | None = None) -> DataFrame:
    versions = riders.groupBy("rider_id", "updated_at").agg(F.first("plan").alias("raw"))
    versions = versions.select("rider_id", "updated_at", normalize_plan("raw").alias("plan"))
    marked = with_previous(versions, "rider_id", "updated_at", "plan", partitions=partitions)
    changed = F.col("is_first") | ~F.col("previous_plan").eqNullSafe(F.col("plan"))
    return marked.where(changed).select("rider_id", "updated_at", "previous_plan", "plan")


def rider_plan_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every plan change of every account, with the plan it replaced."""
    return rider_plan_changes_of(read_feed(spark, source_dir, "riders"))
