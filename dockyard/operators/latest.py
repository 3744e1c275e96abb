"""Latest version per key: collapse re-delivered records to their current row.

Implemented as one aggregation, ``max(struct(version, other columns))`` per
key, instead of a window with ``row_number``.  The aggregation combines map
side, so each task ships at most one row per key before the shuffle: a key
holding a third of all rows (a busy station's snapshots) never lands whole in
one task, while a window would sort all of that key's rows in one partition.
Rows equal in (key, version) are copies, so ties need no rule; identical
repeats collapse into one row.  A struct holding strings is not a fixed-width
aggregation buffer, so Spark runs this as a sort-based aggregate (partial
before the shuffle, final after it); it stays combined map side and spills
like a sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str | Sequence[str], version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version`` (nulls lose)."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c != version]
    packed = F.struct(F.col(version).alias("__v"), *[F.col(c) for c in rest]).alias("__row")
    latest = df.groupBy(*keys).agg(F.max(packed).alias("__row"))
    cols = {c: F.col(c) for c in keys}
    cols[version] = F.col("__row.__v")
    cols.update({c: F.col(f"__row.`{c}`") for c in rest})
    return latest.select(*[cols[c].alias(c) for c in df.columns])


# The same result in plain SQL over a table holding repeated versions, for checking.
LATEST_BY_JOIN_SQL = """
SELECT DISTINCT t.*
FROM {table} t
JOIN (SELECT {key} AS k, MAX({version}) AS v FROM {table} GROUP BY {key}) m
  ON t.{key} = m.k AND t.{version} = m.v
"""


def latest_by_join_sql(table: str, key: str, version: str) -> str:
    return LATEST_BY_JOIN_SQL.format(table=table, key=key, version=version)
