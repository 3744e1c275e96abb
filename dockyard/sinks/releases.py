"""Several tables published as one release: readers see all of them old or all of them new.

Each release writes its tables to new folders.  Only when all are complete does one small file join
the list of releases, which is what readers follow.  A file appears whole or not at all, so that
is the moment all tables change.  A release broken off before it is never seen and can be repeated.  Files of
earlier releases stay, so readers that opened one finish undisturbed; removing them is up to the caller's
retention policy.  One publisher at a time may write to a root folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.errors import ExportError, reason
from dockyard.session import safe_name

ENTRIES = "release int, published_at timestamp, table_name string, path string"


@dataclass(frozen=True)
class Release:
    """A complete release; its tables stay as they were when it was opened."""

    number: int
    paths: Mapping[str, str]

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        if name not in self.paths:
            raise KeyError(f"release {self.number} has no table {name}; it has {sorted(self.paths)}")
        return spark.read.parquet(self.paths[name])


def _entries(spark: SparkSession, root: str) -> DataFrame:
    folder = f"{root.rstrip('/')}/releases"
    try:
        return spark.read.schema(ENTRIES).json(folder)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):  # nothing has been published yet
            return spark.createDataFrame([], ENTRIES)
        raise


def open_release(spark: SparkSession, root: str, number: int | None = None) -> Release | None:
    """The latest complete release under ``root``, or the one with this number; None if there is none."""
    entries = _entries(spark, root)
    if number is not None:
        entries = entries.where(F.col("release") == number)
    last = entries.agg(F.max("release")).first()[0]
    if last is None:
        return None
    rows = entries.where(F.col("release") == last).collect()  # one row per table
    newest = max(r["published_at"] for r in rows)
    return Release(last, {r["table_name"]: r["path"] for r in rows if r["published_at"] == newest})


def write_release(tables: Mapping[str, DataFrame], root: str) -> dict[str, str]:
    """Write every table to a folder of its own; nothing is published yet.  Returns the folders by table."""
    if not tables:
        raise ValueError("a release needs a table")
    folder, paths = f"{root.rstrip('/')}/tables/{uuid.uuid4().hex}", {}
    for name, rows in tables.items():
        path = f"{folder}/{safe_name(name)}-{len(paths)}"
        try:
            rows.write.mode("errorifexists").parquet(path)
        except Exception as exc:
            raise ExportError(f"table {name} can't be written; nothing was published: {reason(exc)}") from exc
        paths[name] = path
    return paths


def publish(spark: SparkSession, paths: Mapping[str, str], root: str) -> Release:
    """Make written tables the current release, all at once."""
    before = open_release(spark, root)
    number = before.number + 1 if before else 1
    rows = spark.createDataFrame([(number, name, path) for name, path in paths.items()], "release int, table_name string, path string")
    entry = rows.coalesce(1).withColumn("published_at", F.current_timestamp())  # one file, so that it appears at once
    entry.write.mode("append").json(f"{root.rstrip('/')}/releases")
    return Release(number, dict(paths))


def publish_tables(tables: Mapping[str, DataFrame], root: str) -> Release:
    """Write ``tables`` and publish them as the next release under ``root``."""
    spark = next(iter(tables.values())).sparkSession if tables else None
    return publish(spark, write_release(tables, root), root)
