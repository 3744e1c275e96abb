"""Shared steps of the bike-share jobs: reading feeds, a run's work space, reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dockyard.session import create_database, new_run_dir, quote_ident, sql_string, unique_name


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A raw feed table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class WorkSpace:
    """A run's own folder and database under the shared work root."""

    root: str
    database: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"


def work_space(spark: SparkSession, label: str) -> WorkSpace:
    root = new_run_dir(spark, label)
    db = create_database(spark, unique_name(label), f"{root}/warehouse")
    return WorkSpace(root=root, database=db)


def attach_feeds(spark: SparkSession, ws: WorkSpace, source_dir: str, names: tuple[str, ...]) -> None:
    """Expose feed files as tables of the work database, without copying them."""
    for name in names:
        location = f"{source_dir.rstrip('/')}/{name}.parquet"
        spark.sql(f"CREATE TABLE {quote_ident(ws.table(name))} USING parquet LOCATION '{sql_string(location)}'")


def report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small outcome table (one row per step or table, never per data row)."""
    return spark.createDataFrame(rows, schema)
