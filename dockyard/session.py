"""Session-level helpers: shared work folders, databases and identifiers.

Scratch data (landing folders, table versions, export folders, stream
progress) goes under the shared folder the cluster names in
``spark.checkpoint.dir``, never under a machine-local temporary folder, so that
every executor sees it and a lost executor loses nothing.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_SAFE_NAME = re.compile(r"[^A-Za-z0-9_]+")


def work_root(spark: SparkSession) -> str:
    """The shared folder configured as ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def reliable_checkpoints(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the configured shared folder.

    Uses the session's ``spark.checkpoint.dir``; nothing is set when the
    context already has a checkpoint folder.
    """
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_root(spark))


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the work root (not created yet)."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/dockyard/{safe_name(label)}-{stamp}-{uuid.uuid4().hex[:10]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows written to a folder of their own and read again, so that later steps don't repeat their work."""
    folder = new_run_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier such as a database name."""
    return f"{safe_name(prefix)}_{uuid.uuid4().hex[:12]}"


def safe_name(text: str) -> str:
    return _SAFE_NAME.sub("_", text).strip("_").lower() or "x"


def quote_ident(name: str) -> str:
    """Quote a possibly qualified identifier (``db.table``) with backticks."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def create_database(spark: SparkSession, name: str, location: str) -> str:
    """Create a database whose managed tables live under ``location``."""
    spark.sql(f"CREATE DATABASE {quote_ident(name)} LOCATION '{_sql_string(location)}'")
    return name


def database_location(spark: SparkSession, database: str) -> str:
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def split_table_name(spark: SparkSession, table: str) -> tuple[str, str]:
    """(database, table) for ``db.table`` or a bare name in the current database."""
    if "." in table:
        db, name = table.rsplit(".", 1)
        return db.strip("`"), name.strip("`")
    return spark.catalog.currentDatabase(), table.strip("`")


def _sql_string(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def sql_string(text: str) -> str:
    """Escape text for use inside a single-quoted SQL literal."""
    return _sql_string(text)
