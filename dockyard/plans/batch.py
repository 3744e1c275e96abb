"""The scripted batch run: scan a landing folder, load each file set into its
table, run the ordered statements, export every result table, report.

Steps run in order and the first failure stops the run with a
:class:`RunError` naming the step.  Exports come last, so nothing is exported
when a load or a statement fails.  With ``mode='overwrite'`` a rerun over the
same folders replaces what a stopped run left: tables are reloaded as new
versions, result tables from the earlier run are set aside under a
``superseded_`` name (never deleted), and exports are overwritten.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dockyard.errors import RunError
from dockyard.plans.sql import run_script, run_sql
from dockyard.session import quote_ident
from dockyard.sinks.export import SET_ASIDE, export_tables
from dockyard.sinks.sink import Sink
from dockyard.sources.files import landed_paths
from dockyard.sources.formats import NULL_MARKER
from dockyard.sources.load import load_table


@dataclass(frozen=True)
class FileSet:
    """Files of one table in the landing folder: those named ``<prefix>-<anything>.<anything>``."""

    table: str
    prefix: str
    format: str
    schema: str | None = None
    glob: str = "*.*"
    null_marker: str = NULL_MARKER


def scan_landing(spark: SparkSession, landing: str, file_sets: Sequence[FileSet]) -> dict[str, list[str]]:
    """Landed files per table; a file set without any file stops the run."""
    found = {}
    for fs in file_sets:
        names = f"{fs.prefix}-{fs.glob}"
        try:
            paths = landed_paths(spark, landing, names)
        except Exception as exc:
            raise RunError(f"scan of {fs.prefix}", exc) from exc
        if not paths:
            raise RunError(f"scan of {fs.prefix}", FileNotFoundError(f"no file matching {names!r} in {landing}"))
        found[fs.table] = paths
    return found


BUILT = "dockyard.built_by_run"


def _entries(spark: SparkSession, database: str, pattern: str = "*") -> dict[str, str]:
    """Kind (TABLE or VIEW) of each persistent entry of the database."""
    found = (t for t in spark.catalog.listTables(database, pattern) if not t.isTemporary)
    return {t.name: "VIEW" if (t.tableType or "").upper() == "VIEW" else "TABLE" for t in found}


@contextmanager
def marking_built(spark: SparkSession, database: str) -> Iterator[None]:
    """Marks the tables and views that the statements inside create, also if one of them fails."""
    before = _entries(spark, database)
    try:
        yield
    finally:
        for name, kind in _entries(spark, database).items():
            if name not in before:
                spark.sql(f"ALTER {kind} {quote_ident(database)}.{quote_ident(name)} SET TBLPROPERTIES ('{BUILT}' = 'true')")


def set_aside(spark: SparkSession, database: str, pattern: str) -> list[str]:
    """Rename what the statements of an earlier run built, so that they can build it again.

    These are the result tables and the helper tables and views that carry the run's mark.
    """
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    results, moved = _entries(spark, database, pattern), []
    for name, kind in _entries(spark, database).items():
        entry = f"{quote_ident(database)}.{quote_ident(name)}"
        if name.startswith(SET_ASIDE):
            continue
        if name in results or any(r.key == BUILT for r in spark.sql(f"SHOW TBLPROPERTIES {entry}").collect()):
            spark.sql(f"ALTER {kind} {entry} RENAME TO {quote_ident(database)}.{quote_ident(f'{SET_ASIDE}{stamp}_{name}')}")
            moved.append(name)
    return moved


def load_file_sets(
    spark: SparkSession,
    landing: str,
    database: str,
    file_sets: Sequence[FileSet],
    *,
    mode: str | None = None,
) -> None:
    """Scan the landing folder, then load each file set into ``database.<table>``.

    Every file set is scanned before the first load, so a missing set stops
    the run before any table changes.
    """
    files = scan_landing(spark, landing, file_sets)
    for fs in file_sets:
        try:
            load_table(
                spark, landing, f"{database}.{fs.table}",
                format=fs.format, schema=fs.schema, files=files[fs.table], mode=mode, null_marker=fs.null_marker,
            )
        except Exception as exc:
            raise RunError(f"load of {fs.table}", exc) from exc


def run_batch(
    spark: SparkSession,
    landing: str,
    database: str,
    file_sets: Sequence[FileSet],
    sink: Sink,
    *,
    statements: Sequence[str] | None = None,
    script: str | None = None,
    export_pattern: str = "res_*",
    mode: str | None = None,
) -> DataFrame:
    """Run the whole batch and return ``(table_name, n_rows)`` per exported table.

    ``statements`` (a list) or ``script`` (a script file path) build the
    result tables; every persistent table matching ``export_pattern`` is then
    exported to ``sink``.
    """
    if (statements is None) == (script is None):
        raise ValueError("pass either statements or script")
    load_file_sets(spark, landing, database, file_sets, mode=mode)
    if (mode or "").lower() == "overwrite":
        set_aside(spark, database, export_pattern)
    try:
        with marking_built(spark, database):
            if statements is not None:
                run_sql(spark, list(statements), database=database)
            else:
                run_script(spark, script, database=database)
    except Exception as exc:
        step = f"statement {getattr(exc, 'index', '?')}" if statements is not None else "script"
        raise RunError(step, exc) from exc
    try:
        return export_tables(spark, database, sink, pattern=export_pattern, mode=mode)
    except Exception as exc:
        raise RunError("export", exc) from exc
