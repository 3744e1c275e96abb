"""Ordered SQL statements over the warehouse, in one session.

``run_sql`` runs a list of statements in order; later ones see the tables and
views earlier ones made.  It stops at the first failure with a
:class:`StatementError` naming the statement, and rolls nothing back.

``run_script`` runs the statements of a script file between two lines of settings as one Spark SQL
compound statement (``BEGIN ... END``): Spark's own parser keeps comments and semicolons inside
literals intact, so no statement splitting is done here.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from dockyard.errors import StatementError
from dockyard.session import new_run_dir


@contextmanager
def in_database(spark: SparkSession, database: str | None) -> Iterator[None]:
    """Resolve unqualified names in ``database`` for the duration, then restore."""
    if database is None:
        yield
        return
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(before)


def run_sql(
    spark: SparkSession,
    statements: Sequence[str],
    *,
    args: Mapping[str, Any] | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run ``statements`` in order and return the last one's DataFrame.

    ``args`` are named parameters (``:name`` in the text), bound by Spark, not
    pasted into the text.  ``database`` resolves unqualified table names.  DDL
    and DML statements run when called; a final query stays lazy (its names
    are resolved at once, so it keeps reading the tables it named).
    """
    if isinstance(statements, str):
        raise TypeError("pass a list of statements; use run_script for a script text")
    if not statements:
        raise ValueError("no statement to run")
    result = None
    with in_database(spark, database):
        for i, stmt in enumerate(statements, start=1):
            try:
                result = spark.sql(stmt, args=dict(args)) if args else spark.sql(stmt)
            except Exception as exc:
                raise StatementError(i, stmt, exc) from exc
    return result


def read_script(spark: SparkSession, path: str) -> str:
    """The text of a script file on any Hadoop-compatible file system."""
    rows = spark.read.text(path, wholetext=True).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one script file at {path}, found {len(rows)}")
    return rows[0].value


def run_script(
    spark: SparkSession,
    script: str,
    *,
    args: Mapping[str, Any] | None = None,
    is_path: bool = True,
    database: str | None = None,
) -> DataFrame:
    """Run a script (a file path, or the text with ``is_path=False``).

    Statements end with ``;``, which the last one may leave out.  The result is
    the last statement's result.  Lines of settings, ``SET name=value;`` once or more, may stand
    anywhere: they hold for the statements after them (``${hiveconf:name}`` stands for a value)
    and end with the run, so the result is then computed, and stored in the
    shared work folder, before they go.  ``SET`` of a variable that the script declares
    is a statement like any other.  As in Hive, overwriting a partitioned table replaces only
    the partitions that rows are written to, unless the statement names them.
    """
    text = read_script(spark, script) if is_path else script
    waiting, result, settings = "", None, False
    with in_database(spark, database), ExitStack() as changed:
        changed.enter_context(with_settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}))
        try:
            for line, found in setting_lines(text):
                if found is None:
                    waiting += line
                    continue
                if not _REMARKS.fullmatch(waiting):
                    try:
                        result = _run_compound(spark, waiting, args)
                    except ParseException:  # the line stands inside a literal, a remark or a block
                        waiting += line
                        continue
                waiting, settings = "", True
                changed.enter_context(with_settings(spark, found))
            if not _REMARKS.fullmatch(waiting):
                result = _run_compound(spark, waiting, args)
            if result is None:
                raise ValueError("empty script")
            if settings and result.columns:
                folder = new_run_dir(spark, "script-result")
                result.write.parquet(folder)
                result = spark.read.parquet(folder)
            return result
        except ValueError:
            raise
        except Exception as exc:
            raise StatementError(0, waiting or text, exc) from exc


def _run_compound(spark: SparkSession, text: str, args: Mapping[str, Any] | None) -> DataFrame:
    run = lambda body: spark.sql(body, args=dict(args)) if args else spark.sql(body)
    try:
        return run(f"BEGIN\n{text}\nEND")
    except ParseException:  # nothing has run yet; the last statement may lack its semicolon
        try:
            return run(f"BEGIN\n{text}\n;\nEND")
        except ParseException:
            pass
        raise


_SETTING = re.compile(r"SET\s+([\w.:-]+)\s*=\s*([^;\r\n]*?)\s*;", re.IGNORECASE)
_SETTINGS = re.compile(rf"[ \t]*(?:{_SETTING.pattern}[ \t]*)+(?:--.*)?", re.IGNORECASE)
_REMARKS = re.compile(r"(?:\s|--[^\n]*(?:\n|$)|/\*(?:[^*]|\*(?!/))*\*/)*")
_DECLARED = re.compile(r"\bDECLARE\s+(?:OR\s+REPLACE\s+)?(?:VARIABLE\s+)?`?(\w+)", re.IGNORECASE)


def setting_lines(text: str) -> Iterator[tuple[str, dict[str, str] | None]]:
    """Each line of a script, with the settings it makes if it holds nothing else."""
    variables = {name.lower() for name in _DECLARED.findall(text)}
    for line in re.findall(r"[^\n]*\n|[^\n]+", text):
        found = dict(_SETTING.findall(line)) if _SETTINGS.fullmatch(line.rstrip("\r\n")) else {}
        if found and not variables & {name.lower() for name in found}:
            yield line, {name.removeprefix("hiveconf:"): value for name, value in found.items()}
        else:
            yield line, None


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Session settings for the duration; afterwards each is as it was, or unset again."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def write_script(spark: SparkSession, text: str, folder: str) -> str:
    """Store a script as one text file in ``folder`` (shared storage); returns the folder."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("errorifexists").text(folder)
    return folder
