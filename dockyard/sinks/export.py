"""Table export: one table, or every table of a database matching a pattern.

Executors write the rows (one writer per partition); nothing is collected.
Rows written are counted with ``DataFrame.observe`` during the write itself,
so reporting costs no second scan.  Column types are checked against the
destination before any write.

JDBC writes commit per partition and are therefore not atomic: a failed append
can leave some partitions written.  ``overwrite`` is the safe choice for reruns.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dockyard.errors import ExportError, ExportTablesError, TypeGuardError
from dockyard.session import quote_ident
from dockyard.sinks.sink import Sink
from dockyard.sinks.typeguard import refused_columns
from dockyard.sources.formats import NULL_MARKER, write_options
from dockyard.sources.load import normalize_mode, spread_by

CSV_ROWS_PER_FILE = 500_000
SET_ASIDE = "superseded_"
REPORT_SCHEMA = "table_name string, n_rows bigint"
_MISSING = r"PATH_NOT_FOUND|does not exist|doesn't exist|TABLE_OR_VIEW_NOT_FOUND"


def select_columns(df: DataFrame, columns: Mapping[str, str] | Sequence[str] | None) -> DataFrame:
    """Select, and optionally rename, columns by name (``{source: target}``)."""
    if columns is None:
        return df
    if isinstance(columns, Mapping):
        return df.select(*[F.col(quote_ident(src)).alias(dst) for src, dst in columns.items()])
    return df.select(*[F.col(quote_ident(c)) for c in columns])


def jdbc_options(sink: Sink) -> dict[str, str]:
    return {"url": sink.url, "dbtable": sink.table, **dict(sink.credentials), **dict(sink.options)}


def check_types(df: DataFrame, sink: Sink) -> None:
    refused = refused_columns(df.schema, sink)
    if refused:
        raise TypeGuardError(sink.describe(), refused)


def export_table(
    df: DataFrame,
    sink: Sink,
    *,
    columns: Mapping[str, str] | Sequence[str] | None = None,
    mode: str | None = "errorifexists",
) -> int:
    """Write ``df`` to ``sink`` and return the number of rows written.

    The default mode refuses an existing destination; ``append`` adds the rows
    again and ``overwrite`` replaces the destination.  A CSV file whose fields may hold
    line breaks is read by one task, so none gets more than ``CSV_ROWS_PER_FILE`` rows
    unless the sink's option ``maxRecordsPerFile`` says otherwise.
    """
    m = normalize_mode(mode)
    out = select_columns(df, columns)
    check_types(out, sink)
    if sink.is_jdbc and not sink.table:
        raise ValueError("a JDBC sink needs a table name")
    # A fresh name per export: metrics of a refused export never arrive, and a
    # reused name would make the next export wait for them.
    obs = Observation(f"export_{uuid.uuid4().hex}")
    check_values(out, sink)
    counted = out.observe(obs, F.count(F.lit(1)).alias("n_rows"))
    try:
        if sink.is_jdbc:
            counted.write.format("jdbc").options(**jdbc_options(sink)).mode(m).save()
        else:
            rows = spread_by(counted, list(sink.partition_by))
            writer = rows.write.format(sink.format).mode(m).options(
                **write_options(sink.format, null_marker=sink.null_marker, line_sep=sink.line_sep)
            )
            if sink.format == "csv":
                writer = writer.option("maxRecordsPerFile", CSV_ROWS_PER_FILE)
            writer = writer.options(**dict(sink.options))
            if sink.partition_by:
                writer = writer.partitionBy(*sink.partition_by)
            writer.save(sink.path)
    except Exception as exc:
        raise ExportError(f"export to {sink.describe()} failed: {sink.scrub(str(exc))[:1500]}") from None
    return int(obs.get.get("n_rows", 0))


def columns_holding(df: DataFrame, names: Sequence[str], value: str) -> list[str]:
    """Those of the text columns ``names`` that hold ``value`` somewhere; one scan of these columns."""
    if not names:
        return []
    found = df.agg(*(F.bool_or(F.col(quote_ident(n)) == F.lit(value)).alias(f"c{i}") for i, n in enumerate(names))).first()
    return [n for n, held in zip(names, found, strict=True) if held]


def check_values(df: DataFrame, sink: Sink) -> None:
    """Refuse, before anything is written, text that would read back as null.

    CSV readers turn the null marker into null whether quoted or not, and a
    partition folder can't tell empty text from null.
    """
    texts = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    if sink.format == "csv" and (found := columns_holding(df, [n for n in texts if n not in sink.partition_by], sink.null_marker)):
        raise ExportError(
            f"columns {found} hold text equal to the null marker {sink.null_marker!r}, which would read back "
            f"as null; nothing was written to {sink.describe()}: choose another null_marker"
        )
    if found := columns_holding(df, [n for n in texts if n in sink.partition_by], ""):
        raise ExportError(
            f"partition columns {found} hold empty text, which would read back as null; nothing was written to {sink.describe()}"
        )


def unused_null_marker(df: DataFrame, marker: str = NULL_MARKER) -> str:
    """``marker``, lengthened until no text of ``df`` equals it."""
    texts = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    while columns_holding(df, texts, marker):
        marker += "N"
    return marker


def database_query(spark: SparkSession, sink: Sink, query: str, *, first: str | None = None) -> DataFrame:
    """Rows of a query that a JDBC sink's database answers; ``first`` is a statement run before it in the same session."""
    options = {**jdbc_options(sink), "query": query}
    del options["dbtable"]
    if first:
        options["sessionInitStatement"] = first
    return spark.read.format("jdbc").options(**options).option("preferTimestampNTZ", "true").load()


def run_statement(spark: SparkSession, sink: Sink, statement: str) -> None:
    """Run one statement in the database of ``sink``, whose table must exist before it."""
    try:
        database_query(spark, sink, f'SELECT COUNT(*) AS "n" FROM {sink.table} WHERE 1 = 0', first=statement).collect()
    except Exception as exc:
        raise ExportError(f"a statement in {sink.describe()} failed: {sink.scrub(str(exc))[:1500]}") from None


def destination_exists(spark: SparkSession, sink: Sink) -> bool:
    """Whether a JDBC sink's table exists; no row is fetched."""
    try:
        return bool(database_query(spark, sink, f"SELECT * FROM {sink.table} WHERE 1 = 0").columns)
    except Exception as exc:
        if re.search(_MISSING, str(exc)):
            return False
        raise ExportError(f"{sink.describe()} can't be read: {sink.scrub(str(exc))[:1500]}") from None


def read_back(
    spark: SparkSession, sink: Sink, schema=None, *, split_on: str | None = None, parts: int = 8
) -> DataFrame:
    """Read what an export wrote, with the options it was written with.

    A database table is read by one task unless ``split_on`` names a numeric
    column; its range is then cut into ``parts``, each read by a task of its own.
    """
    if sink.is_jdbc and split_on is not None:
        reader = spark.read.format("jdbc").options(**jdbc_options(sink)).option("preferTimestampNTZ", "true")
        column = '"' + split_on.replace('"', '""') + '"'
        low, high = database_query(spark, sink, f'SELECT MIN({column}) AS "low", MAX({column}) AS "high" FROM {sink.table}').first()
        if low is not None and low < high:
            reader = reader.options(partitionColumn=split_on, lowerBound=low, upperBound=high, numPartitions=parts)
        return reader.load()
    if sink.is_jdbc:
        return (
            spark.read.format("jdbc").options(**jdbc_options(sink))
            .option("preferTimestampNTZ", "true").load()
        )
    from dockyard.sources.formats import read_options

    reader = spark.read.format(sink.format).options(**read_options(sink.format, null_marker=sink.null_marker))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(sink.path)


def list_persistent_tables(spark: SparkSession, database: str, pattern: str = "*") -> list[str]:
    """Names of the database's persistent tables matching ``pattern``, sorted.

    ``pattern`` uses catalog syntax: ``*`` matches any text, ``|`` separates
    alternatives, matching ignores case.  Views never match, nor do tables that a
    rerun has set aside.
    """
    found = [t for t in spark.catalog.listTables(database, pattern) if not t.name.startswith(SET_ASIDE)]
    return sorted(t.name for t in found if not t.isTemporary and (t.tableType or "").upper() not in ("TEMPORARY", "VIEW"))


def export_tables(
    spark: SparkSession,
    database: str,
    sink: Sink,
    *,
    pattern: str = "*",
    mode: str | None = "errorifexists",
) -> DataFrame:
    """Export matching persistent tables one at a time, in name order.

    Each table goes to ``sink.for_table(name)``: a subfolder of a file sink,
    or a database table of that name.  Returns ``(table_name, n_rows)``.  The
    first failure stops the export with :class:`ExportTablesError`, whose
    ``report`` marks tables exported, failed and not run; earlier exports stay.
    """
    names = list_persistent_tables(spark, database, pattern)
    if not names:
        raise ExportError(f"no persistent table of {database} matches {pattern!r}")
    report: list[dict] = []
    for i, name in enumerate(names):
        try:
            n = export_table(spark.table(f"{quote_ident(database)}.{quote_ident(name)}"), sink.for_table(name), mode=mode)
        except Exception as exc:
            rest = [{"table_name": t, "status": "not_run", "n_rows": None} for t in names[i + 1:]]
            failed = {"table_name": name, "status": "failed", "n_rows": None}
            raise ExportTablesError(name, report + [failed] + rest, exc) from None
        report.append({"table_name": name, "status": "exported", "n_rows": n})
    return spark.createDataFrame([(r["table_name"], r["n_rows"]) for r in report], REPORT_SCHEMA)


GUARD_REPORT_SCHEMA = "column_name string, spark_type string, accepted boolean"


def guard_report(spark: SparkSession, df: DataFrame, sink: Sink) -> DataFrame:
    """``(column_name, spark_type, accepted)`` per column of ``df``, in column order.

    The same check :func:`export_table` runs before writing; computed from the
    schema alone, so it reads no rows.
    """
    from dockyard.sinks.typeguard import type_report

    rows = [(name, ddl, ok) for name, ddl, ok, _ in type_report(df.schema, sink)]
    return spark.createDataFrame(rows, GUARD_REPORT_SCHEMA)


def destination_rows(spark: SparkSession, sink: Sink) -> int | None:
    """Rows held by a destination, or None when it does not exist; any other error is raised."""
    try:
        return read_back(spark, sink).count()
    except Exception as exc:
        if re.search(_MISSING, str(exc)):
            return None
        raise
