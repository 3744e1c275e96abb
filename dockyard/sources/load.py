"""Bulk load: landed files -> a typed Parquet table.

``load_table`` never leaves its target half-changed:

* the default mode refuses an existing table before reading anything;
* ``overwrite`` writes the new rows to a fresh version folder first and only
  then repoints the catalog entry, so a malformed record, a wrong header or a
  lost executor leaves the old table in place;
* ``append`` goes through Spark's job commit, so a failed job adds no files.

Superseded version folders are left in place for the caller's retention
policy; the library deletes nothing it did not create in the same call.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from dockyard.errors import LoadError, reason
from dockyard.session import database_location, quote_ident, split_table_name, sql_string
from dockyard.sources.files import escape_glob, landed_paths
from dockyard.sources.formats import FILE_FORMATS, NULL_MARKER, TEXT_FORMATS, read_options

LARGE_CSV_BYTES = 128 << 20
MODES = ("errorifexists", "append", "overwrite")


def normalize_mode(mode: str | None) -> str:
    m = (mode or "errorifexists").lower()
    if m in ("error", "default"):
        m = "errorifexists"
    if m not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    return m


def read_landed(
    spark: SparkSession,
    paths: list[str],
    *,
    format: str,
    schema: StructType | str | None = None,
    options: Mapping[str, str] | None = None,
    null_marker: str = NULL_MARKER,
    multiline: bool = True,
) -> DataFrame:
    """A lazy DataFrame over exactly these files, parsed with the exact options."""
    fmt = format.lower()
    if fmt not in FILE_FORMATS:
        raise ValueError(f"format must be one of {FILE_FORMATS}, not {format!r}")
    if fmt in TEXT_FORMATS and schema is None:
        raise ValueError(f"{fmt} loads need a schema; types are never guessed")
    files = [escape_glob(p) for p in paths]
    options = read_options(fmt, null_marker=null_marker, multiline=multiline) | dict(options or {})
    if fmt in TEXT_FORMATS:
        return read_strictly(spark.read, files, fmt, schema, options)
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(files)


@contextmanager
def landed_rows(
    spark: SparkSession, paths: list[str], *, format: str, schema: StructType | str | None = None, options: Mapping[str, str] | None = None,
    null_marker: str = NULL_MARKER, multiline: bool = True, file_column: str | None = None,
) -> Iterator[DataFrame]:
    """The rows of :func:`read_landed`, to be written within the ``with`` block; ``file_column`` adds the file's name.

    Spark gives a whole CSV file to one task if fields may hold line breaks, so files of more than
    ``LARGE_CSV_BYTES`` are shared by several tasks here.
    """
    from dockyard.plans.sql import with_settings
    from dockyard.sources.large_csv import split_csv_rows, split_settings

    def read(some: list[str]) -> DataFrame:
        rows = read_landed(spark, some, format=format, schema=schema, options=options, null_marker=null_marker, multiline=multiline)
        return rows.select("*", F.col("_metadata.file_name").alias(file_column)) if file_column else rows

    large, rest = [], paths
    if format.lower() == "csv" and schema is not None and multiline and not options:
        sizes = spark.read.format("binaryFile").load([escape_glob(p) for p in paths]).select("path", "length").collect()
        large = sorted(r.path for r in sizes if r.length > LARGE_CSV_BYTES)
        rest = sorted(r.path for r in sizes if r.length <= LARGE_CSV_BYTES) if large else paths
    if not large:
        yield read(rest)
        return
    want, decimals = _decimals_as_text(schema)
    with with_settings(spark, split_settings(LARGE_CSV_BYTES)):
        name = file_column or "__file"
        rows = split_csv_rows(spark, large, want, null_marker, name)
        rows = rows.withColumns({n: _exact_decimal(n, kind) for n, kind in decimals.items()})
        rows = rows if file_column else rows.drop(name)
        yield rows.unionByName(read(rest)) if rest else rows


def _decimals_as_text(schema: StructType | str) -> tuple[StructType, dict[str, DecimalType]]:
    """The schema with text in place of decimals, and these."""
    want = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    decimals = {f.name: f.dataType for f in want.fields if isinstance(f.dataType, DecimalType)}
    return StructType([StructField(f.name, StringType()) if f.name in decimals else f for f in want.fields]), decimals


def read_strictly(
    reader: DataFrameReader | DataStreamReader, files: list[str] | str, fmt: str, schema: StructType | str,
    options: Mapping[str, str],
) -> DataFrame:
    """Text files whose values must fit the schema as they stand.

    Spark's readers round a decimal with too many digits, turn a JSON number in a text
    field into text, and read a JSON array as several rows.  All of these fail here.
    """
    want = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    as_text, decimals = _decimals_as_text(want)
    if fmt == "csv":
        rows = reader.format(fmt).options(**options).schema(as_text).load(files)
    else:
        value, json = F.col("value"), F.parse_json("value")
        kind = lambda name: F.schema_of_variant(F.variant_get(json, f"$['{name}']", "variant"))
        texts = [f.name for f in want.fields if isinstance(f.dataType, StringType) and "'" not in f.name]
        fits = F.schema_of_variant(json).startswith("OBJECT")
        for name in texts:
            fits &= F.coalesce(kind(name), F.lit("VOID")).isin("STRING", "VOID")
        failed = F.raise_error(F.concat(F.lit("not an object with the declared types: "), F.substring(value, 1, 200)))
        checked = F.when(F.coalesce(fits, F.lit(False)), value).otherwise(failed.cast("string"))
        # Only options about which files to read mean the same for lines of text.
        chosen = {k: v for k, v in options.items() if k in ("encoding", "lineSep", "pathGlobFilter", "maxFileAge", "maxFilesPerTrigger")}
        lines = reader.format("text").options(**chosen).load(files).where(F.trim(value) != "")
        rows = lines.select(F.from_json(checked, as_text, dict(options)).alias("row"))
        rows = rows.select(*(F.col("row")[f.name].alias(f.name) for f in want.fields))
    return rows.withColumns({name: _exact_decimal(name, kind) for name, kind in decimals.items()}) if decimals else rows


def _exact_decimal(name: str, kind: DecimalType) -> Column:
    text = F.col(quote_ident(name))
    fits = text.rlike(rf"^\s*[+-]?\d*(\.\d{{0,{kind.scale}}}0*)?\s*$")
    failed = F.raise_error(F.concat(F.lit(f"{name} is no {kind.simpleString()}: "), text))
    return F.when(text.isNull() | fits, text.cast(kind)).otherwise(failed.cast(kind))


def load_table(
    spark: SparkSession,
    path: str,
    table: str,
    *,
    format: str,
    schema: StructType | str | None = None,
    glob: str = "*.*",
    options: Mapping[str, str] | None = None,
    partition_by: Iterable[str] = (),
    derived: Mapping[str, str | Column] | None = None,
    mode: str | None = "errorifexists",
    null_marker: str = NULL_MARKER,
    multiline: bool = True,
    files: list[str] | None = None,
) -> DataFrame:
    """Load the files landed in ``path`` into ``table`` and return the table.

    ``format`` is csv, json, parquet or orc; csv and json need ``schema``.
    ``derived`` adds columns computed from the loaded ones (for example a
    partition date), ``partition_by`` names the table's partition columns.
    Duplicates are kept and no row order is promised.  ``files`` loads an
    explicit subset of landed files instead of every match of ``glob``.
    """
    m = normalize_mode(mode)
    parts = list(partition_by)
    finish_replacement(spark, table)
    if m == "errorifexists" and spark.catalog.tableExists(table):
        raise LoadError(f"table {table} already exists; pass mode='append' or mode='overwrite'")

    if m == "overwrite":
        ensure_replaceable(spark, table)
    paths = sorted(files) if files is not None else landed_paths(spark, path, glob)
    if not paths:
        raise LoadError(f"no file matching {glob!r} in {path}; table {table} left unchanged")

    reading = landed_rows(
        spark, paths, format=format, schema=schema, options=options,
        null_marker=null_marker, multiline=multiline,
    )
    with reading as df:
        if derived:
            df = df.withColumns({k: (F.expr(v) if isinstance(v, str) else v) for k, v in derived.items()})
        missing = [c for c in parts if c not in df.columns]
        if missing:
            raise LoadError(f"partition columns {missing} are not columns of the loaded rows")

        try:
            if m == "append" and spark.catalog.tableExists(table):
                _append(spark, df, table)
            else:
                _write_version(spark, df, table, parts, replace=spark.catalog.tableExists(table))
        except LoadError:
            raise
        except Exception as exc:  # the job failed: target unchanged
            raise LoadError(f"load of {table} from {path} failed; table left unchanged: {reason(exc, 1500)}") from exc
    return spark.table(table)


def spread_by(df: DataFrame, parts: list[str]) -> DataFrame:
    """Group rows by partition value before a partitioned write.

    A rebalance shuffles on the partition columns and lets adaptive execution
    split a partition value holding many rows over several tasks and merge
    small ones, so each folder receives a few large files instead of one small
    file from every input task.
    """
    return df.hint("rebalance", *parts) if parts else df


def _append(spark: SparkSession, df: DataFrame, table: str) -> None:
    target = spark.table(table)
    want = {f.name: f.dataType for f in target.schema.fields}
    have = {f.name: f.dataType for f in df.schema.fields}
    if want != have:
        raise LoadError(f"rows do not match the columns of {table}: {sorted(have)} vs {sorted(want)}")
    parts = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    writer = spread_by(df.select(*target.columns), parts).write.mode("append").format("parquet")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.saveAsTable(table)


def version_dir(spark: SparkSession, table: str) -> str:
    db, name = split_table_name(spark, table)
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{database_location(spark, db)}/_loads/{name}/v-{stamp}-{uuid.uuid4().hex[:10]}"


def _write_version(spark: SparkSession, df: DataFrame, table: str, parts: list[str], *, replace: bool) -> None:
    """Write rows to a new version folder, then point the catalog at it."""
    target = version_dir(spark, table)
    writer = spread_by(df, parts).write.mode("errorifexists").format("parquet")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.save(target)
    register_table(spark, table, target, df.schema, parts, replace=replace)


def ensure_replaceable(spark: SparkSession, table: str) -> None:
    """Refuse to replace a managed table: dropping it would delete files this
    library did not write.  Tables this library registers are external."""
    if spark.catalog.tableExists(table) and (spark.catalog.getTable(table).tableType or "").upper() == "MANAGED":
        raise LoadError(
            f"table {table} is a managed table; replacing it would delete its files. "
            "Load into a new table, or use mode='append'"
        )


def register_table(
    spark: SparkSession, table: str, location: str, schema: StructType, parts: list[str], *, replace: bool
) -> None:
    """Create an external Parquet table over ``location``, or repoint an existing one.

    An unpartitioned table with the same columns is repointed with one
    ``ALTER TABLE ... SET LOCATION``, so readers see the old rows or the new,
    never no table.  Otherwise see :func:`replace_entry`.
    """
    t = quote_ident(table)

    def create(name: str) -> None:
        create_entry(spark, name, location, schema, parts)
        if parts:
            spark.sql(f"ALTER TABLE {quote_ident(name)} RECOVER PARTITIONS")

    if replace:
        ensure_replaceable(spark, table)
        current = spark.table(table).schema
        same = [(f.name, f.dataType) for f in current.fields] == [(f.name, f.dataType) for f in schema.fields]
        stored_parts = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
        if same and not parts and not stored_parts:
            spark.sql(f"ALTER TABLE {t} SET LOCATION '{sql_string(location)}'")
            spark.catalog.refreshTable(table)
            return
        replace_entry(spark, table, create)
    else:
        create(table)


def create_entry(spark: SparkSession, table: str, location: str, schema: StructType, parts: list[str]) -> None:
    """An external Parquet table over ``location``; its partitions, if any, are still to be added."""
    cols = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    ddl = f"CREATE TABLE {quote_ident(table)} ({cols}) USING parquet"
    if parts:
        ddl += " PARTITIONED BY (" + ", ".join(quote_ident(p) for p in parts) + ")"
    spark.sql(f"{ddl} LOCATION '{sql_string(location)}'")


def replace_entry(spark: SparkSession, table: str, create: Callable[[str], None]) -> None:
    """Let a new catalog entry take the place of an external table, whose files stay.

    ``create`` makes the new entry, complete, under the name it is given; the two then change names.
    If a run stops between these two steps, :func:`finish_replacement` completes them.
    """
    db, name = split_table_name(spark, table)
    entry = lambda role: f"{quote_ident(db)}.{quote_ident(f'{name}__{role}')}"
    mark = uuid.uuid4().hex[:8]
    create(f"{db}.{name}__next_{mark}")
    spark.sql(f"ALTER TABLE {quote_ident(table)} RENAME TO {entry(f'old_{mark}')}")
    spark.sql(f"ALTER TABLE {entry(f'next_{mark}')} RENAME TO {quote_ident(db)}.{quote_ident(name)}")
    spark.sql(f"DROP TABLE {entry(f'old_{mark}')}")


def finish_replacement(spark: SparkSession, table: str) -> None:
    """Give a table its name back if a run was stopped while replacing its catalog entry."""
    if spark.catalog.tableExists(table):
        return
    db, name = split_table_name(spark, table)
    found = {t.name for t in spark.catalog.listTables(db, f"{name}__*")} if spark.catalog.databaseExists(db) else set()
    for old in sorted(n for n in found if n.startswith(f"{name}__old_")):
        new = old.replace("__old_", "__next_")
        if new in found:
            spark.sql(f"ALTER TABLE {quote_ident(db)}.{quote_ident(new)} RENAME TO {quote_ident(db)}.{quote_ident(name)}")
            return
