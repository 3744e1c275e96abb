"""Incremental loads: take only newly landed files, each exactly once.

Two phases.  ``stage_new_files`` writes the rows of every landed file not yet
in the table to a fresh folder of its own (one Spark job; a stopped or failed
job leaves only an orphan folder that no reader sees).  ``commit_staged`` then
registers those rows as table partitions in one catalog call.  The partitions
are the ledger of loaded files: a file's rows are in the table completely or
not at all, a restarted run stages again whatever was never committed, and a
repeated run finds nothing new.

Columns may change from file to file.  They are matched by name: a new one is added to the table,
one that a file lacks is null in its rows, and a type that can hold both the old and the new values
exactly takes over.  Rows loaded earlier are not written again, as Parquet's readers fill in and widen.  A type
that doesn't fit fails the load and leaves the table as it was.

The table is partitioned by ``file_key``, the SHA-256 of the landed file's
name, and keeps the name in ``source_file``.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType, DataType, DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType, StringType, StructField, StructType,
)

from dockyard.errors import LoadError
from dockyard.plans.sql import with_settings
from dockyard.session import database_location, quote_ident, split_table_name, sql_string
from dockyard.sources.files import landed_names
from dockyard.sources.formats import NULL_MARKER, TEXT_FORMATS
from dockyard.sources.load import create_entry, finish_replacement, landed_rows, read_landed, replace_entry

KEY_COLUMN = "file_key"
SOURCE_COLUMN = "source_file"
OPEN_FILES = 16
# Each type holds all values of those before it.
WIDENING = ((ByteType, ShortType, IntegerType, LongType), (FloatType, DoubleType))


def file_key(name: str) -> str:
    return hashlib.sha256(name.encode("utf-8")).hexdigest()


def wider(a: DataType, b: DataType) -> DataType | None:
    """The one of two types, or a decimal type, that holds the values of both exactly; None if there is none."""
    if a == b:
        return a
    if isinstance(a, DecimalType) and isinstance(b, DecimalType):
        scale = max(a.scale, b.scale)
        digits = max(a.precision - a.scale, b.precision - b.scale) + scale
        return DecimalType(digits, scale) if digits <= 38 else None
    for row in WIDENING:
        if type(a) in row and type(b) in row:
            return max(a, b, key=lambda t: row.index(type(t)))
    return None


def merged_schema(a: StructType, b: StructType) -> StructType:
    """Columns of both, those of ``a`` first, each in a type that holds the values of both."""
    fields = {f.name.lower(): f for f in a.fields}
    for f in b.fields:
        before = fields.get(f.name.lower())
        kind = wider(before.dataType, f.dataType) if before else f.dataType
        if kind is None:
            raise LoadError(f"column {f.name} is {before.dataType.simpleString()}, which can't hold {f.dataType.simpleString()}")
        fields[f.name.lower()] = StructField(before.name if before else f.name, kind)
    return StructType(list(fields.values()))


def _file_rows(spark: SparkSession, paths: list[str], format: str, null_marker: str) -> list[DataFrame]:
    """The files' rows: one DataFrame if one schema suits them all, otherwise one for each schema found."""
    read = lambda some: read_landed(spark, some, format=format, null_marker=null_marker).select("*", F.col("_metadata.file_name").alias(SOURCE_COLUMN))
    try:
        return [read(paths)]
    except Exception as exc:
        if "MERGE" not in str(exc).upper() or len(paths) == 1:
            raise
    groups: dict[str, list[str]] = {}
    for path in paths:
        groups.setdefault(read([path]).schema.json(), []).append(path)
    return [read(some) for some in groups.values()]


@dataclass(frozen=True)
class StagedLoad:
    table: str
    folder: str
    file_names: tuple[str, ...]
    schema: StructType

    @property
    def empty(self) -> bool:
        return not self.file_names

    def rows(self, spark: SparkSession) -> DataFrame:
        """The staged rows; none if no file holds any."""
        return spark.read.schema(self.schema).parquet(self.folder)


def loaded_keys(spark: SparkSession, table: str) -> set[str]:
    """File keys already committed to the table (catalog metadata only)."""
    if not spark.catalog.tableExists(table):
        return set()
    rows = spark.sql(f"SHOW PARTITIONS {quote_ident(table)}").collect()
    return {r[0].split("=", 1)[1] for r in rows}


def stage_new_files(
    spark: SparkSession,
    landing: str,
    table: str,
    *,
    format: str,
    schema: StructType | str | None = None,
    glob: str = "*.*",
    null_marker: str = NULL_MARKER,
) -> StagedLoad:
    """Write the rows of not-yet-loaded landed files to a fresh staging folder."""
    finish_replacement(spark, table)
    done = loaded_keys(spark, table)
    new = [(path, name) for path, name in landed_names(spark, landing, glob) if file_key(name) not in done]
    db, name = split_table_name(spark, table)
    folder = f"{database_location(spark, db)}/_increments/{name}/load-{uuid.uuid4().hex}"
    if not new:
        return StagedLoad(table, folder, (), StructType([]))
    paths = [p for p, _ in new]
    if format in TEXT_FORMATS or schema is not None:
        with landed_rows(spark, paths, format=format, schema=schema, null_marker=null_marker, file_column=SOURCE_COLUMN) as rows:
            kinds = _write_by_file(spark, [rows], table, folder, held=bool(done))
    else:
        kinds = _write_by_file(spark, _file_rows(spark, paths, format, null_marker), table, folder, held=bool(done))
    return StagedLoad(table, folder, tuple(n for _, n in new), kinds)


def _write_by_file(spark: SparkSession, parts: list[DataFrame], table: str, folder: str, *, held: bool) -> StructType:
    """Write rows, in types that also suit the table's rows if it holds any, to one folder per file; returns their schema."""
    data = lambda schema: StructType([f for f in schema.fields if f.name not in (KEY_COLUMN, SOURCE_COLUMN)])
    for part in parts:
        if clash := [c for c in part.columns if c.lower() == KEY_COLUMN] + [c for c in part.columns if c.lower() == SOURCE_COLUMN][1:]:
            raise LoadError(f"landed files have columns {sorted(clash)}, which the table keeps for itself")
    want = reduce(merged_schema, (data(p.schema) for p in parts), data(spark.table(table).schema) if held else StructType([]))

    def typed(rows: DataFrame) -> DataFrame:
        own = {c.lower(): c for c in rows.columns}
        columns = [F.col(quote_ident(own[f.name.lower()])).cast(f.dataType).alias(f.name) for f in want.fields if f.name.lower() in own]
        return rows.select(*columns, SOURCE_COLUMN)

    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(typed, parts))
    rows = rows.withColumn(KEY_COLUMN, F.sha2(F.col(SOURCE_COLUMN), 256))
    # Each file's writer stays open, so that a task needn't sort its rows by file.
    with with_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES)}):
        rows.write.mode("errorifexists").partitionBy(KEY_COLUMN).parquet(folder)
    return rows.schema


def _add_partitions(spark: SparkSession, table: str, folders: dict[str, str]) -> None:
    parts = " ".join(f"PARTITION ({KEY_COLUMN} = '{key}') LOCATION '{sql_string(folder)}'" for key, folder in folders.items())
    if parts:
        spark.sql(f"ALTER TABLE {quote_ident(table)} ADD IF NOT EXISTS {parts}")


def commit_staged(spark: SparkSession, staged: StagedLoad) -> int:
    """Register the staged files' rows as partitions of the table; returns files added.

    New columns are added to the table first.  If a type has to be widened, a new catalog entry over
    the same files takes the table's place.
    """
    if staged.empty:
        return 0
    db, name = split_table_name(spark, staged.table)
    root = f"{database_location(spark, db)}/_increments/{name}"
    new = {file_key(n): f"{staged.folder}/{KEY_COLUMN}={file_key(n)}" for n in staged.file_names}
    data = lambda schema: StructType([f for f in schema.fields if f.name != KEY_COLUMN])
    create = lambda entry, schema: create_entry(spark, entry, root, StructType([*schema.fields, StructField(KEY_COLUMN, StringType())]), [KEY_COLUMN])
    if not spark.catalog.tableExists(staged.table):
        create(staged.table, data(staged.schema))
        _add_partitions(spark, staged.table, new)
        return len(new)

    held = data(spark.table(staged.table).schema)
    want = merged_schema(held, data(staged.schema))
    if [f.dataType for f in want.fields[: len(held)]] != [f.dataType for f in held.fields]:
        # Where each file's rows are; a file without any has no folder.
        found = {unquote(f).rsplit("/", 1)[0] for f in spark.table(staged.table).inputFiles()}
        folders = {f.rsplit("=", 1)[1]: f for f in found}
        folders = {key: folders.get(key, f"{root}/{KEY_COLUMN}={key}") for key in loaded_keys(spark, staged.table)}

        def widened(entry: str) -> None:
            create(entry, want)
            _add_partitions(spark, entry, folders | new)

        replace_entry(spark, staged.table, widened)
        return len(new)
    if added := want.fields[len(held) :]:
        columns = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {quote_ident(staged.table)} ADD COLUMNS ({columns})")
    _add_partitions(spark, staged.table, new)
    return len(new)


def load_new_files(spark: SparkSession, landing: str, table: str, **kw) -> int:
    """Stage and commit in one call; returns the number of files added."""
    return commit_staged(spark, stage_new_files(spark, landing, table, **kw))


def loaded_rows(spark: SparkSession, table: str) -> DataFrame:
    """The table's data columns, without the load bookkeeping columns."""
    return spark.table(table).drop(KEY_COLUMN, SOURCE_COLUMN)
