"""Loads that go on past malformed records: good ones to a table, bad ones to a quarantine.

Every record is read as it landed, then taken apart and checked column by column.
One job writes them all to one folder, parted by outcome, so each record ends in
exactly one of the two tables, and a failed job leaves neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType, StructType

from dockyard.errors import LoadError
from dockyard.session import quote_ident
from dockyard.sources.files import escape_glob, landed_names
from dockyard.sources.formats import NULL_MARKER, csv_read_options
from dockyard.sources.load import register_table, version_dir

FINDINGS = "bad_column string, bad_value string, record string"

# How the text of a value must look besides being castable; casts alone accept blanks and short forms.
SHAPES = {
    "bigint": r"[+-]?\d+",
    "int": r"[+-]?\d+",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?",
}


def landed_records(spark: SparkSession, paths: list[str], null_marker: str = NULL_MARKER) -> DataFrame:
    """(source_file, record): each record of CSV files as it stands, header records included.

    Spark keeps the text of a record that doesn't fit the schema.  None with two fields or
    more fits a schema of one column, and a record of one field is that field.
    """
    options = csv_read_options(null_marker=null_marker) | {
        "header": "false", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "whole",
    }
    rows = spark.read.options(**options).schema("only string, whole string").csv([escape_glob(p) for p in paths])
    return rows.select(
        F.col("_metadata.file_name").alias("source_file"), F.coalesce("whole", "only", F.lit(null_marker)).alias("record")
    )


def fits(text: Column, kind: DataType) -> Column:
    """Whether a field's text is a value of the type, with nothing lost."""
    if isinstance(kind, StringType):
        return F.lit(True)
    shape = SHAPES.get(kind.simpleString(), r"\S+")
    if isinstance(kind, DecimalType):
        shape = rf"[+-]?\d*(\.\d{{0,{kind.scale}}}0*)?"
    return text.isNull() | (text.rlike(rf"\A{shape}\z") & text.try_cast(kind).isNotNull())


def load_with_quarantine(
    spark: SparkSession,
    path: str,
    table: str,
    quarantine: str,
    *,
    schema: StructType | str,
    key: str,
    glob: str = "*.*",
    null_marker: str = NULL_MARKER,
) -> DataFrame:
    """Load headed CSV files into the new ``table``, malformed records into the new ``quarantine``.

    The quarantine holds, per malformed record, its ``key`` (null if that is unreadable), the
    first column whose value doesn't fit with the value's text (both null for a record with
    too few or too many fields), and the whole record.  Repeated records are repeated.  A file
    without its header fails the load.  Returns the quarantine.
    """
    for name in (table, quarantine):
        if spark.catalog.tableExists(name):
            raise LoadError(f"table {name} already exists")
    files = landed_names(spark, path, glob)
    if not files:
        raise LoadError(f"no file matching {glob!r} in {path}")
    want = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    options = csv_read_options(null_marker=null_marker) | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "__misfit"}
    for unused in ("header", "enforceSchema"):
        del options[unused]
    as_text = ", ".join(f"{quote_ident(f.name)} string" for f in want.fields) + ", __misfit string"
    text = {f.name: F.col("fields")[f.name] for f in want.fields}

    whole = F.col("fields.__misfit").isNull()
    is_header = whole & F.forall(
        F.array(*(text[n].eqNullSafe(F.lit(n)) for n in text)), lambda same: same
    )
    finding = F.coalesce(*(
        F.when(~fits(text[f.name], f.dataType), F.struct(F.lit(f.name).alias("name"), text[f.name].alias("value")))
        for f in want.fields
    ))
    outcome = F.when(is_header, "header").when(whole & F.col("finding").isNull(), "good").otherwise("bad")
    checked = (
        landed_records(spark, [p for p, _ in files], null_marker)
        .withColumn("fields", F.from_csv("record", as_text, options))
        .withColumn("finding", finding)
        .withColumn("outcome", outcome)
    )
    bad = F.col("outcome") == "bad"
    folder = version_dir(spark, table)
    checked.select(
        *(text[f.name].try_cast(f.dataType).alias(f.name) for f in want.fields),
        F.when(bad & whole, F.col("finding.name")).alias("bad_column"),
        F.when(bad & whole, F.col("finding.value")).alias("bad_value"),
        F.when(bad, F.col("record")).alias("record"),
        "source_file",
        "outcome",
    ).write.mode("errorifexists").partitionBy("outcome").parquet(folder)

    headers = spark.read.schema("source_file string, outcome string").parquet(folder).where("outcome = 'header'")
    found = sorted(r.source_file for r in headers.collect())  # one row per file
    if found != sorted(name for _, name in files):
        raise LoadError(f"every file of {path} must start with the header {', '.join(text)}; no table was made")
    register_table(spark, table, f"{folder}/outcome=good", want, [], replace=False)
    kept = StructType([want[key], *StructType.fromDDL(FINDINGS).fields])
    register_table(spark, quarantine, f"{folder}/outcome=bad", kept, [], replace=False)
    return spark.table(quarantine)
