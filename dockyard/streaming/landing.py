"""Streaming ingestion of a landing folder into a table.

Files arriving in the landing folder are read as a file stream with the
declared schema and appended to the table's folder by Spark's file sink.  The
stream's progress (which files were read) and the sink's commit log
(``_spark_metadata``, which files belong to the table) are kept durably under
the checkpoint folder and the table folder, so a stopped or failed stream
resumes where it stopped: no file is read twice and no half-written batch is
ever visible to readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from dockyard.sources.formats import NULL_MARKER, TEXT_FORMATS, read_options
from dockyard.sources.load import read_strictly

# Spark leaves out files a week older than the newest one by default; a landed file counts whatever its time.
ANY_AGE = "36500d"


def landing_stream(
    spark: SparkSession,
    landing: str,
    *,
    format: str,
    schema: StructType | str,
    glob: str = "*.*",
    max_files_per_trigger: int | None = None,
    null_marker: str = NULL_MARKER,
) -> DataFrame:
    """A streaming DataFrame over files landing in ``landing``; text must fit the schema as strictly as in loads."""
    options = read_options(format, null_marker=null_marker) | {"pathGlobFilter": glob, "maxFileAge": ANY_AGE}
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    if format in TEXT_FORMATS:
        return read_strictly(spark.readStream, landing, format, schema, options)
    return spark.readStream.format(format).schema(schema).options(**options).load(landing)


def append_stream(
    stream: DataFrame,
    table_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet table folder, exactly once per landed file.

    ``available_now`` processes every file landed so far and then stops; a
    later start picks up only files landed since.
    """
    writer = (
        stream.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_stream_table(spark: SparkSession, table_path: str, schema: StructType | str | None = None) -> DataFrame:
    """Committed rows of a streamed table (read through the sink's commit log)."""
    reader = spark.read.format("parquet")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(table_path)


def register_stream_table(spark: SparkSession, table: str, table_path: str, schema: StructType | str) -> None:
    """Name the streamed folder as a catalog table (once; later runs keep appending).

    Reads of the table go through the sink's commit log, so they see only
    committed batches, like reads of the folder itself.
    """
    if spark.catalog.tableExists(table):
        return
    from dockyard.session import quote_ident, sql_string

    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    cols = ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in struct.fields)
    spark.sql(f"CREATE TABLE {quote_ident(table)} ({cols}) USING parquet LOCATION '{sql_string(table_path)}'")
