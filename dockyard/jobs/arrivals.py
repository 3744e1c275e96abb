"""Trip files arriving over time: incremental batch loads and a file stream.

* :func:`load_new_trip_files` takes only files landed since the last run;
  each file's rows enter the table once, completely or not at all.
* :func:`stream_landing_trips` reads the landing folder as a file stream and
  appends to the trips table; its progress lives in a checkpoint folder, so a
  restart resumes without losing or doubling rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockyard import schemas
from dockyard.sources.formats import NULL_MARKER
from dockyard.sources.incremental import StagedLoad, commit_staged, loaded_rows, stage_new_files
from dockyard.streaming.landing import append_stream, landing_stream, read_stream_table, register_stream_table


def stage_new_trip_files(spark: SparkSession, landing: str, table: str, *, null_marker: str = NULL_MARKER) -> StagedLoad:
    """First phase: write the rows of not-yet-loaded trip files to staging."""
    return stage_new_files(spark, landing, table, format="csv", schema=schemas.TRIPS, null_marker=null_marker)


def load_new_trip_files(spark: SparkSession, landing: str, table: str, *, null_marker: str = NULL_MARKER) -> int:
    """Stage and commit newly landed trip CSV files; returns the files added."""
    return commit_staged(spark, stage_new_trip_files(spark, landing, table, null_marker=null_marker))


def loaded_trips(spark: SparkSession, table: str) -> DataFrame:
    """The trips rows of an incrementally loaded table."""
    return loaded_rows(spark, table)


def stream_landing_trips(
    spark: SparkSession,
    landing: str,
    table_path: str,
    checkpoint: str,
    *,
    table: str | None = None,
    max_files_per_trigger: int | None = None,
    stop_after_batches: int | None = None,
    timeout_sec: float | None = None,
    null_marker: str = NULL_MARKER,
) -> int:
    """Append every trip file landed so far to the table at ``table_path``.

    Runs until the files present at start are processed (or, with
    ``stop_after_batches``, stops after that many micro-batches; a later call
    resumes from the checkpoint).  ``table`` names the folder in the catalog.
    Returns the number of batches run; raises TimeoutError if ``timeout_sec`` passes first.
    """
    stream = landing_stream(
        spark, landing, format="csv", schema=schemas.TRIPS, max_files_per_trigger=max_files_per_trigger, null_marker=null_marker,
    )
    query = append_stream(stream, table_path, checkpoint)
    try:
        if stop_after_batches is None:
            if timeout_sec is None:
                query.awaitTermination()
            elif not query.awaitTermination(timeout_sec):
                raise TimeoutError(f"the stream over {landing} wasn't done after {timeout_sec} s; run it again to go on")
        else:
            _await_batches(query, stop_after_batches, timeout_sec)
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
    if table is not None:
        register_stream_table(spark, table, table_path, schemas.TRIPS)
    return len(query.recentProgress)


def _await_batches(query, n: int, timeout_sec: float | None) -> None:
    import time

    deadline = None if timeout_sec is None else time.monotonic() + timeout_sec
    while query.isActive:
        if deadline is not None and time.monotonic() > deadline:
            raise TimeoutError(f"{n} batches weren't done after {timeout_sec} s")
        done = [p for p in query.recentProgress if p.numInputRows is not None]
        if len(done) >= n:
            return
        query.awaitTermination(0.2)


def streamed_trips(spark: SparkSession, table_path: str) -> DataFrame:
    """Committed rows of the streamed trips table."""
    return read_stream_table(spark, table_path, schemas.TRIPS)
