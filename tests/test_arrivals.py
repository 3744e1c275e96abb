"""Files arriving over time: incremental loads and the landing stream."""

from __future__ import annotations

import os

from dockyard.sinks.export import export_table
from dockyard.sinks.sink import Sink
from dockyard.sources.incremental import commit_staged, load_new_files, loaded_rows, stage_new_files
from dockyard.streaming.landing import append_stream, landing_stream, read_stream_table
from helpers import ROWS_DDL, assert_same_rows, odd_frame, write_file


def _wave(df, folder):
    export_table(df.repartition(2), Sink.files("csv", folder), mode="append")


def test_incremental_load_takes_each_file_once(spark, scratch, database):
    rows = odd_frame(spark)
    landing, table = os.path.join(scratch, "landing"), f"{database}.inc"
    kw = dict(format="csv", schema=ROWS_DDL)
    _wave(rows.where("id < 5"), landing)
    assert load_new_files(spark, landing, table, **kw) == 2
    _wave(rows.where("id >= 5"), landing)
    stage_new_files(spark, landing, table, **kw)  # a run stopped before its commit
    assert_same_rows(loaded_rows(spark, table), rows.where("id < 5"))
    staged = stage_new_files(spark, landing, table, **kw)
    assert commit_staged(spark, staged) == 2
    assert load_new_files(spark, landing, table, **kw) == 0
    assert_same_rows(loaded_rows(spark, table), rows)


def test_stream_resumes_without_loss_or_doubles(spark, scratch):
    rows = odd_frame(spark)
    landing = os.path.join(scratch, "landing")
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "progress")
    write_file(os.path.join(landing, "noext"), b"garbage")
    write_file(os.path.join(landing, "_skip.csv"), b"garbage")
    write_file(os.path.join(landing, ".skip.csv"), b"garbage")

    def run():
        q = append_stream(landing_stream(spark, landing, format="csv", schema=ROWS_DDL), table, checkpoint)
        q.awaitTermination(300)
        assert q.exception() is None

    _wave(rows.where("id < 4"), landing)
    run()
    run()  # nothing new: nothing added
    assert_same_rows(read_stream_table(spark, table, ROWS_DDL), rows.where("id < 4"))
    _wave(rows.where("id >= 4"), landing)
    run()
    assert_same_rows(read_stream_table(spark, table, ROWS_DDL), rows)


def test_stream_table_reads_only_committed_files(spark, scratch, database):
    import shutil

    from dockyard.streaming.landing import register_stream_table

    rows = odd_frame(spark)
    landing = os.path.join(scratch, "landing")
    table_path, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "progress")
    _wave(rows, landing)
    q = append_stream(landing_stream(spark, landing, format="csv", schema=ROWS_DDL), table_path, checkpoint)
    q.awaitTermination(300)
    table = f"{database}.streamed"
    register_stream_table(spark, table, table_path, ROWS_DDL)
    # A file left by a batch that never committed: not in the sink's log.
    part = next(f for f in os.listdir(table_path) if f.endswith(".parquet"))
    shutil.copy(os.path.join(table_path, part), os.path.join(table_path, "part-uncommitted.parquet"))
    spark.catalog.refreshTable(table)
    assert_same_rows(spark.table(table), rows)
    assert_same_rows(read_stream_table(spark, table_path, ROWS_DDL), rows)
