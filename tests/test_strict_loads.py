"""Landed files load whole and exactly, or the load fails and changes nothing."""

from __future__ import annotations

import os

import pytest
from helpers import write_file

from dockyard.errors import ExportError, LoadError
from dockyard.jobs.arrivals import stream_landing_trips
from dockyard.jobs.durations import trip_duration_profile_of
from dockyard.jobs.last_seen import bike_last_seen_of
from dockyard.plans.sql import run_script
from dockyard.sinks.export import export_table, read_back, unused_null_marker
from dockyard.sinks.sink import Sink
from dockyard.sources.incremental import load_new_files
from dockyard.sources.load import load_table


def test_names_with_blanks_and_percent_signs_load_once(spark, database, scratch):
    for i, name in enumerate(("trips may.csv", "100%.csv", "a%20b.csv", "plain.csv")):
        write_file(f"{scratch}/in/{name}", f"id\n{i}\n".encode())
    load = lambda: load_new_files(spark, f"{scratch}/in", f"{database}.t", format="csv", schema="id bigint")
    assert (load(), load()) == (4, 0)
    assert sorted(r.id for r in spark.table(f"{database}.t").collect()) == [0, 1, 2, 3]


def trip_file(path: str, trip: int) -> None:
    from dockyard import schemas

    names = [c.split()[0] for c in schemas.TRIPS.replace("(9,2)", "").split(",")]
    row = {n: "\\N" for n in names} | {"trip_id": str(trip), "recorded_at": "2025-05-01T00:00:00.000000", "start_time": "2025-05-01T00:00:00.000000"}
    write_file(path, (",".join(names) + "\n" + ",".join(row[n] for n in names) + "\n").encode())


def test_stream_takes_files_with_old_times(spark, scratch):
    run = lambda **kw: stream_landing_trips(spark, f"{scratch}/in", f"{scratch}/table", f"{scratch}/progress", **kw)
    trip_file(f"{scratch}/in/new.csv", 1)
    run()
    trip_file(f"{scratch}/in/old.csv", 2)
    os.utime(f"{scratch}/in/old.csv", (1e9, 1e9))
    run()
    assert sorted(r.trip_id for r in spark.read.parquet(f"{scratch}/table").collect()) == [1, 2]
    trip_file(f"{scratch}/in/more.csv", 3)
    with pytest.raises(TimeoutError):
        run(timeout_sec=0.001)


@pytest.mark.parametrize("format, content", [
    ("json", '{"name":123,"amount":1}'), ("json", '[{"name":"a","amount":1},{"name":"b","amount":1}]'), ("json", '{"name":"a","amount":1.005}'),
    ("json", "7"), ("csv", "name,amount\na,12.345"), ("csv", "name,amount\na,x"),
])
def test_values_that_do_not_fit_fail_the_load(spark, database, scratch, format, content):
    schema, table = "name string, amount decimal(9,2)", f"{database}.t"
    good = {"json": '{"name":"a","amount":1.50}\n\n{"name":null}\n', "csv": "name,amount\na,1.50\n\\N,\\N\n"}[format]
    write_file(f"{scratch}/good/f.{format}", good.encode())
    write_file(f"{scratch}/bad/f.{format}", content.encode())
    load_table(spark, f"{scratch}/good", table, format=format, schema=schema)
    with pytest.raises(LoadError):
        load_table(spark, f"{scratch}/bad", table, format=format, schema=schema, mode="overwrite")
    assert sorted((r.name or "", str(r.amount)) for r in spark.table(table).collect()) == [("", "None"), ("a", "1.50")]


def test_parquet_files_keep_all_their_columns(spark, database, scratch):
    spark.range(2).write.parquet(f"{scratch}/in")
    spark.range(2).selectExpr("id", "'x' AS extra").write.mode("append").parquet(f"{scratch}/in")
    assert load_table(spark, f"{scratch}/in", f"{database}.t", format="parquet").where("extra = 'x'").count() == 2


def test_text_that_would_become_null_is_refused_before_the_write(spark, scratch):
    good = spark.createDataFrame([("a", "b")], "text string, part string")
    bad = spark.createDataFrame([("\\N", "b")], good.schema)
    sink = Sink.files("csv", f"{scratch}/csv")
    export_table(good, sink)
    with pytest.raises(ExportError, match="null marker"):
        export_table(bad, sink, mode="overwrite")
    assert read_back(spark, sink, good.schema).collect() == good.collect()
    own = Sink.files("csv", f"{scratch}/own", null_marker=unused_null_marker(bad))
    export_table(bad, own)
    assert read_back(spark, own, bad.schema).collect() == bad.collect()
    with pytest.raises(ExportError, match="empty text"):
        export_table(spark.createDataFrame([("a", "")], good.schema), Sink.files("parquet", f"{scratch}/p", partition_by=("part",)))


def test_percentiles_are_exact_in_large_groups(spark):
    trips = spark.range(30_001).selectExpr(
        "id AS trip_id", "timestamp_ntz'2025-05-01 08:00:00' AS recorded_at", "1L AS start_station_id",
        "timestamp_ntz'2025-05-01 08:00:00' AS start_time",
        "timestamp_ntz'2025-05-01 08:00:00' + make_dt_interval(0, 0, 0, (id * 7919) % 30001) AS end_time",
    )
    row = trip_duration_profile_of(trips).first()
    assert (row.median_sec, row.p90_sec, row.max_sec) == (15_000, 27_000, 30_000)


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_unseen_bikes_do_not_depend_on_the_time_zone(spark, zone):
    trips = spark.sql("""
        SELECT id AS trip_id, timestamp_ntz'2025-07-01 00:00:00' AS recorded_at, id AS bike_id, e AS start_time, e AS end_time,
               1L AS end_station_id
        FROM VALUES (1L, timestamp_ntz'2025-06-30 12:00:00'), (2L, timestamp_ntz'2025-05-31 11:59:59'),
                    (3L, timestamp_ntz'2025-05-31 12:00:00') AS t(id, e)""")
    bikes = spark.createDataFrame([], "bike_id bigint, retired_on date")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert {r.bike_id: r.unseen_30_days for r in bike_last_seen_of(trips, bikes).collect()} == {1: False, 2: True, 3: False}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("end", ["", ";", ";\n-- done\n", "\n-- done"])
@pytest.mark.parametrize("line", ["\n", "\r\n"])
def test_script_with_settings_and_no_last_semicolon(spark, end, line):
    before = spark.conf.get("spark.sql.session.timeZone")
    script = line.join([
        "-- settings", "SET low=3;", "set spark.sql.session.timeZone=Asia/Tokyo;", "",
        "CREATE OR REPLACE TEMP VIEW some AS SELECT id, ';' AS sign FROM range(6) WHERE id >= '${hiveconf:low}';",
        "SELECT count(*) AS n, current_timezone() AS zone FROM some",
    ]) + end
    assert [tuple(r) for r in run_script(spark, script, is_path=False).collect()] == [(3, "Asia/Tokyo")]
    with pytest.raises(Exception, match="nowhere"):
        run_script(spark, "SET low=3;\nSELECT * FROM nowhere", is_path=False)
    assert spark.conf.get("spark.sql.session.timeZone") == before and spark.conf.get("low", None) is None
