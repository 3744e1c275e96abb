"""Plan checks: map-side combining, no Python in the plans, filters reaching the scan."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from dockyard.jobs.common import read_feed
from dockyard.operators.latest import latest_versions
from dockyard.operators.references import missing_references

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_versions_combines_before_the_shuffle(spark, sf0001):
    plan = plan_text(latest_versions(read_feed(spark, sf0001, "station_status"), "station_id", "reported_at"))
    assert "Window" not in plan
    assert plan.count("HashAggregate") + plan.count("ObjectHashAggregate") + plan.count("SortAggregate") >= 2
    assert not any(node in plan for node in PYTHON_NODES)


def test_reference_check_stays_in_the_jvm(spark, sf0001):
    refs = {n: read_feed(spark, sf0001, n) for n in ("stations", "bikes", "riders")}
    plan = plan_text(missing_references(read_feed(spark, sf0001, "trips"), refs))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_projection_and_filter_reach_the_scan(spark, sf0001):
    trips = read_feed(spark, sf0001, "trips")
    q = trips.where(F.col("start_time") >= F.lit("2025-06-01").cast("timestamp_ntz")).select("trip_id")
    plan = plan_text(q)
    assert "PushedFilters: [IsNotNull(start_time), GreaterThanOrEqual(start_time" in plan
    assert "ReadSchema: struct<trip_id:bigint,start_time:timestamp_ntz>" in plan
    assert os.path.exists(os.path.join(sf0001, "trips.parquet"))


def test_availability_combines_before_each_shuffle(spark, sf0001):
    from dockyard.jobs.availability import station_daily_availability

    plan = plan_text(station_daily_availability(spark, sf0001))
    assert plan.count("Exchange") == 2
    assert plan.count("partial_") >= 2
    assert "ReadSchema: struct<station_id:bigint,reported_at:timestamp_ntz,bikes_available:int," \
           "docks_available:int>" in plan


def test_keyed_history_is_range_partitioned(spark, sf0001):
    from dockyard.jobs.plan_usage import trips_by_rider_plan
    from dockyard.jobs.relocations import bike_relocations

    for df in (trips_by_rider_plan(spark, sf0001), bike_relocations(spark, sf0001)):
        plan = plan_text(df)
        assert "spark_partition_id" not in plan or "Scan ExistingRDD" in plan
        assert not any(node in plan for node in PYTHON_NODES)
        window_lines = [ln for ln in plan.splitlines()
                        if "windowspecdefinition(" in ln and ("lag(" in ln or "last(" in ln)]
        assert window_lines and all("__part" in ln for ln in window_lines)
