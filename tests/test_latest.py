"""Latest version per key and merges, checked against a brute-force answer."""

from __future__ import annotations

import datetime as _dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dockyard.operators.latest import latest_versions
from dockyard.operators.merge import merge_latest
from helpers import assert_same_rows

DDL = "k bigint, v timestamp_ntz, a string, b double"


def brute_latest(rows):
    """One row per key with the greatest version; nulls never win unless alone."""
    best = {}
    for row in rows:
        k, v = row[0], row[1]
        cur = best.get(k)
        if cur is None or (v is not None and (cur[1] is None or v > cur[1])):
            best[k] = row
    return list(best.values())


def version_rows(draw_keys, draw_versions):
    rows = []
    for k, v in zip(draw_keys, draw_versions):
        t = _dt.datetime(2025, 3, 1) + _dt.timedelta(microseconds=v)
        # Rows equal in (key, version) are copies: the payload follows from both.
        rows.append((k, t, f"p{k}-{v}", float(v) / 7 if v % 3 else None))
    return rows


keys = st.lists(st.integers(min_value=0, max_value=6), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=st.data())
def test_latest_versions_matches_brute_force(spark, data):
    ks = data.draw(keys)
    vs = data.draw(st.lists(st.integers(0, 5), min_size=len(ks), max_size=len(ks)))
    rows = version_rows(ks, vs)
    rows += rows[: len(rows) // 3]  # exact repeats
    got = latest_versions(spark.createDataFrame(rows, DDL), "k", "v")
    assert_same_rows(got, spark.createDataFrame(brute_latest(rows), DDL))


def test_null_key_is_a_group_and_nulls_are_kept(spark):
    rows = [(None, _dt.datetime(2025, 3, 1), "old", 1.0), (None, _dt.datetime(2025, 3, 2), None, None),
            (1, _dt.datetime(2025, 3, 1), "x", None)]
    got = latest_versions(spark.createDataFrame(rows, DDL), "k", "v")
    assert sorted(got.collect(), key=lambda r: r.k is None) == [
        (1, _dt.datetime(2025, 3, 1), "x", None), (None, _dt.datetime(2025, 3, 2), None, None)]


def test_merge_is_order_free_and_replay_safe(spark, database):
    rows = version_rows([1, 1, 2, 3, 3, 3, 4], [5, 1, 2, 9, 3, 3, 0])
    batches = [rows[:2], rows[2:4], rows[4:]]
    expected = spark.createDataFrame(brute_latest(rows), DDL)
    for order in ([0, 1, 2], [2, 0, 1, 1], [1, 2, 0, 2, 0]):
        table = f"{database}.cur_{''.join(map(str, order))}"
        for i in order:
            merge_latest(spark, table, spark.createDataFrame(batches[i], DDL), "k", "v")
        assert_same_rows(spark.table(table), expected)


def test_merge_refuses_other_columns(spark, database):
    import pytest

    table = f"{database}.cur"
    merge_latest(spark, table, spark.createDataFrame(version_rows([1], [1]), DDL), "k", "v")
    with pytest.raises(ValueError):
        merge_latest(spark, table, spark.createDataFrame([(1,)], "k bigint"), "k", "v")


def test_bucketed_merge_rewrites_only_touched_buckets(spark, database):
    from pyspark.sql import functions as F

    from dockyard.operators.merge import BUCKET_COLUMN

    rows = version_rows([1, 1, 2, 3, 3, 3, 4, 5, 6, 7, 8], [5, 1, 2, 9, 3, 3, 0, 4, 4, 1, 2])
    batches = [rows[:3], rows[3:7], rows[7:]]
    expected = spark.createDataFrame(brute_latest(rows), DDL)
    for order in ([0, 1, 2], [2, 1, 0, 0, 2]):
        table = f"{database}.bucketed_{''.join(map(str, order))}"
        for i in order:
            merge_latest(spark, table, spark.createDataFrame(batches[i], DDL), "k", "v", buckets=4)
        assert_same_rows(spark.table(table).drop(BUCKET_COLUMN), expected)
        per_bucket = spark.table(table).groupBy("k").agg(F.countDistinct(BUCKET_COLUMN).alias("n"))
        assert per_bucket.where("n > 1").count() == 0

    table = f"{database}.bucketed_small"
    merge_latest(spark, table, spark.createDataFrame(rows, DDL), "k", "v", buckets=8)
    before = {r[0]: r[1] for r in spark.table(table).select(BUCKET_COLUMN, F.input_file_name()).collect()}
    one = [r for r in rows if r[0] == 1][:1]
    merge_latest(spark, table, spark.createDataFrame(one, DDL), "k", "v", buckets=8)
    after = {r[0]: r[1] for r in spark.table(table).select(BUCKET_COLUMN, F.input_file_name()).collect()}
    changed = {b for b in after if before.get(b) != after[b]}
    assert len(changed) == 1
    assert_same_rows(spark.table(table).drop(BUCKET_COLUMN), expected)


def test_partitioned_merge_moves_keys_and_leaves_other_partitions_alone(spark, database):
    from pyspark.sql import functions as F

    at = lambda v: _dt.datetime(2025, 3, v)
    ddl = "k bigint, v timestamp_ntz, month string"
    batches = [
        [(1, at(1), "2025-01"), (2, at(1), "2025-01"), (3, at(1), "2025-02"), (9, at(1), "2024-12")],
        [(3, at(2), "2025-03"), (2, at(3), "2025-02")],  # month 2 loses key 3 and gains key 2
        [(2, at(2), "2025-04"), (None, at(1), "2025-03")],  # key 2 comes late: its month 4 stays empty
        [(None, at(4), "2025-01"), (3, at(5), "2025-01")],  # month 3 is left without rows
    ]
    expected = spark.createDataFrame(
        [(1, at(1), "2025-01"), (2, at(3), "2025-02"), (3, at(5), "2025-01"), (9, at(1), "2024-12"), (None, at(4), "2025-01")], ddl
    )
    files = lambda table: {r[0]: r[1] for r in spark.table(table).select("month", F.input_file_name()).collect()}
    for order in ([0, 1, 2, 3], [3, 1, 0, 2, 1, 0]):
        table = f"{database}.by_month_{''.join(map(str, order))}"
        for step, i in enumerate(order):
            before = files(table) if step else {}
            merge_latest(spark, table, spark.createDataFrame(batches[i], ddl), "k", "v", partition="month")
            if i and "2024-12" in before:
                assert files(table)["2024-12"] == before["2024-12"]
        assert_same_rows(spark.table(table), expected)
