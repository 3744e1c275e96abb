"""Previous row per key across range partitions, against a brute-force lag."""

from __future__ import annotations

import datetime as _dt

import pytest

from dockyard.jobs.rider_plans import rider_plan_changes_of
from dockyard.operators.previous import with_previous
from helpers import assert_same_rows

DDL = "k bigint, t timestamp_ntz, v string"


def rows_with_hot_key():
    base = _dt.datetime(2025, 3, 1)
    rows = [(7, base + _dt.timedelta(minutes=i), None if i % 5 == 0 else f"p{i % 3}") for i in range(300)]
    rows += [(k, base + _dt.timedelta(days=k), f"q{k}") for k in range(1, 6)]
    rows += [(None, base + _dt.timedelta(seconds=i), None if i % 4 else f"n{i}") for i in range(60)]
    return rows


def brute(rows):
    out = []
    by_key = {}
    for k, t, v in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1])):
        by_key.setdefault(k, []).append((k, t, v))
    for group in by_key.values():
        prev = None
        for i, (k, t, v) in enumerate(group):
            out.append((k, t, v, prev, i == 0))
            prev = v
    return out


@pytest.mark.parametrize("partitions", [1, 8, 64])
def test_matches_brute_force_when_a_key_spans_partitions(spark, partitions):
    rows = rows_with_hot_key()
    got = with_previous(spark.createDataFrame(rows, DDL), "k", "t", "v", partitions=partitions)
    want = spark.createDataFrame(brute(rows), DDL + ", previous_v string, is_first boolean")
    assert_same_rows(got, want)


def test_plan_changes_collapse_copies_and_fold_labels(spark):
    t = _dt.datetime(2025, 3, 1)
    # Made-up rider profile versions.
    rows = [
        (1, t, " Day-Pass"), (1, t, " Day-Pass"), (1, t + _dt.timedelta(days=1), "DAY PASS"),
        (1, t + _dt.timedelta(days=2), "annual"), (1, t + _dt.timedelta(days=3), None),
        (2, t, None), (2, t + _dt.timedelta(days=1), None), (2, t + _dt.timedelta(days=2), "student"),
    ]
    riders = spark.createDataFrame(rows, "rider_id bigint, updated_at timestamp_ntz, plan string")
    got = sorted(tuple(r) for r in rider_plan_changes_of(riders, partitions=3).collect())
    d = _dt.timedelta
    assert got == [
        (1, t, None, "day pass"), (1, t + d(days=2), "day pass", "annual"), (1, t + d(days=3), "annual", None),
        (2, t, None, None), (2, t + d(days=2), None, "student"),
    ]
