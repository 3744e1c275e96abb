"""As-of join against a brute-force answer, with a hot key cut across partitions."""

from __future__ import annotations

import datetime as _dt
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dockyard.operators.asof import asof_join
from helpers import assert_same_rows

BASE = _dt.datetime(2025, 3, 1)


def sample():
    rng = random.Random(7)
    left = [(i, rng.choice([1, 1, 1, 1, 2, 3, None]), BASE + _dt.timedelta(minutes=rng.randint(0, 400)))
            for i in range(300)]
    right, seen = [], set()
    for j in range(100):
        k, t = rng.choice([1, 1, 2, 4, None]), BASE + _dt.timedelta(minutes=rng.randint(0, 400))
        if (k, t) not in seen:
            seen.add((k, t))
            right.append((k, t, None if j % 7 == 0 else f"v{j}"))
    right.append((1, left[0][2], "at the same time"))  # in force at exactly the left time
    return left, right


def brute(left, right):
    out = []
    for i, k, t in left:
        before = [r for r in right if k is not None and r[0] == k and r[1] <= t]
        out.append((i, k, t, max(before, key=lambda r: r[1])[2] if before else None))
    return out


@pytest.mark.parametrize("partitions", [1, 8, 40])
def test_asof_join_matches_brute_force(spark, partitions):
    left, right = sample()
    got = asof_join(
        spark.createDataFrame(left, "id bigint, k bigint, t timestamp_ntz"),
        spark.createDataFrame(right, "k bigint, rt timestamp_ntz, val string"),
        "k", "t", "rt", ["val"], partitions=partitions,
    )
    want = spark.createDataFrame(brute(left, right), "id bigint, k bigint, t timestamp_ntz, val string")
    assert_same_rows(got, want)


def test_value_column_clash_is_refused(spark):
    df = spark.createDataFrame([(1, BASE)], "k bigint, t timestamp_ntz")
    with pytest.raises(ValueError):
        asof_join(df, df, "k", "t", "t", ["t"])

keys = st.one_of(st.none(), st.integers(0, 3))
minutes = st.integers(0, 30)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    left=st.lists(st.tuples(keys, minutes), min_size=1, max_size=40),
    right=st.lists(st.tuples(keys, minutes), max_size=25, unique=True),
    partitions=st.integers(1, 12),
)
def test_asof_join_property(spark, left, right, partitions):
    lrows = [(i, k, BASE + _dt.timedelta(minutes=m)) for i, (k, m) in enumerate(left)]
    rrows = [(k, BASE + _dt.timedelta(minutes=m), f"r{j}") for j, (k, m) in enumerate(right)]
    got = asof_join(
        spark.createDataFrame(lrows, "id bigint, k bigint, t timestamp_ntz"),
        spark.createDataFrame(rrows, "k bigint, rt timestamp_ntz, val string"),
        "k", "t", "rt", ["val"], partitions=partitions,
    )
    want = spark.createDataFrame(brute(lrows, rrows), "id bigint, k bigint, t timestamp_ntz, val string")
    assert_same_rows(got, want)
