"""Rewritten tables keep their rows, and lookups by either column open few files."""

from __future__ import annotations

import bisect
import datetime as _dt
import random

import pytest
from pyspark.sql import functions as F

from dockyard.errors import LoadError
from dockyard.operators.layout import compact_table, files_per_lookup, hilbert_place, in_patches, n_not_above, rank_among
from dockyard.sources.load import register_table
from helpers import assert_same_rows

START = _dt.datetime(2025, 3, 30, 1, 59, 59, 999_999)


def test_the_curve_visits_every_point_and_only_steps_to_neighbours(spark):
    points = spark.range(64 * 64).select((F.col("id") % 64).cast("int").alias("x"), (F.col("id") / 64).cast("int").alias("y"))
    rows = sorted(tuple(r) for r in points.select(hilbert_place(F.col("x"), F.col("y"), 6), "x", "y").collect())
    assert [r[0] for r in rows] == list(range(64 * 64))
    assert all(abs(a[1] - b[1]) + abs(a[2] - b[2]) == 1 for a, b in zip(rows, rows[1:]))


@pytest.mark.parametrize("bounds", [[], [3], [1, 1, 4, 9, 9, 9, 12]])
def test_bounds_are_counted(spark, bounds):
    text = [str(b) for b in bounds]
    rows = spark.range(-1, 15).select("id", n_not_above(F.col("id"), text, "bigint"), n_not_above(F.col("id"), text, "bigint", strict=True))
    assert all((r[1], r[2]) == (bisect.bisect_right(bounds, r[0]), bisect.bisect_left(bounds, r[0])) for r in rows.collect())


@pytest.mark.parametrize("kind", ["bigint", "double", "decimal(20,3)", "date", "timestamp_ntz", "timestamp"])
def test_ranks_among_bounds_of_each_type(spark, kind):
    number = F.col("id") * 7 + (1 << 53) if kind == "bigint" else F.col("id")
    value = F.date_add(F.lit("1969-12-28"), F.col("id").cast("int")) if kind in ("date", "timestamp_ntz", "timestamp") else number
    rows = spark.range(12).select(F.when(F.col("id") > 0, value.cast(kind)).alias("v"))
    bounds = [r["v"] for r in rows.where("v is not null").sort("v").collect()][::3]
    found = rows.select("v", rank_among(F.col("v"), bounds).alias("rank")).collect()
    assert [r["rank"] for r in found] == [bisect.bisect_right(bounds, r["v"]) if r["v"] is not None else 0 for r in found]


def test_each_row_is_placed_once_per_pass(spark):
    # Nested in the plan, the steps to a place would be repeated for each bit of it.
    rows = spark.range(100).select("id", (F.col("id") * 3 % 100).alias("other"))
    plan = in_patches(rows, ("id", "other"), 4)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("rank(") == 2 and "lambdafunction" not in plan


def test_compaction_keeps_rows_and_rules_out_files(spark, database, scratch):
    rng = random.Random(5)
    rows = [
        # A third of the rows belong to one station.
        (i, rng.choice([7, None, *range(100, 103)]) if i % 3 else 1, START + _dt.timedelta(minutes=rng.randrange(200_000)), {"k": i % 2})
        for i in range(6000)
    ]
    rows += [rows[5]] * 40 + [(9000, 7, None, None)]
    before = spark.createDataFrame(rows, "id long, `station id` int, t timestamp_ntz, extra map<string,int>").drop("extra")
    before.repartition(50).write.parquet(f"{scratch}/small")
    table = f"{database}.trips"
    register_table(spark, table, f"{scratch}/small", before.schema, [], replace=False)
    reader = spark.table(table)
    after = compact_table(spark, table, ("station id", "t"), files=16)
    assert_same_rows(after, before)
    assert reader.count() == len(rows)  # opened before, its files are still there
    sizes = [r["count"] for r in after.groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) == 16 and max(sizes) < 2 * len(rows) / 16

    day = F.to_date("t")
    ranges = after.groupBy(F.input_file_name()).agg(F.min(day), F.max(day)).collect()
    found = {r["value"]: (r["n_rows"], r["n_files"]) for r in files_per_lookup(after, day).collect()}
    days = [r[2].date() for r in rows if r[2]]
    assert found == {d: (days.count(d), sum(r[1] <= d <= r[2] for r in ranges if r[1])) for d in set(days)}
    assert sum(n for _, n in found.values()) / len(found) < 9
    stations = files_per_lookup(after, F.col("`station id`")).agg(F.avg("n_files")).first()[0]
    assert stations < 9


def test_tables_that_are_not_compacted(spark, database, scratch):
    spark.range(3).write.saveAsTable(f"{database}.managed")
    with pytest.raises(LoadError, match="managed"):
        compact_table(spark, f"{database}.managed", ("id", "id"), files=2)
    rows = spark.range(3).withColumn("part", F.col("id") % 2)
    rows.write.partitionBy("part").parquet(f"{scratch}/parts")
    register_table(spark, f"{database}.parts", f"{scratch}/parts", rows.schema, ["part"], replace=False)
    with pytest.raises(LoadError, match="partitioned"):
        compact_table(spark, f"{database}.parts", ("id", "part"), files=2)


def test_an_empty_table_stays_empty(spark, database, scratch):
    rows = spark.range(0).withColumn("t", F.current_date())
    rows.write.parquet(f"{scratch}/none")
    register_table(spark, f"{database}.none", f"{scratch}/none", rows.schema, [], replace=False)
    after = compact_table(spark, f"{database}.none", ("id", "t"), files=4)
    assert after.count() == 0 and files_per_lookup(after, F.col("id")).count() == 0
