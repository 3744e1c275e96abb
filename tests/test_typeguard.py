"""Which column types each destination holds exactly (schema only, no rows)."""

from __future__ import annotations

from pyspark.sql.types import StructType

from dockyard.sinks.sink import Sink
from dockyard.sinks.typeguard import refused_columns

import pytest

DDL = (
    "id bigint, d31 decimal(31,2), d38 decimal(38,2), tags array<string>, nested array<array<int>>, "
    "m map<string,int>, s struct<a:int,b:string>, b binary, iv interval day to second, t timestamp_ntz"
)


@pytest.fixture()
def schema(spark) -> StructType:
    return StructType.fromDDL(DDL)


def refused(schema: StructType, sink: Sink) -> list[str]:
    return [name for name, _, _ in refused_columns(schema, sink)]


def test_derby_limits(schema):
    assert refused(schema, Sink.jdbc("jdbc:derby:memory:x", "T")) == ["d38", "tags", "nested", "m", "s", "iv"]


def test_postgres_takes_arrays_of_scalars_and_wide_decimals(schema):
    assert refused(schema, Sink.jdbc("jdbc:postgresql://db/x", "T")) == ["nested", "m", "s", "iv"]


def test_csv_refuses_nested_binary_and_intervals(schema):
    assert refused(schema, Sink.files("csv", "/x")) == ["tags", "nested", "m", "s", "b", "iv"]


def test_parquet_and_json_take_everything_here(schema):
    assert refused(schema, Sink.files("parquet", "/x")) == []
    assert refused(schema, Sink.files("json", "/x")) == []
