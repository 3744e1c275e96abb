"""Readers of a release never see tables of two releases, nor half a table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dockyard.errors import ExportError
from dockyard.sinks.releases import open_release, publish_tables, write_release


def test_all_tables_change_at_once(spark, scratch):
    read = lambda release: {name: release.table(spark, name).count() for name in release.paths}
    tables = lambda n: {"a": spark.range(n), "b.c": spark.range(2 * n)}
    assert open_release(spark, scratch) is None
    first = publish_tables(tables(3), scratch)
    assert (first.number, read(open_release(spark, scratch))) == (1, {"a": 3, "b.c": 6})

    write_release(tables(4), scratch)  # broken off when all tables are written
    spoilt = F.raise_error(F.lit("made up for the test")).cast("long")
    with pytest.raises(ExportError, match="b.c"):
        publish_tables({"a": spark.range(9), "b.c": spark.range(9).select(spoilt.alias("id"))}, scratch)
    assert read(open_release(spark, scratch)) == {"a": 3, "b.c": 6}

    reader = open_release(spark, scratch)
    second = publish_tables(tables(5) | {"new": spark.range(1)}, scratch)
    assert second.number == 2
    assert read(open_release(spark, scratch)) == {"a": 5, "b.c": 10, "new": 1}
    assert read(reader) == read(open_release(spark, scratch, 1)) == {"a": 3, "b.c": 6}
    with pytest.raises(KeyError, match="new"):
        reader.table(spark, "new")
    with pytest.raises(ValueError):
        publish_tables({}, scratch)
