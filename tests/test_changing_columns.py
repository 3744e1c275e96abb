"""Files whose columns change are loaded whole, and earlier rows stay where they are."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from dockyard import LoadError
from dockyard.sources import load
from dockyard.sources.incremental import load_new_files, loaded_rows, merged_schema
from dockyard.sources.load import load_table
from helpers import write_file


ddl = StructType.fromDDL


def test_columns_are_added_left_out_reordered_and_widened(spark, scratch, database):
    table, landing = f"{database}.t", f"{scratch}/landing"
    land = lambda name, *columns: spark.range(2).selectExpr(*columns).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
    run = lambda name: load_new_files(spark, f"{scratch}/{name}", table, format="parquet")
    rows = lambda: sorted(tuple(r) for r in loaded_rows(spark, table).collect())

    land("landing", "id", "CAST(1 AS INT) AS n", "CAST(1.25 AS DECIMAL(5,2)) AS fare")
    assert run("landing") == 1
    first = {f for f in spark.table(table).inputFiles()}
    land("landing", "'é' AS note", "CAST(2 AS INT) AS N", "id")  # new, reordered and without fare
    assert run("landing") == 1
    assert [tuple(r) for r in loaded_rows(spark, table).where("note = 'é'").select("id", "n", "fare").collect()] == [(0, 2, None), (1, 2, None)]
    # Two files at once, one of them with wider types.
    land("landing", "id", "3000000000 AS n", "CAST(1.2505 AS DECIMAL(12,4)) AS fare")
    land("landing", "id", "CAST(7 AS SMALLINT) AS n")
    assert run("landing") == 2
    assert run("landing") == 0
    assert first < set(spark.table(table).inputFiles())  # the same files as before hold the first rows
    assert dict(loaded_rows(spark, table).dtypes) == {"id": "bigint", "n": "bigint", "fare": "decimal(12,4)", "note": "string"}
    found = [(r["id"], r["n"], None if r["fare"] is None else float(r["fare"]), r["note"]) for r in loaded_rows(spark, table).collect()]
    expected = [(i, *rest) for i in (0, 1) for rest in ((1, 1.25, None), (2, None, "é"), (3_000_000_000, 1.2505, None), (7, None, None))]
    assert sorted(found, key=str) == sorted(expected, key=str)

    land("landing", "id", "'soon' AS n")
    with pytest.raises(LoadError, match="n is bigint"):
        run("landing")
    land("other", "id", "1 AS file_key")
    with pytest.raises(LoadError, match="file_key"):
        run("other")
    assert len(loaded_rows(spark, table).collect()) == 8


def test_types_that_hold_both():
    both = merged_schema(ddl("a int, b decimal(9,2), c float"), ddl("B decimal(7,4), d date, A tinyint, c double"))
    assert both == ddl("a int, b decimal(11,4), c double, d date")
    for a, b in (("a bigint", "a double"), ("a decimal(38,0)", "a decimal(9,2)"), ("a string", "a int")):
        with pytest.raises(LoadError):
            merged_schema(ddl(a), ddl(b))


def test_a_replacement_stopped_halfway_is_finished(spark, scratch, database, monkeypatch):
    """A partitioned table is never empty: the old rows or the new ones can be had."""
    write_file(f"{scratch}/in/a.csv", b"id,day\n1,2\n")
    again = lambda: load_table(spark, f"{scratch}/in", f"{database}.p", format="csv", schema="id int, day int", partition_by=["day"], mode="overwrite")
    assert again().count() == 1
    write_file(f"{scratch}/in/b.csv", b"id,day\n5,6\n")
    real = type(spark).sql

    def stopping(self, text, *args, **kw):
        if "__next_" in text and "RENAME" in text:
            raise KeyboardInterrupt
        return real(self, text, *args, **kw)

    monkeypatch.setattr(type(spark), "sql", stopping)
    with pytest.raises(KeyboardInterrupt):
        again()
    monkeypatch.undo()
    load.finish_replacement(spark, f"{database}.p")
    assert spark.table(f"{database}.p").count() == 2
    assert again().count() == 2


def test_loads_with_options_are_as_strict(spark, scratch, database):
    write_file(f"{scratch}/in/a.csv", b"id;fare\n1;12.345\n")
    load_it = lambda scale: load_table(
        spark, f"{scratch}/in", f"{database}.s{scale}", format="csv", schema=f"id int, fare decimal(9,{scale})", options={"sep": ";"}
    )
    with pytest.raises(LoadError, match="fare is no decimal"):
        load_it(2)
    assert [tuple(map(str, r)) for r in load_it(3).collect()] == [("1", "12.345")]
