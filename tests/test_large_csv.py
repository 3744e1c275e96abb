"""One CSV file cut into splits anywhere gives the records that a single reader finds."""

from __future__ import annotations

import io
import random

import pytest
from helpers import write_file

from dockyard import LoadError
from dockyard.sources.large_csv import SPLIT_BYTES, load_large_csv, shared_split_bytes, split_states

DDL = "id bigint, label string, amount decimal(9,2), note string"


def made_up_records(n: int) -> list[tuple]:
    """Made-up rows whose texts are full of quotes, commas and line breaks."""
    rng = random.Random(n)
    parts = ['"', ",", "\n", "\r\n", "x", "long text ", "é☕", "\\N", '""', "\r"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(n)]
    return [(i // 2, text, f"{i}.25" if i % 3 else None, "end") for i, text in enumerate(texts)]


def as_csv(rows: list[tuple], line_end: str = "\n") -> bytes:
    out = io.StringIO()
    out.write("id,label,amount,note" + line_end)
    for row in rows:
        quoted = ['"' + str(row[1]).replace('"', '""') + '"' if row[1] is not None else "NIL"]
        out.write(",".join([str(row[0]), *quoted, row[2] or "NIL", row[3]]) + line_end)
    return out.getvalue().encode()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("split_bytes", [23, 1500, 1 << 20])
def test_same_records_however_it_is_split(spark, database, scratch, split_bytes, line_end):
    rows = made_up_records(25 if split_bytes < 100 else 300)
    write_file(f"{scratch}/in/big [1].csv", as_csv(rows, line_end))
    table = load_large_csv(spark, f"{scratch}/in/big [1].csv", f"{database}.big", schema=DDL, null_marker="NIL", split_bytes=split_bytes)
    found = [(r["record_no"], r["id"], r["label"], str(r["amount"]) if r["amount"] is not None else None, r["note"]) for r in table.collect()]
    assert sorted(found) == [(k, *row) for k, row in enumerate(rows, start=1)]
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_the_size_of_the_file_decides_how_it_is_shared(spark, database, scratch):
    rows = [(i, "made up " * 20, None, "end") for i in range(20_000)]
    write_file(f"{scratch}/in/big.csv", as_csv(rows))
    table = load_large_csv(spark, f"{scratch}/in/big.csv", f"{database}.shared", schema=DDL, null_marker="NIL")
    assert len(table.inputFiles()) >= 3
    assert [r["record_no"] for r in table.where("record_no != id + 1 OR record_no IN (1, 20000)").orderBy("record_no").collect()] == [1, 20_000]
    assert [shared_split_bytes(mb << 20) >> 20 for mb in (0, 50, 2_000, 1_000_000)] == [1, 1, 10, SPLIT_BYTES >> 20]


def test_a_field_longer_than_several_splits(spark, database, scratch):
    rows = [(1, "a\n" * 300, None, "end"), (2, "", "1.00", "end"), (3, None, None, '')]
    write_file(f"{scratch}/in/long.csv", as_csv(rows).replace(b"end\n3,NIL,NIL,", b'end\n\n\n3,NIL,NIL,""'))
    table = load_large_csv(spark, f"{scratch}/in/long.csv", f"{database}.long", schema=DDL, null_marker="NIL", split_bytes=64)
    assert [(r["record_no"], r["label"], r["note"]) for r in table.orderBy("record_no").collect()] == [
        (1, "a\n" * 300, "end"), (2, "", "end"), (3, None, "")
    ]


@pytest.mark.parametrize("spoilt", ["x,a,1.00,end", "1,a,1.005,end", "1,a,1.00", "1,a,1.00,end,more", '1,"a,1.00,end', "9999999999999999999,a,,end"])
def test_malformed_records_fail_the_load(spark, database, scratch, spoilt):
    write_file(f"{scratch}/in/ok.csv", as_csv(made_up_records(30)))
    write_file(f"{scratch}/in/bad.csv", as_csv(made_up_records(30)) + spoilt.encode() + b"\n")
    name = f"{database}.kept"
    load_large_csv(spark, f"{scratch}/in/ok.csv", name, schema=DDL, null_marker="NIL")
    with pytest.raises(LoadError):
        load_large_csv(spark, f"{scratch}/in/ok.csv", name, schema=DDL, null_marker="NIL")
    with pytest.raises(LoadError):
        load_large_csv(spark, f"{scratch}/in/bad.csv", name, schema=DDL, null_marker="NIL", mode="overwrite", split_bytes=200)
    with pytest.raises(LoadError, match="header"):
        load_large_csv(spark, f"{scratch}/in/ok.csv", name, schema="id bigint, text string", mode="overwrite")
    assert spark.table(name).count() == 30
    assert load_large_csv(spark, f"{scratch}/in/ok.csv", name, schema=DDL, null_marker="NIL", mode="overwrite").count() == 30


def test_states_of_splits():
    # The second split begins inside quotes, so the records counted for that case hold.
    assert split_states([(100, 3, 50, 4), (0, 5, 10, 1), (200, 0, 2, 0)]) == ({0: (0, -1), 100: (1, 9), 200: (0, 13)}, True)
    with pytest.raises(LoadError, match="inside a quoted field"):
        split_states([(0, 1, 1, 0)])
