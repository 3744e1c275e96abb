"""Removal of lines that repeat an earlier passage of three lines or more.

Every three consecutive lines with text form a window.  A window that stands more than
once in the corpus is kept where it stands first (smallest doc_id, then position); the
lines under its later occurrences go.  Overlapping windows cover repeated passages of any
length.  Single repeated lines stay, as a heading or a formula often recurs rightly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockyard.llm.links import free_names, written

BLANKS = " \t\r\x0b\x0c"


def line_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, line, after, window, check): every three consecutive lines with text.

    ``line`` is the number of the first one, from 0, ``after`` that of the next line with
    text below the window (null at the end).  Equal windows have equal ``window`` and ``check``.
    """

    def filled(text: Column, i: Column) -> Column:
        bare = F.btrim(text, F.lit(BLANKS))
        return F.struct(i.alias("line"), F.when(bare != "", F.xxhash64(bare)).alias("hash"))

    lines = docs.select(
        "doc_id", F.filter(F.transform(F.split("text", "\n"), filled), lambda x: x["hash"].isNotNull()).alias("a")
    ).where("size(a) >= 3")
    below = lines.select("doc_id", "a", *(F.slice("a", k + 1, F.size("a")).alias(x) for k, x in enumerate("bcd", 1)))
    rows = below.select("doc_id", F.explode(F.arrays_zip("a", "b", "c", "d")).alias("w")).where("w.c is not null")
    three = ("w.a.hash", "w.b.hash", "w.c.hash")
    return rows.select(
        "doc_id", F.col("w.a.line").alias("line"), F.col("w.d.line").alias("after"),
        F.xxhash64(*three).alias("window"), F.hash(*three).alias("check"),
    )


def kept_parts(docs: DataFrame) -> DataFrame:
    """(doc_id, parts) of the documents that lose lines.

    ``parts`` lists the first and last line number of each stretch that stays, in order; a last
    number of null means the end of the text.
    """
    windows = written(line_windows(docs.where("doc_id is not null")), "line-windows")
    first = written(
        windows.groupBy("window", "check")
        .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "line")).alias("first"))
        .where("n > 1"),
        "first-windows",
    )
    later = windows.join(first, ["window", "check"]).where("struct(doc_id, line) <> first")
    covered = later.select("doc_id", "line", "after").distinct()
    before = F.lag(F.struct("after")).over(Window.partitionBy("doc_id").orderBy("line"))
    # What stays lies between the end of one window and the start of the next one that doesn't touch it.
    gaps = covered.withColumn("before", F.when(before.isNull(), F.lit(0)).otherwise(before["after"])).withColumn(
        "gap", F.when(F.col("before") < F.col("line"), F.struct(F.col("before").alias("from"), (F.col("line") - 1).alias("to")))
    )
    last = F.max(F.struct("line", "after"))["after"]
    tail = F.when(last.isNotNull(), F.array(F.struct(last.alias("from"), F.lit(None).cast("int").alias("to"))))
    return gaps.groupBy("doc_id").agg(
        F.concat(F.array_sort(F.collect_list("gap")), F.coalesce(tail, F.array().cast("array<struct<from:int,to:int>>"))).alias("parts")
    )


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with texts cut and two more columns, n_lines and n_removed_lines (blank lines count).

    A text that loses nothing is unchanged to the byte; a null text stays null and has no
    lines; a text may become empty.  Lines are equal if they are the same but for blanks
    around them.  Blank lines below a removed passage go with it.  doc_id is taken as unique:
    repeated rows with one doc_id all lose what any of them loses; rows without one lose nothing.
    """
    key, parts, lines, kept = free_names(docs, "doc_id", "parts", "lines", "kept")
    cuts = kept_parts(docs).select(F.col("doc_id").alias(key), F.col("parts").alias(parts))
    # The lines are made below the join, so that no later expression splits a text again.
    split = docs.select(*(c for c in docs.columns if c != "text"), F.split("text", "\n").alias(lines))
    both = split.join(cuts.hint("shuffle_hash"), F.col("doc_id") == F.col(key), "left")
    size = F.size(lines)
    stretches = F.flatten(F.transform(parts, lambda p: F.slice(
        F.col(lines), p["from"] + 1, F.coalesce(p["to"] + 1, size) - p["from"]
    )))
    done = both.withColumn(kept, F.when(F.col(parts).isNull(), F.col(lines)).otherwise(stretches))
    n_lines = F.when(F.col(lines).isNull(), 0).otherwise(size)
    text = F.array_join(kept, "\n")
    columns = [text.alias("text") if c == "text" else F.col(c) for c in docs.columns if c not in ("n_lines", "n_removed_lines")]
    n_removed = F.when(F.col(parts).isNull(), 0).otherwise(size - F.size(kept))
    return done.select(*columns, n_lines.alias("n_lines"), n_removed.alias("n_removed_lines"))
