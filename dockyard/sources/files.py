"""Landing-folder scans: which files a run would take.

A landed file is a direct child of the landing folder whose name matches a
glob (``*.*`` by default: names containing a dot).  Like a shell glob, names
starting with ``.`` are left out; like every Spark file source, so are names
starting with ``_``; files in subfolders are never taken.
"""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
_GLOB_CHARS = re.compile(r"([\\*?\[\]{}])")


def folder_key(path: str) -> str:
    """The path part of a folder URI, normalised, without scheme or authority."""
    rest = re.sub(_SCHEME, "", path)
    if not rest.startswith("/"):
        raise ValueError(f"landing folder must be an absolute path or URI: {path!r}")
    return posixpath.normpath(rest)


def _parent_key(path_col: Column) -> Column:
    parent = F.regexp_replace(path_col, "/[^/]*$", "")
    return F.regexp_replace(parent, _SCHEME, "")


def _landed(spark: SparkSession, path: str, glob: str) -> DataFrame:
    """Spark's rows of the files directly in ``path``."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "false")
        .load(path)
    )
    return files.where(_parent_key(F.col("path")) == F.lit(folder_key(path)))


def landed_names(spark: SparkSession, path: str, glob: str = "*.*") -> list[tuple[str, str]]:
    """(path, name) of the landed files, with each name as ``_metadata.file_name`` gives it to readers of any format.

    That form can differ from the name on disk: a blank is written %20.
    """
    rows = _landed(spark, path, glob).select("path", F.col("_metadata.file_name").alias("name")).orderBy("path")
    return [(r.path, r.name) for r in rows.collect()]


def scan_files(spark: SparkSession, path: str, glob: str = "*.*") -> DataFrame:
    """One row per landed file: ``path, file_name, modification_time, length, content``.

    The bytes are returned unchanged as a binary ``content`` column and are
    only read when that column is used.  A row holds a whole file, so this is
    an inventory of files; tabular files are loaded with ``load_table``.
    """
    return _landed(spark, path, glob).select(
        "path",
        F.regexp_extract("path", "[^/]*$", 0).alias("file_name"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )


def file_digests(spark: SparkSession, path: str, glob: str = "*.*") -> DataFrame:
    """A manifest of landed files: ``file_name, n_bytes, content_md5``.

    The MD5 is taken over the raw bytes, in the executors, so the manifest
    shows exactly what a load would read; nothing is decoded.
    """
    return scan_files(spark, path, glob).select(
        "file_name",
        F.col("length").alias("n_bytes"),
        F.md5("content").alias("content_md5"),
    )


def landed_paths(spark: SparkSession, path: str, glob: str = "*.*") -> list[str]:
    """Sorted paths of the landed files (names only; no file content is read).

    The list is file metadata, bounded by the number of files, never by rows.
    """
    rows = scan_files(spark, path, glob).select("path").orderBy("path").collect()
    return [r.path for r in rows]


def escape_glob(path: str) -> str:
    """Escape glob characters so Spark reads exactly this path."""
    return _GLOB_CHARS.sub(r"\\\1", path)
