"""Landing-folder scans: which files a run takes, bytes untouched."""

from __future__ import annotations

import hashlib
import os

from dockyard.sources.files import file_digests, landed_paths, scan_files
from helpers import write_file


def _landing(scratch: str) -> str:
    folder = os.path.join(scratch, "landing")
    files = {
        "a.csv": b"x,y\n1,2\n",
        "with space.csv": "blanks \t and ü\n".encode("utf-8"),
        "noext": b"decoy",
        ".hidden.csv": b"decoy",
        "_meta.csv": b"decoy",
        "sub/b.csv": b"decoy",
    }
    for name, data in files.items():
        write_file(os.path.join(folder, name), data)
    return folder


def test_scan_takes_only_dotted_direct_children(spark, scratch):
    folder = _landing(scratch)
    rows = {r.file_name: bytes(r.content) for r in scan_files(spark, folder).collect()}
    assert sorted(rows) == ["a.csv", "with space.csv"]
    assert rows["with space.csv"] == "blanks \t and ü\n".encode("utf-8")


def test_digests_are_over_raw_bytes(spark, scratch):
    folder = _landing(scratch)
    got = {r.file_name: (r.n_bytes, r.content_md5) for r in file_digests(spark, folder).collect()}
    data = "blanks \t and ü\n".encode("utf-8")
    assert got["with space.csv"] == (len(data), hashlib.md5(data).hexdigest())


def test_landed_paths_sorted_and_glob(spark, scratch):
    folder = _landing(scratch)
    paths = landed_paths(spark, folder, "*.csv")
    assert [p.rsplit("/", 1)[1] for p in paths] == ["a.csv", "with space.csv"]
    assert landed_paths(spark, folder, "*.json") == []


def test_uri_and_trailing_slash_name_the_same_folder(spark, scratch):
    folder = _landing(scratch)
    plain = sorted(r.file_name for r in scan_files(spark, folder).collect())
    assert sorted(r.file_name for r in scan_files(spark, f"file://{folder}/").collect()) == plain
