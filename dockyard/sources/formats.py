"""Reader and writer options that make text files round-trip exactly.

Spark's CSV defaults alter data: they trim blanks on write, read the empty
string as null, ignore header names and keep only milliseconds of a timestamp.
The options below keep every value: a null marker distinct from the empty
string, quotes doubled inside quoted fields, no trimming, header names checked
against the schema, six fractional digits for timestamps, and FAILFAST so a
record that does not fit the schema fails the job instead of becoming null.
"""

from __future__ import annotations

# Text forms of temporal values: microseconds survive a text round trip.
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
TIMESTAMP_LTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"

# Marker written for SQL NULL in CSV files; the empty string stays "".
NULL_MARKER = "\\N"

TEXT_FORMATS = ("csv", "json")
FILE_FORMATS = ("csv", "json", "parquet", "orc")


def _temporal() -> dict[str, str]:
    return {
        "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
        "timestampFormat": TIMESTAMP_LTZ_FORMAT,
        "dateFormat": DATE_FORMAT,
    }


def csv_write_options(*, null_marker: str = NULL_MARKER, line_sep: str = "\n") -> dict[str, str]:
    if line_sep not in ("\n", "\r\n"):
        raise ValueError("line_sep must be LF or CRLF")
    return {
        "header": "true",
        "nullValue": null_marker,
        "emptyValue": '""',
        "quote": '"',
        "escape": '"',
        "escapeQuotes": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "lineSep": line_sep,
        "encoding": "UTF-8",
        **_temporal(),
    }


def csv_read_options(*, null_marker: str = NULL_MARKER, multiline: bool = True) -> dict[str, str]:
    """Options for reading CSV written by :func:`csv_write_options`.

    ``multiline`` lets quoted values hold line breaks; such files cannot be
    split, so each file is read by one task and parallelism comes from the
    number of files.  LF and CRLF files are both accepted.
    """
    return {
        "header": "true",
        "mode": "FAILFAST",
        "enforceSchema": "false",
        "nullValue": null_marker,
        "emptyValue": "",
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "multiLine": "true" if multiline else "false",
        "encoding": "UTF-8",
        **_temporal(),
    }


def json_write_options() -> dict[str, str]:
    return {"ignoreNullFields": "false", "encoding": "UTF-8", **_temporal()}


def json_read_options() -> dict[str, str]:
    return {"mode": "FAILFAST", "encoding": "UTF-8", **_temporal()}


def read_options(fmt: str, *, null_marker: str = NULL_MARKER, multiline: bool = True) -> dict[str, str]:
    if fmt == "csv":
        return csv_read_options(null_marker=null_marker, multiline=multiline)
    if fmt == "json":
        return json_read_options()
    # Files landed at different times may hold different columns; all of them count.
    return {"mergeSchema": "true"}


def write_options(fmt: str, *, null_marker: str = NULL_MARKER, line_sep: str = "\n") -> dict[str, str]:
    if fmt == "csv":
        return csv_write_options(null_marker=null_marker, line_sep=line_sep)
    if fmt == "json":
        return json_write_options()
    return {}
