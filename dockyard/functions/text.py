"""Column helpers for the feeds' loosely typed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_label(col: str | Column) -> Column:
    """Leading and trailing blanks (spaces, tabs, line breaks) removed, lower-cased.

    ``' Member'``, ``'MEMBER'`` and ``'member'`` all become ``'member'``; null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
