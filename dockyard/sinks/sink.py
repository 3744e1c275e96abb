"""Export destinations: a folder of files or a table reached over JDBC."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from dockyard.sources.formats import FILE_FORMATS, NULL_MARKER

SINK_FORMATS = (*FILE_FORMATS, "jdbc")


@dataclass(frozen=True)
class Sink:
    """Where an export goes.

    File sinks need ``path`` (a folder); JDBC sinks need ``url`` and ``table``.
    ``credentials`` (user, password, ...) are passed to the JDBC driver only;
    they are left out of ``repr``, of :meth:`describe` and of every error.
    ``options`` are extra writer options such as ``batchsize`` or
    ``numPartitions`` for JDBC, or ``compression`` for files.
    """

    format: str
    path: str | None = None
    url: str | None = field(default=None, repr=False)
    table: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    credentials: Mapping[str, str] = field(default_factory=dict, repr=False)
    partition_by: tuple[str, ...] = ()
    line_sep: str = "\n"
    null_marker: str = NULL_MARKER

    def __post_init__(self) -> None:
        fmt = self.format.lower()
        object.__setattr__(self, "format", fmt)
        object.__setattr__(self, "partition_by", tuple(self.partition_by))
        if fmt not in SINK_FORMATS:
            raise ValueError(f"sink format must be one of {SINK_FORMATS}, not {self.format!r}")
        if fmt == "jdbc" and not self.url:
            raise ValueError("a JDBC sink needs a url")
        if fmt != "jdbc" and not self.path:
            raise ValueError("a file sink needs a path")

    @classmethod
    def files(cls, format: str, path: str, **kw) -> Sink:
        return cls(format=format, path=path, **kw)

    @classmethod
    def jdbc(cls, url: str, table: str | None = None, *, user: str | None = None,
             password: str | None = None, options: Mapping[str, str] | None = None) -> Sink:
        creds = {k: v for k, v in (("user", user), ("password", password)) if v is not None}
        return cls(format="jdbc", url=url, table=table, credentials=creds, options=dict(options or {}))

    @property
    def is_jdbc(self) -> bool:
        return self.format == "jdbc"

    def for_table(self, name: str) -> Sink:
        """The sink for one table of a multi-table export."""
        if self.is_jdbc:
            return replace(self, table=name)
        return replace(self, path=f"{self.path.rstrip('/')}/{name}")

    def describe(self) -> str:
        """A description safe for logs: no credentials, no URL parameters."""
        if self.is_jdbc:
            base = re.split(r"[;?]", self.url or "", maxsplit=1)[0]
            base = re.sub(r"//[^/@]*@", "//", base)
            return f"jdbc table {self.table} at {base}"
        return f"{self.format} folder {self.path}"

    def scrub(self, text: str) -> str:
        """Remove credential values and the full URL from a message."""
        out = text
        secrets = [v for v in self.credentials.values() if v]
        if self.url:
            secrets.append(self.url)
        for s in sorted(set(secrets), key=len, reverse=True):
            out = out.replace(s, "***")
        return out
