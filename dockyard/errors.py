"""Errors raised by dockyard.  Each one stops the run; none is swallowed."""

from __future__ import annotations


class DockyardError(Exception):
    """Base class of every error dockyard raises on purpose."""


class LoadError(DockyardError):
    """A load did not change its target table: no file, bad record or bad mode."""


class StatementError(DockyardError):
    """A SQL statement failed; earlier statements keep their effects."""

    def __init__(self, index: int, statement: str, cause: BaseException):
        self.index = index
        self.statement = statement
        self.cause = cause
        first_line = statement.strip().splitlines()[0] if statement.strip() else ""
        super().__init__(f"statement {index} failed ({first_line[:80]}): {_short(cause)}")


class TypeGuardError(DockyardError):
    """The destination cannot hold some columns exactly; nothing was written."""

    def __init__(self, destination: str, refused: list[tuple[str, str, str]]):
        self.destination = destination
        self.refused = refused
        cols = ", ".join(f"{name} {ddl} ({why})" for name, ddl, why in refused)
        super().__init__(f"{destination} cannot hold columns: {cols}")


class ExportError(DockyardError):
    """An export failed; the message never carries credentials."""


class ExportTablesError(ExportError):
    """A multi-table export stopped at one table; `report` lists every table."""

    def __init__(self, table: str, report: list[dict], cause: BaseException):
        self.table = table
        self.report = report
        self.cause = cause
        super().__init__(f"export of table {table} failed: {_short(cause)}")


class RunError(DockyardError):
    """A scripted batch run stopped at a step; nothing was exported."""

    def __init__(self, step: str, cause: BaseException):
        self.step = step
        self.cause = cause
        super().__init__(f"run stopped at {step}: {_short(cause)}")


def _short(exc: BaseException, limit: int = 600) -> str:
    return reason(exc, limit)


def reason(exc: BaseException, limit: int = 600) -> str:
    """A readable cause: the first message line, the file being read if any, and
    the deepest ``Caused by``, without JVM stack frames."""
    lines = [ln.strip() for ln in str(exc).splitlines()]
    lines = [ln for ln in lines if ln and not ln.startswith("at ") and not ln.startswith("...")]
    if not lines:
        return type(exc).__name__
    parts = [lines[0]]
    files = [ln for ln in lines if "while reading file" in ln]
    causes = [ln for ln in lines if ln.startswith("Caused by:")]
    for extra in files[:1] + causes[-1:]:
        if extra not in parts[0]:
            parts.append(extra)
    text = " | ".join(parts)
    return text if len(text) <= limit else text[:limit] + " ..."
