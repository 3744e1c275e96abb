"""dockyard: land raw files, load them into typed tables, derive result tables
with ordered Spark SQL, and export them to files or a JDBC database.

Every step runs on Spark's DataFrame and SQL APIs; no table row passes through
Python.  The public entry points are re-exported here.
"""

from dockyard.errors import (
    DockyardError,
    ExportError,
    ExportTablesError,
    LoadError,
    RunError,
    StatementError,
    TypeGuardError,
)
from dockyard.operators.latest import latest_versions
from dockyard.operators.merge import merge_latest
from dockyard.plans.batch import FileSet, run_batch
from dockyard.plans.sql import run_script, run_sql
from dockyard.sinks.export import export_table, export_tables
from dockyard.sinks.sink import Sink
from dockyard.sources.files import file_digests, scan_files
from dockyard.sources.incremental import load_new_files
from dockyard.sources.load import load_table

__all__ = [
    "DockyardError",
    "FileSet",
    "ExportError",
    "ExportTablesError",
    "LoadError",
    "RunError",
    "Sink",
    "StatementError",
    "TypeGuardError",
    "export_table",
    "export_tables",
    "file_digests",
    "latest_versions",
    "load_new_files",
    "load_table",
    "merge_latest",
    "run_batch",
    "run_script",
    "run_sql",
    "scan_files",
]
