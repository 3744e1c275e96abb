"""Which column types a destination can hold exactly.

Checked for every column before anything is written, so a refused export
leaves the destination untouched.  JDBC limits follow the database behind the
URL: Derby decimals hold at most 31 digits, and no JDBC database here stores
arrays, maps or structs (PostgreSQL arrays of scalars excepted).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    CalendarIntervalType,
    DataType,
    DayTimeIntervalType,
    DecimalType,
    MapType,
    NullType,
    StructType,
    YearMonthIntervalType,
)

from dockyard.sinks.sink import Sink

try:
    from pyspark.sql.types import VariantType
except ImportError:  # older Spark
    VariantType = ()

_NESTED = (ArrayType, MapType, StructType)
_INTERVALS = (CalendarIntervalType, DayTimeIntervalType, YearMonthIntervalType)

# Largest DECIMAL precision per JDBC URL prefix; others default to 38.
JDBC_DECIMAL_PRECISION = {"jdbc:derby:": 31, "jdbc:mysql:": 65, "jdbc:postgresql:": 1000}


def _refusal(dt: DataType, sink: Sink) -> str | None:
    if isinstance(dt, NullType):
        return "untyped null column"
    if VariantType and isinstance(dt, VariantType):
        return "variant values"
    if sink.is_jdbc:
        url = (sink.url or "").lower()
        if isinstance(dt, _INTERVALS):
            return "no interval type over JDBC"
        if isinstance(dt, ArrayType) and url.startswith("jdbc:postgresql:"):
            inner = dt.elementType
            return "nested array" if isinstance(inner, _NESTED) else None
        if isinstance(dt, _NESTED):
            return "no array, map or struct type in the database"
        if isinstance(dt, DecimalType):
            limit = next((p for k, p in JDBC_DECIMAL_PRECISION.items() if url.startswith(k)), 38)
            if dt.precision > limit:
                return f"decimals hold at most {limit} digits"
        return None
    if sink.format == "csv":
        if isinstance(dt, _NESTED):
            return "CSV holds no nested values"
        if isinstance(dt, (BinaryType, *_INTERVALS)):
            return "CSV holds no binary or interval values exactly"
        return None
    if isinstance(dt, CalendarIntervalType):
        return "calendar intervals cannot be stored in files"
    if isinstance(dt, _NESTED):
        for child in _children(dt):
            why = _refusal(child, sink)
            if why:
                return why
    return None


def _children(dt: DataType) -> list[DataType]:
    if isinstance(dt, ArrayType):
        return [dt.elementType]
    if isinstance(dt, MapType):
        return [dt.keyType, dt.valueType]
    if isinstance(dt, StructType):
        return [f.dataType for f in dt.fields]
    return []


def type_report(schema: StructType, sink: Sink) -> list[tuple[str, str, bool, str]]:
    """(column_name, spark_type, accepted, reason) for every column, in order."""
    out = []
    for f in schema.fields:
        why = _refusal(f.dataType, sink)
        out.append((f.name, f.dataType.simpleString(), why is None, why or ""))
    return out


def refused_columns(schema: StructType, sink: Sink) -> list[tuple[str, str, str]]:
    return [(n, ddl, why) for n, ddl, ok, why in type_report(schema, sink) if not ok]
