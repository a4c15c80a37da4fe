"""Helpers for escaping SQL identifiers and literals, and for building columns from SQL expressions."""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as an identifier; names from input files may contain dots, brackets or spaces."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Build a string literal. Dollar signs are escaped too, because Spark applies variable substitution to SQL."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def double(value: float | None) -> str:
    """Build a full-precision double literal. ``None`` and non-finite values become null."""
    if value is None or not math.isfinite(value):
        return "CAST(NULL AS DOUBLE)"
    return f"({float(value)!r}D)"


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def explode_records(records: Iterable[Mapping[str, str]]) -> str:
    """Build a generator that unpivots a wide row into one row per record, a mapping of column names to expressions."""
    structs = (
        ", ".join(f"{sql} AS {name}" for name, sql in record.items())
        for record in records
    )
    return f"inline({array(f'struct({fields})' for fields in structs)})"


def named(
    expressions: Mapping[str, str] | None = None, /, **kwargs: str
) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from ``name="SQL expression"`` pairs."""
    return [
        F.expr(f"{sql} AS {quoted(name)}")
        for name, sql in {**(expressions or {}), **kwargs}.items()
    ]
