"""Helpers for building named columns from Spark SQL expressions."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column_list(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted SQL identifiers."""
    return ", ".join(map(quoted, names))


def literal(value: str | int | float | date | Iterable) -> str:
    """Format a value as an escaped SQL literal. Collections become arrays."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{value}D"
    if isinstance(value, date):
        return f"DATE '{value}'"
    if isinstance(value, Iterable):
        return f"array({', '.join(map(literal, value))})"
    return str(value)


def exprs(**named: str | Column) -> list[Column]:
    """Build aliased columns for `select`/`agg`: `exprs(games="count(*)", goals="sum(goals)")`."""
    return [
        (
            F.expr(f"{value} AS {quoted(name)}")
            if isinstance(value, str)
            else value.alias(name)
        )
        for name, value in named.items()
    ]


def stack(rows: Sequence[str], names: str) -> Column:
    """Unpivot each input row into multiple rows: `stack(["a, b", "b, a"], "src, dst")`."""
    return F.expr(f"stack({len(rows)}, {', '.join(rows)}) AS ({names})")
