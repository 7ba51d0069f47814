"""Helpers for building SQL expressions and converting them to DataFrame columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aliased_columns(**exprs: str) -> list[Column]:
    """Return one column per expression, aliased to its keyword, for ``select`` and ``agg``."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in exprs.items()]


def struct_expr(**exprs: str) -> str:
    """Build a struct expression with one field per keyword argument."""
    fields = ", ".join(f"{quoted(name)}, {expr}" for name, expr in exprs.items())
    return f"named_struct({fields})"


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def is_in(column: str, values: Iterable[str]) -> str:
    """Build an ``IN`` predicate over string ``values``; it is null when ``column`` is null."""
    return f"({column} IN ({', '.join(map(quoted, values))}))"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_columns_evaluated_once(df: DataFrame, **exprs: str) -> DataFrame:
    """Add columns that are evaluated once per row, even when a filter references them.

    Catalyst's predicate pushdown copies a projected expression into every filter pushed below the
    projection, which would parse the same text two or three times. Filters on a generator's output
    are not pushed below it, so the columns are produced by a single-element ``inline``.
    """
    return df.selectExpr("*", f"inline(array({struct_expr(**exprs)}))")
