"""Independent reference implementations of the queries in DuckDB SQL.

Each package stores them in its ``sql`` directory, one file per result. They favor clarity over
scalability, and the tests compare the Spark results against them. A statement references input
tables by name, and can reference another statement's result by its file name.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_statements() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def list_statement_names() -> list[str]:
    """Return the names of all reference statements."""
    return list(_load_statements())


def statement(name: str) -> str:
    """Return the reference SQL for ``name`` with its dependencies inlined."""
    return inline_dependencies(_load_statements()[name])


def inline_dependencies(sql: str) -> str:
    """Prepend the statements that ``sql`` depends on as CTEs."""
    dependencies = [
        name
        for name in dict.fromkeys(_TABLE_NAME.findall(sql))
        if name in _load_statements()
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{statement(name)})" for name in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
