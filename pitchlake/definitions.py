"""Reference SQL definitions of each job's expected output.

Definitions live in each package's `sql` directory, use the DuckDB dialect and are named after the
job. They favour clarity over scalability, and the tests validate every job against its definition.
A definition can reference the input tables and other definitions by name.
"""

import re
from functools import cache
from importlib.resources import files

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_sql_statements() -> dict[str, str]:
    sql_dirs = [
        package / "sql" for package in files(__package__).iterdir() if package.is_dir()
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    }


def has_definition(name: str) -> bool:
    """Return whether the named job has a reference SQL definition."""
    return name in _load_sql_statements()


def build_definition_query(name: str) -> str:
    """Build a self-contained reference query for the named job, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for table in _TABLE_NAME.findall(_load_sql_statements()[cte_name]):
            if has_definition(table) and table not in ctes:
                add_cte(table)
        ctes[cte_name] = _load_sql_statements()[cte_name]

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS (\n{statement})" for cte_name, statement in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
