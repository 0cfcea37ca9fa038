"""Reference DuckDB SQL queries for validating job results against a second engine.

Each job's query is stored in ``sql/<job>.sql`` next to its module. Queries reference tables by
name and may also use the shared views in this package's ``sql`` directory.
"""

import re
from collections.abc import Callable
from importlib import resources

# Listed in dependency order: each view may reference earlier ones.
_VIEWS = (
    "nutrition",
    "inspected_lines",
    "valid_lines",
    "till_lines",
    "first_deliveries",
    "corrected_lines",
)


def sql_for(job: Callable) -> str | None:
    """Return the full query for a ``jobs`` module function, or None if it has no SQL equivalent."""
    sql_file = (
        resources.files(job.__module__.rpartition(".")[0])
        / "sql"
        / f"{job.__name__}.sql"
    )
    return (
        with_views(sql_file.read_text(encoding="utf-8")) if sql_file.is_file() else None
    )


def with_views(statement: str) -> str:
    """Prepend the views that ``statement`` depends on as CTEs."""
    query = f"SELECT * FROM (\n{statement})"
    ctes: list[str] = []
    for name in reversed(_VIEWS):
        if re.search(rf"\b{name}\b", " ".join([query, *ctes])):
            sql = (resources.files("tillroll") / "sql" / f"{name}.sql").read_text(
                encoding="utf-8"
            )
            ctes.insert(0, f"{name} AS (\n{sql})")
    return f"WITH {', '.join(ctes)}\n{query}" if ctes else query
