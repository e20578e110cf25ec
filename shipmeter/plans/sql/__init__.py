"""Reference DuckDB SQL queries for each plan, defined over views of the snapshot tables.

The queries favour clarity over performance. Tests use them to verify the output of the plans.
"""

from __future__ import annotations

import re
from importlib.resources import files


def statements() -> dict[str, str]:
    """Return the reference queries by plan name, with the required `shared` CTEs prepended."""
    shared_ctes = _read_sql_files("shared")
    queries = {
        name: _prepend_shared_ctes(sql, shared_ctes)
        for name, sql in _read_sql_files().items()
    }
    return {**queries, "stream_process_time_history": queries["process_time_history"]}


def _read_sql_files(*path: str) -> dict[str, str]:
    entries = sorted(
        files(__name__).joinpath(*path).iterdir(), key=lambda entry: entry.name
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in entries
        if entry.name.endswith(".sql")
    }


def _prepend_shared_ctes(sql: str, shared_ctes: dict[str, str]) -> str:
    cte_names = dict.fromkeys(_resolve_cte_dependencies(sql, shared_ctes))
    cte_definitions = ",\n".join(
        f"{name} AS (\n{shared_ctes[name]})" for name in cte_names
    )
    return (
        f"WITH {cte_definitions}\nSELECT * FROM (\n{sql})" if cte_definitions else sql
    )


def _resolve_cte_dependencies(sql: str, shared_ctes: dict[str, str]) -> list[str]:
    """Return the shared CTEs that `sql` transitively depends on, in dependency order."""
    references = [
        name for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql) if name in shared_ctes
    ]
    return [
        dep
        for name in references
        for dep in (*_resolve_cte_dependencies(shared_ctes[name], shared_ctes), name)
    ]
