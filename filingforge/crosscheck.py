"""Reference SQL for cross-checking query results against DuckDB.

Each package stores its statements in ``sql/NAME.sql``. An optional first line ``-- uses: a, b`` declares
dependencies on other statements, which the file reads as tables.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def list_statement_names() -> list[str]:
    """Return the statement names accepted by ``build_sql``."""
    return list(_load_statements())


def _resolve_dependencies(name: str) -> list[str]:
    header = re.match(r"-- uses: (.*)", _load_statements()[name])
    dependencies = header.group(1).split(", ") if header else []
    return list(
        dict.fromkeys(
            [
                cte_name
                for dependency in dependencies
                for cte_name in _resolve_dependencies(dependency)
            ]
            + [name]
        )
    )


def build_sql(name: str) -> str:
    """Build a self-contained DuckDB query that computes ``name`` from the input tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_load_statements()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
