"""Reference SQL implementations of the jobs, using the default settings.

Each query is stored in ``<job>.sql`` next to the job's code. They are written for DuckDB with range
joins and row numbers, favouring clarity over scalability. Tests compare the Spark jobs against them.
A query declares its dependencies with a line such as ``-- uses: first, second``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def has_plain_sql(job: str) -> bool:
    """Return whether the job has a reference query. Estimates and models cannot be expressed in SQL."""
    return job in _SQL_FILES


def plain_sql(job: str) -> str:
    """Build the job's reference query over the source tables, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(name: str) -> None:
        sql = _SQL_FILES[name].read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                if dependency not in ctes:
                    add_cte(dependency)
        ctes[name] = sql

    add_cte(job)
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM {job}"
