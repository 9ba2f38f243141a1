"""Load the DuckDB reference SQL that defines query results, stored next to the queries in the source tree."""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parents[1].rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a query has reference SQL. Estimates and model results cannot be expressed in SQL."""
    return name in _find_sql_files()


def load_sql(name: str) -> str:
    """Load the SQL statement ``name``, which runs against views named after the tables.

    A ``-- uses: a, b`` line declares other statements that the file reads as tables. These
    dependencies are prepended as common table expressions.
    """
    paths = _find_sql_files()
    cte_bodies: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = paths[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        cte_bodies.setdefault(cte_name, sql)

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in cte_bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
