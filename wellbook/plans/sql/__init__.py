"""Independent DuckDB reference queries for each job, run against the registry's tables.

``<job>.sql`` defines the expected result that tests compare a job against; jobs never run this SQL.
Files can reference one another and the files in ``shared/``:

* ``-- uses: a, b as c`` includes other files as CTEs. The first definition of a name takes
  precedence, so a file can override ``raw_rows`` before including ``facts``.
* ``QUERY(a)`` inlines another file as a subquery with its own CTEs.
"""

from __future__ import annotations

import re
from importlib.resources import files

# Macros available to the SQL files. Their arguments must not contain parentheses or commas.
_SQL_MACROS = {
    # DuckDB upper-cases one character at a time, whereas Unicode's full mapping expands the ß.
    r"CLEAN\(([^()]+)\)": r"coalesce(upper(replace(STRIP(\1), 'ß', 'SS')), 'NAN')",
    r"STRIP\(([^()]+)\)": r"regexp_replace(\1, '^[SPACES]+|[SPACES]+$', '', 'g')",
    r"FINITE\(([^()]+)\)": r"CASE WHEN isfinite(\1) THEN \1 END",
    r"ROUND_TENTH\(([^()]+)\)": r"round_even(round(\1 * 1e7) / 1e6, 0) / 10",
    r"MONTH_START\(([^()]+)\)": r"make_date((\1) // 12, (\1) % 12 + 1, 1)",
    r"SPACES": r"\\t-\\r\\x{85}\\p{Z}",
}


def list_job_names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    names = (entry.name for entry in files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def load_job_sql(job: str) -> str:
    """Load a job's SQL as one self-contained query."""
    return expand_sql(_read(job))


def expand_sql(sql: str) -> str:
    """Expand subquery references, ``uses`` directives and macros into one self-contained query."""
    body = re.sub(r"QUERY\((\w+)\)", lambda match: f"({load_job_sql(match[1])})", sql)
    ctes: dict[str, str] = {}
    _collect_dependencies(body, ctes)
    cte_clause = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    query = f"WITH {cte_clause}\nSELECT * FROM (\n{body})" if cte_clause else body
    for pattern, expansion in _SQL_MACROS.items():
        query = re.sub(pattern, expansion, query)
    return query


def _read(name: str) -> str:
    path = files(__name__) / f"{name}.sql"
    return (
        path if path.is_file() else files(__name__) / "shared" / path.name
    ).read_text("utf-8")


def _collect_dependencies(sql: str, ctes: dict[str, str]) -> None:
    """Recursively add a query's dependencies to ``ctes`` in topological order."""
    header = re.match(r"(?:--.*\n)*", sql)[0]
    for directive in re.findall(r"-- uses: (.+)", header):
        for dependency in directive.split(", "):
            name, _, alias = dependency.partition(" as ")
            if (alias or name) not in ctes:
                cte_sql = _read(name)
                _collect_dependencies(cte_sql, ctes)
                ctes[alias or name] = cte_sql
