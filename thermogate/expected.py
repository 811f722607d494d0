"""Reference queries that compute each job's expected result from the input tables in DuckDB SQL.

Each ``sql/<name>.sql`` next to the jobs contains one independently written SELECT that favours clarity
over scale. It can reference other queries as tables by declaring them in a ``-- uses: first, second`` line.
"""

import re
from importlib import resources

_PACKAGES = ("thermogate.plans", "thermogate.streaming")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _find_statement(name: str) -> str | None:
    for package in _PACKAGES:
        file = resources.files(package) / "sql" / f"{name}.sql"
        if file.is_file():
            return file.read_text(encoding="utf-8")
    return None


def _collect_dependencies(name: str, statements: dict[str, str]) -> None:
    statement = _find_statement(name)
    for line in _USES_PATTERN.findall(statement):
        for dependency in line.split(", "):
            if dependency not in statements:
                _collect_dependencies(dependency, statements)
    statements[name] = statement


def expected_sql(name: str) -> str | None:
    """Return the named query with its dependencies as CTEs, or None if it does not exist."""
    if _find_statement(name) is None:
        return None
    statements: dict[str, str] = {}
    _collect_dependencies(name, statements)
    ctes = ",\n".join(
        f"{table} AS (\n{statement})" for table, statement in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
