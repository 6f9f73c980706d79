"""Reference SQL implementations of the jobs, which the tests run on DuckDB to cross-check the results.

Each statement is named after its job and lives in the ``sql`` directory of that job's package. A directive such as
``-- uses: order_screening`` lets a statement query the results of other statements as tables.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def statement_files() -> dict[str, Path]:
    """Return the path of every SQL file, keyed by statement name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_statement(name: str) -> str:
    """Load the named statement with its dependencies inlined, so it references only the source tables."""
    return inline_dependencies(_text(name))


def inline_dependencies(sql: str) -> str:
    """Prepend a statement's transitive dependencies as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_text(name)})"
        for name in dict.fromkeys(_resolve_dependencies(sql))
    )
    query = f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
    return "\n".join(
        line for line in query.splitlines() if not line.startswith(_USES_DIRECTIVE)
    )


def _text(name: str) -> str:
    return statement_files()[name].read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> list[str]:
    directives = (
        line.removeprefix(_USES_DIRECTIVE)
        for line in sql.splitlines()
        if line.startswith(_USES_DIRECTIVE)
    )
    names = (name.strip() for directive in directives for name in directive.split(","))
    return [
        dependency
        for name in names
        for dependency in (*_resolve_dependencies(_text(name)), name)
    ]
