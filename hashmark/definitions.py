"""Reference SQL definitions of the query results.

Each package keeps them in its ``sql`` folder, one file per result, written in DuckDB's dialect against views
of the feeds. They are deliberately not optimized for scale: they document the results, and the tests compare
Spark's output against them. A file declares its dependencies with a ``-- uses: first, second`` line.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether ``name`` has a SQL definition. Approximate results and model outputs have none."""
    return name in _find_sql_files()


def get_definition(name: str) -> str:
    """Return the self-contained SQL statement for the result called ``name``."""
    return expand_dependencies(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_dependencies(statement: str) -> str:
    """Prepend the dependencies of ``statement`` as common table expressions."""
    dependencies = _resolve_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _resolve_dependencies(statement: str) -> dict[str, str]:
    """Return a statement's transitive dependencies as a name-to-SQL mapping, in topological order."""
    dependencies: dict[str, str] = {}
    for line in statement.splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for name in line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split():
                sql = _find_sql_files()[name].read_text(encoding="utf-8")
                dependencies |= _resolve_dependencies(sql) | {name: sql}
    return dependencies
