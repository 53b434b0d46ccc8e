"""DuckDB reference SQL that the tests compare the Spark query results against.

The statements live in the `sql` directory next to each package's queries. They favor clarity over
performance: unlike the Spark code, they freely use unbounded windows and all-pairs joins.
A first-line directive `-- uses: a, b` exposes statements `a` and `b` as CTEs with those names.
"""

from pathlib import Path

PACKAGE_DIR = Path(__file__).parent
USES_DIRECTIVE = "-- uses:"


def list_statement_names() -> set[str]:
    """Return the names of all statements, including those used only as dependencies."""
    return {path.stem for path in PACKAGE_DIR.glob("*/sql/*.sql")}


def build_equivalent_sql(name: str) -> str:
    """Build the named statement with its dependencies as CTEs; expects a view for each input."""
    statements = _resolve_dependencies(name)
    ctes = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    (path,) = PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    statements: dict[str, str] = {}
    if sql.startswith(USES_DIRECTIVE):
        for dependency in sql.splitlines()[0].removeprefix(USES_DIRECTIVE).split(","):
            statements |= _resolve_dependencies(dependency.strip())
    return statements | {name: sql}
