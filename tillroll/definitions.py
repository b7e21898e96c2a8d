"""DuckDB reference queries for the reports that have exact results.

Each query is stored next to its report's code, in ``<report name>.sql``. It reads the source
tables by name, and may use the shared CTEs in ``operators/common_rows.sql``. The tests compare
every report with its reference query.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_COMMON_CTES_PATH = _PACKAGE_DIR / "operators" / "common_rows.sql"


def with_common_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query."""
    return f"{_COMMON_CTES_PATH.read_text('utf-8')}SELECT * FROM (\n{query}\n)"


def list_sql_reports() -> list[str]:
    """Return the names of the reports that have a reference query."""
    return sorted(
        path.stem for path in _PACKAGE_DIR.glob("*/*.sql") if path != _COMMON_CTES_PATH
    )


def load_sql_definition(name: str) -> str:
    """Load the named report's reference query, including the shared CTEs."""
    (path,) = _PACKAGE_DIR.glob(f"*/{name}.sql")
    return with_common_ctes(path.read_text("utf-8"))
