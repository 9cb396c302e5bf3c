"""Reference SQL queries for validating job output with DuckDB.

Each package keeps its queries in its ``sql`` folder. They read the operational tables as views of
the same names and share the CTEs in ``plans/sql/star_schema.sql``. The jobs never run them.
"""

from importlib.resources import files


def _read(package: str, name: str) -> str:
    return (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def with_star_schema_ctes(sql: str) -> str:
    """Prepend the shared star schema CTEs to make a query self-contained."""
    return f"{_read('starmart.plans', 'star_schema')}SELECT * FROM (\n{sql}\n)"


def load_sql_spec(package: str, name: str) -> str:
    """Load a query from a package's ``sql`` folder and prepend the shared CTEs."""
    return with_star_schema_ctes(_read(package, name))
