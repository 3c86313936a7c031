"""Reference SQL for validating query results against a second engine.

Each package stores the statements for its queries in its `sql` directory. They run in DuckDB
against the raw tables and favour simplicity over scalability.
"""

from importlib.resources import files


def load_sql_statement(package: str, name: str) -> str:
    """Load the named SQL statement from a package and prepend the shared definitions."""
    shared_sql = files("landfall").joinpath("star.sql").read_text(encoding="utf-8")
    query_sql = (
        files(package)
        .joinpath("sql")
        .joinpath(f"{name}.sql")
        .read_text(encoding="utf-8")
    )
    return f"{shared_sql}SELECT * FROM (\n{query_sql})"
