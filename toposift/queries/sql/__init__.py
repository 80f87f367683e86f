"""Reference implementations of the queries in plain DuckDB SQL.

The statements favour clarity and correctness over performance, using window functions and cross
joins freely. They expect each raw table to be registered as a view of the same name. The tests
compare the Spark query results against them.
"""

from importlib.resources import files

_SHARED = "shared_tables"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def list_queries() -> list[str]:
    """List the queries that have a reference SQL statement."""
    names = [
        entry.name for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    ]
    return sorted({name.removesuffix(".sql") for name in names} - {_SHARED})


def prepend_shared_tables(query: str) -> str:
    """Prepend the shared derived table definitions to a query to form a complete statement."""
    return f"{_read_sql_file(_SHARED)}\nSELECT * FROM (\n{query}\n)"


def build_statement(name: str) -> str:
    return prepend_shared_tables(_read_sql_file(name))
