"""DuckDB reference queries for each plan's expected result, used to validate the Spark code."""

from importlib import resources
from importlib.resources.abc import Traversable


def with_shared_relations(query: str) -> str:
    """Build a complete statement by prepending ``sql/shared_relations.sql`` to ``query``."""
    return f"{_read('shared_relations')}\nSELECT * FROM (\n{query}\n)"


def load_sql_definition(name: str) -> str:
    """Load the statement for ``sql/<name>.sql``. It expects a view named after each input table."""
    return with_shared_relations(_read(name))


def has_sql_definition(name: str) -> bool:
    """Return whether the plan has a reference query. Estimates and models are tested separately."""
    return _get_sql_file(name).is_file()


def _get_sql_file(name: str) -> Traversable:
    return resources.files(__package__) / "sql" / f"{name}.sql"


def _read(name: str) -> str:
    return _get_sql_file(name).read_text(encoding="utf-8")
