"""Reference queries in DuckDB SQL that define the expected output of some of the Spark plans."""

from importlib import resources


def load_sql_definition(name: str) -> str:
    """Read the query in ``sql/<name>.sql``, which expects a view named after each input table."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
