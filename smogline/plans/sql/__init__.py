"""DuckDB reference queries for the plans, written for clarity rather than scale.

Each query reads the dataset's tables by name, and may use the shared definitions in `_terms.sql`.
"""

from importlib.resources import files


def statement(name: str) -> str:
    """Return the query in `<name>.sql` with the shared definitions prepended."""
    shared_sql, query = (
        files(__name__).joinpath(f"{stem}.sql").read_text(encoding="utf-8")
        for stem in ("_terms", name)
    )
    return f"{shared_sql}SELECT * FROM (\n{query})"


def names() -> list[str]:
    """Return the sorted names of the plans that have a reference query."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql")
        for name in filenames
        if name.endswith(".sql") and not name.startswith("_")
    )
