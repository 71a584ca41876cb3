"""SQL statements of what some jobs return, written for DuckDB over the same
tables (each registered as a view under its table name). Tests run them and
compare with the Spark jobs; they are not used by the jobs themselves."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name to SQL text, one ``<job>.sql`` file per job."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
