"""Runnable queries: each function takes ``(spark, root)``, where ``root`` is the
folder holding the stored tables, and returns the query's DataFrame."""

from importlib import resources


def reference_sql() -> dict[str, str]:
    """SQL that states a query's result independently of its DataFrame code.

    Each file under ``plans/sql`` is named after the query it describes and
    runs on DuckDB over the stored tables registered as views under their
    own names, with the query's default parameters written in.
    """
    folder = resources.files(__package__).joinpath("sql")
    return {p.name.removesuffix(".sql"): p.read_text(encoding="utf-8")
            for p in folder.iterdir() if p.name.endswith(".sql")}
