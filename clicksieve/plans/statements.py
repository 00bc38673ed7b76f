"""Reference DuckDB SQL that defines each query's expected result. Not tuned for speed or scale."""

from __future__ import annotations

from pathlib import Path

_STATEMENTS_DIR = Path(__file__).parent


def list_statement_names() -> list[str]:
    """Return the names of the queries that have a reference SQL statement."""
    return sorted(path.stem for path in _STATEMENTS_DIR.glob("*/*.sql"))


def load_statement(name: str) -> str:
    """Return a query's SQL as a self-contained SELECT over views named after the input tables."""
    (path,) = _STATEMENTS_DIR.glob(f"*/{name}.sql")
    shared_sql = (_STATEMENTS_DIR / "shared_tables.sql").read_text(encoding="utf-8")
    return f"{shared_sql}\nSELECT * FROM (\n{path.read_text(encoding='utf-8')})"
