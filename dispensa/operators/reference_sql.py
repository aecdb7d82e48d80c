"""Reference SQL for DuckDB, one file per query beside this module, over the feed's tables.

Each `sql/<query>.sql` holds the query-specific part: optional extra CTEs
(`name AS (...), ...`) then the final SELECT.  Queries over the long fact are
prefixed with `sql/sales_long_ctes.sql`, which cleans the daily lines and melts them
the way the Spark jobs do.  Tests run these against the same Parquet tables and
compare with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def compose(query: str, prefix: str = "sales_long_ctes") -> str:
    """Full SQL text of `query` with the shared CTEs in front."""
    return compose_text(_read(query), prefix)


def compose_text(body: str, prefix: str = "sales_long_ctes") -> str:
    """Full SQL text of a query body (extra CTEs, then SELECT) with the shared CTEs in front."""
    body = _strip_comments(body)
    ctes = _strip_comments(_read(prefix))
    joiner = " " if body.upper().startswith("SELECT") else ",\n"
    return f"WITH {ctes}{joiner}{body}"


def oracle_queries() -> dict[str, str]:
    """Every query that has a reference SQL file, by query name."""
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.stem.endswith("_ctes"):
            continue
        out[path.stem] = compose(path.stem)
    return out
