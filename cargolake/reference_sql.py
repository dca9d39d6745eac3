"""Reference SQL (DuckDB dialect) stating what the registered jobs return, used to test them.

Each ``plans/sql/<query>.sql`` file holds the body of one query: optional extra
common table expressions (each line block starting with ``,``) followed by the
final statement on a line starting with ``SELECT``. Bodies read the typed
current state of the source tables from ``current_tables.sql``, which derives
it from the retained change topics (registered as views under their own names).
A line ``--@with <query> AS <name>`` makes another query's result available as
the common table expression ``<name>``; report bodies use it to read their
detail table. Files whose first statement starts with ``WITH`` or ``SELECT ...
FROM`` a raw topic only can set ``--@standalone`` to skip the prefix.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"
PREFIX = "current_tables"
_WITH = re.compile(r"^--@with (\w+) AS (\w+)\s*$", re.M)


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _split(body: str) -> tuple[str, str]:
    """(extra common table expressions, final statement) of a body."""
    lines = body.rstrip().splitlines()
    last = min(i for i, line in enumerate(lines) if line.startswith("SELECT"))
    return "\n".join(lines[:last]), "\n".join(lines[last:])


def _included(name: str, done: set[str]) -> list[str]:
    """Common table expressions that make ``name``'s includes available, depth first, each once."""
    parts: list[str] = []
    for included, alias in _WITH.findall(_read(name)):
        if alias in done:
            continue
        parts += _included(included, done)
        ctes, final = _split(_read(included))
        parts += [ctes, f", {alias} AS (\n{final}\n)"]
        done.add(alias)
    return parts


def reference_sql(name: str) -> str:
    """Complete DuckDB SQL of one query."""
    body = _read(name)
    if "--@standalone" in body:
        return body
    parts = [(SQL_DIR / f"{PREFIX}.sql").read_text().rstrip().rstrip(",")]
    parts += _included(name, set())
    ctes, final = _split(body)
    parts += [ctes, final]
    return "\n".join(p for p in parts if p.strip())


def reference_queries() -> dict[str, str]:
    """Query name -> complete DuckDB SQL, for every query that has a reference body."""
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem != PREFIX}
