"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``sql/<name>.sql`` file computes query ``name`` straight from the base
tables, registered as views under their table names.  The tests run both
and compare.  Files starting with '_' are shared fragments; ``{{name}}``
inlines a fragment or another statement.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_REF = re.compile(r"\{\{(\w+)\}\}")


def _expand(text: str, seen: tuple[str, ...] = ()) -> str:
    def repl(m: re.Match) -> str:
        name = m.group(1)
        if name in seen:
            raise ValueError(f"circular SQL include {name}")
        body = (SQL_DIR / f"{name}.sql").read_text()
        body = "\n".join(line for line in body.splitlines() if not line.startswith("-- fragment"))
        if not name.startswith("_"):
            body = body.replace("WITH RECURSIVE ", "WITH ", 1)
        return _expand(body.strip(), seen + (name,))
    return _REF.sub(repl, text)


def reference_sql() -> dict[str, str]:
    """Query name -> runnable DuckDB SQL."""
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.stem.startswith("_"):
            continue
        out[path.stem] = _expand(path.read_text().strip())
    return out
