"""Reference SQL for the jobs, used to test them with an independent engine.

Each ``sql/<name>.sql`` file holds one SELECT over the input tables and,
after a ``-- requires:`` header, over other named reference queries. The
composer inlines those as common table expressions, so every reference
query is a single statement over the nine input tables.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
_REQUIRES = re.compile(r"^--\s*requires:\s*(.*)$", re.MULTILINE)


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def _requires(text: str) -> list[str]:
    m = _REQUIRES.search(text)
    return [r.strip() for r in m.group(1).split(",") if r.strip()] if m else []


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The complete reference query ``name``, dependencies inlined."""
    order: list[str] = []

    def visit(n: str, path: tuple[str, ...]) -> None:
        if n in order:
            return
        if n in path:
            raise ValueError(f"cycle in reference SQL: {' -> '.join(path + (n,))}")
        for dep in _requires(_read(n)):
            visit(dep, path + (n,))
        order.append(n)

    visit(name, ())
    bodies = {n: _REQUIRES.sub("", _read(n)).strip().rstrip(";") for n in order}
    if len(order) == 1:
        return bodies[name]
    ctes = ",\n".join(f"{n} AS (\n{bodies[n]}\n)" for n in order[:-1])
    return f"WITH RECURSIVE {ctes}\nSELECT * FROM (\n{bodies[name]}\n) AS result"
