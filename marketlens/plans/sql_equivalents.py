"""Plain-SQL statements of what some jobs return, kept beside the jobs as ``<job>.sql``.

Each file restates a job's result in portable SQL over the landed tables
(registered as views under their table names), so the DataFrame plan can be
checked against an independent formulation by any SQL engine. Tables that
several statements build on are defined once, in ``shared_tables.sql``.
"""

from __future__ import annotations

import os
import re

HERE = os.path.dirname(__file__)
SHARED = "shared_tables.sql"


def _read(name: str) -> str:
    with open(os.path.join(HERE, name), encoding="utf-8") as f:
        return f.read()


def _named_in(sql: str, name: str) -> bool:
    return re.search(rf"\b{name}\b", sql) is not None


def with_shared_tables(sql: str, shared: dict[str, str]) -> str:
    """``sql`` headed by the shared definitions it uses, directly or through each other."""
    used, text = [], sql
    for name in reversed(shared):  # a definition only uses earlier ones
        if _named_in(text, name) and not re.search(rf"\b{name} AS \(", sql):
            used.insert(0, f"{name} AS (\n{shared[name]}\n)")
            text += shared[name]
    if not used:
        return sql
    own = re.match(r"((?:--[^\n]*\n)*)(WITH\s)?", sql)
    return f"{own[1]}WITH " + ",\n".join(used) + (",\n" if own[2] else "\n") + sql[own.end():]


def load_all() -> dict[str, str]:
    """Job name -> complete SQL text, for every ``.sql`` file next to the jobs."""
    shared = dict(re.findall(r"CREATE VIEW (\w+) AS\n(.*?);\n", _read(SHARED), re.DOTALL))
    return {name[:-4]: with_shared_tables(_read(name), shared)
            for name in sorted(os.listdir(HERE)) if name.endswith(".sql") and name != SHARED}
