"""Reference SQL definitions of the jobs, written against the input tables.

A ``NAME.sql`` file next to a job defines its expected result in unoptimised DuckDB SQL. The tests
check each job against its definition. ``{{other}}`` expands to the contents of ``other.sql``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether ``name`` has a reference SQL definition."""
    return name in _files()


def get_sql_definition(name: str) -> str:
    """Return the SQL definition of ``name`` with all includes expanded."""
    sql = _files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: get_sql_definition(match[1]), sql)
