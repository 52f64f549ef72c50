"""Reference SQL for validating job outputs against an independent engine.

Each statement lives in a ``sql`` folder next to its job, uses DuckDB's dialect, and assumes the default
parameters. A statement can reference the raw tables and other statements by name.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def statements() -> dict[str, str]:
    """Return the SQL of every statement, keyed by name."""
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in Path(__file__).parent.glob("*/sql/*.sql")
    }


def build_query(name: str) -> str:
    """Build a self-contained query with the statement and its transitive dependencies as CTEs."""
    sql_by_name = statements()
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = [
            table
            for table in _TABLE_NAME_PATTERN.findall(sql_by_name[current])
            if table in sql_by_name
        ]
        pending += [
            table for table in dependencies[current] if table not in dependencies
        ]
    ctes = (
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
