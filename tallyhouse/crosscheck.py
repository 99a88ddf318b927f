"""Reference DuckDB SQL for cross-checking job results against a second engine.

Each package stores its queries in `sql/`, named for what they compute. They are written for clarity,
not speed, and expect the export's tables as views. Surrogate keys are omitted. In a query,
`${name}` expands to another query as a subquery, and `${runs CLOCK, CLOCK}` to the common table
expressions for consecutive loads at those timestamps. The German sharp s (U+00DF) is replaced before
names are upper-cased because DuckDB, unlike Spark and Unicode, doesn't convert it to SS.
"""

from __future__ import annotations

import re
from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_PLACEHOLDER = re.compile(r"\$\{(\w+) ?([^}]*)\}")


def has_sql(name: str) -> bool:
    return name in _SQL_FILES


def render_sql(name: str) -> str:
    """Return the named query with its placeholders expanded recursively."""
    return _PLACEHOLDER.sub(
        _expand_placeholder, _SQL_FILES[name].read_text(encoding="utf-8")
    )


def _expand_placeholder(placeholder: re.Match) -> str:
    name, clocks = placeholder.groups()
    if name != "runs":
        return f"(\n{render_sql(name)})"
    run_ctes = (
        _render_run_sql(run_number, clock)
        for run_number, clock in enumerate(clocks.split(", "), start=1)
    )
    return ",\n".join([render_sql("empty_warehouse"), *run_ctes])


def _render_run_sql(run_number: int, clock: str) -> str:
    return Template(render_sql("one_run")).substitute(
        n=run_number, p=run_number - 1, clock=f"TIMESTAMP '{clock}'"
    )
