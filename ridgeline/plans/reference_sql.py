"""Reference SQL for the jobs, used to test them against an independent engine.

Each ``<name>.sql`` file beside the job's module states, in plain SQL over the
raw tables (DuckDB dialect), what the job of that name returns. A file may
read other jobs by name; :func:`statement` inlines them as common table
expressions so the result is one self-contained query.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

# Jobs without reference SQL whose results other statements read. They are
# tested on rows worked out by hand; register their stored results as tables.
STORED = ("silver_products",)

PACKAGE_DIR = Path(__file__).resolve().parent.parent


@cache
def _files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(PACKAGE_DIR.rglob("*.sql"))}


@cache
def available() -> tuple[str, ...]:
    """Names of the jobs that have reference SQL."""
    return tuple(sorted(_files()))


@cache
def _body(name: str) -> str:
    text = _files()[name].read_text()
    lines = [line for line in text.splitlines() if not line.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _dependencies(name: str) -> list[str]:
    body = _body(name)
    return [
        other
        for other in available()
        if other != name and re.search(rf"(?<![\w.]){re.escape(other)}(?!\w)", body)
    ]


def self_contained(name: str) -> bool:
    """Whether the statement of job ``name`` reads raw tables only."""
    return not any(re.search(rf"(?<![\w.]){table}(?!\w)", statement(name)) for table in STORED)


def statement(name: str) -> str:
    """One SQL statement for job ``name`` over raw and stored tables."""
    order: list[str] = []

    def visit(node: str, path: tuple[str, ...]) -> None:
        if node in order:
            return
        if node in path:
            raise ValueError(f"cyclic reference SQL: {' -> '.join(path + (node,))}")
        for dep in _dependencies(node):
            visit(dep, path + (node,))
        order.append(node)

    visit(name, ())
    ctes = [f"{dep} AS (\n{_body(dep)}\n)" for dep in order[:-1]]
    if not ctes:
        return _body(name)
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{_body(name)}\n) AS result"
