"""Reference SQL: DuckDB statements of what each query returns, used as tests.

Each query's statement lives in ``<query>.sql`` beside the module that
computes it. A file may start with ``-- needs: a, b`` naming other statements
it reads as tables; :func:`reference_sql` inlines those as common table
expressions, in dependency order, so every result is one self-contained
statement over the source tables.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

ROOT = Path(__file__).resolve().parent.parent
NEEDS = "-- needs:"


@cache
def _files() -> dict[str, Path]:
    return {p.stem: p for p in ROOT.rglob("*.sql")}


def names() -> list[str]:
    """Every statement name that has a reference SQL file."""
    return sorted(_files())


def _parse(name: str) -> tuple[list[str], str]:
    text = _files()[name].read_text()
    needs: list[str] = []
    body = []
    for line in text.splitlines():
        if line.startswith(NEEDS):
            needs += [n.strip() for n in line[len(NEEDS):].split(",") if n.strip()]
        else:
            body.append(line)
    return needs, "\n".join(body).strip().rstrip(";")


def reference_sql(name: str) -> str:
    """One DuckDB statement for ``name`` with every dependency inlined as a CTE."""
    order: list[str] = []

    def visit(n: str, path: tuple[str, ...]) -> None:
        if n in path:
            raise ValueError(f"cycle in reference SQL: {' -> '.join((*path, n))}")
        for dep in _parse(n)[0]:
            if dep not in order:
                visit(dep, (*path, n))
        if n not in order:
            order.append(n)

    visit(name, ())
    ctes = [f"{n} AS (\n{_parse(n)[1]}\n)" for n in order[:-1]]
    body = _parse(name)[1]
    return f"WITH {',\n'.join(ctes)}\n{body}" if ctes else body
