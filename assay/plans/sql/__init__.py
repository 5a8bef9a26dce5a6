"""Reference SQL (DuckDB dialect) stating what each report returns, used to test the Spark jobs.

Each ``<report>.sql`` reads the raw tables as views under their own names. A first line
``-- uses: a, b`` makes other reports' SQL available as common table expressions, so a
report over prepared orders can select from ``prepare_orders``.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

_DIR = Path(__file__).parent


def _text(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")


def _uses(sql: str) -> list[str]:
    first = sql.splitlines()[0] if sql else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def _deps(name: str, seen: list[str]) -> list[str]:
    for dep in _uses(_text(name)):
        if dep not in seen:
            _deps(dep, seen)
            seen.append(dep)
    return seen


def compose(name: str) -> str:
    """The report's SQL with the SQL of the reports it uses bound as CTEs."""
    deps = _deps(name, [])
    body = _text(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


@lru_cache(maxsize=1)
def reference_sql() -> dict[str, str]:
    """Every report with reference SQL, name -> composed DuckDB query."""
    return {p.stem: compose(p.stem) for p in sorted(_DIR.glob("*.sql"))}
