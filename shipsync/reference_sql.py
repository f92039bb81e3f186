"""Reference SQL (DuckDB dialect) stating what a job returns, for testing the Spark jobs.

Each ``<job>.sql`` file lives beside the job's code in ``shipsync/plans``. A
first line ``-- with: a, b`` makes other reference queries available as named
CTEs, so a stage's SQL can build on the stages it reads. A name followed by a
date, as in ``stg_orders@2026-11-30``, is that query for the closed business day;
its CTE has the same name and is quoted.
"""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans"
#: How the files write the start of the load window of their own business date.
WINDOW_START = "TIMESTAMP '2026-11-21 00:00:00'"
LOOKBACK = timedelta(days=10)


def for_closed_day(sql: str, as_of: date) -> str:
    """The query for another business date, with only the facts loaded before that day ended."""
    return sql.replace(
        WINDOW_START, f"TIMESTAMP '{as_of - LOOKBACK} 00:00:00' AND fs_etl_load_date < TIMESTAMP '{as_of + timedelta(days=1)} 00:00:00'"
    )


def _dependencies(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- with:"):
        return [d.strip() for d in first[len("-- with:"):].split(",") if d.strip()]
    return []


def _ordered(name: str, sources: dict[str, str], seen: list[str]) -> list[str]:
    for dep in _dependencies(sources[name]):
        if "@" in dep:
            seen.extend([dep] if dep not in seen else [])
        elif dep not in seen:
            _ordered(dep, sources, seen)
    if name not in seen:
        seen.append(name)
    return seen


def compose(name: str, sources: dict[str, str]) -> str:
    """The query `name` with every query it depends on prepended as a CTE."""
    order = _ordered(name, sources, [])
    deps = order[:-1]
    body = sources[name]
    if not deps:
        return body

    def text(dep: str) -> str:
        query, _, day = dep.partition("@")
        return for_closed_day(compose(query, sources), date.fromisoformat(day)) if day else sources[dep]

    ctes = ",\n".join(f'"{d}" AS (\n{text(d)}\n)' for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def load_sources(directory: Path = SQL_DIR) -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(directory.glob("*.sql"))}


# Reference queries that only serve as building blocks of others.
HELPERS = {"legacy_tag_candidates", "eligible_orders", "dim_billto", "dim_shipto", "dim_job"}


def reference_queries(*directories: Path) -> dict[str, str]:
    """Composed reference SQL of every job in the given folders (default: the library's).

    Names starting with ``stand_in_`` or listed in HELPERS only feed other queries.
    """
    sources: dict[str, str] = {}
    for d in directories or (SQL_DIR,):
        sources.update(load_sources(d))
    return {
        name: compose(name, sources)
        for name in sources
        if name not in HELPERS and not name.startswith("stand_in_")
    }
