"""DuckDB reference SQL for jobs whose result SQL can state exactly, one
file per job, over views named like the input tables."""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
