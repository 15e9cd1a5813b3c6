"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<job>.sql`` file reads the raw tables as views named after the
tables and computes the same rows as the job of that name, by a
straightforward single-machine formulation. Tests run both and compare.

A file whose first line is ``-- uses: a, b`` reads the rows of the jobs
``a`` and ``b`` under those names; the loader puts their SQL in front as
common table expressions, so every returned string stands alone.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
USES = "-- uses:"


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if not first.startswith(USES):
        return []
    return [n.strip() for n in first[len(USES):].split(",") if n.strip()]


def _expand(name: str, raw: dict[str, str], done: dict[str, str]) -> str:
    if name in done:
        return done[name]
    deps: list[str] = []

    def visit(n: str) -> None:
        for d in _uses(raw[n]):
            visit(d)
            if d not in deps:
                deps.append(d)

    visit(name)
    text = raw[name]
    if deps:
        ctes = ",\n".join(f"{d} AS (\n{raw[d]}\n)" for d in deps)
        text = f"WITH {ctes}\nSELECT * FROM (\n{text}\n)"
    done[name] = text
    return text


def reference_sql() -> dict[str, str]:
    raw = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    done: dict[str, str] = {}
    return {name: _expand(name, raw, done) for name in raw}
