"""DuckDB reference SQL for the jobs whose result can be stated in SQL.

Each ``sql/<query>.sql`` computes what the Spark job of the same name
returns, over views named after the input tables. A first line
``-- @include <file>`` prepends shared definitions (macros and views).
Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath("sql", name).read_text()


def load(query: str) -> str:
    """Full SQL text for ``query`` with its includes expanded."""
    parts: list[str] = []
    seen: set[str] = set()

    def expand(fname: str) -> None:
        if fname in seen:
            return
        seen.add(fname)
        text = _read(fname)
        body = []
        for line in text.splitlines():
            if line.startswith("-- @include "):
                expand(line.split()[-1])
            else:
                body.append(line)
        parts.append("\n".join(body).strip())

    expand(f"{query}.sql")
    return "\n".join(parts)


def names() -> list[str]:
    files = resources.files(__package__).joinpath("sql").iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and not f.name.startswith("_"))


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
