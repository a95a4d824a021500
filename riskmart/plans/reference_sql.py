"""DuckDB reference SQL for the queries whose result can be stated exactly.

Each ``<query>.sql`` file in this folder computes the same table as the Spark query of that
name, over the landing tables registered as views under their own names.  The tests run both
and compare them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files(__package__)
    return {
        p.name[: -len(".sql")]: p.read_text(encoding="utf-8")
        for p in sorted(folder.iterdir(), key=lambda p: p.name)
        if p.name.endswith(".sql")
    }
