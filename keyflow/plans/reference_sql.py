"""Reference SQL for the jobs, one ``.sql`` file per job in ``plans/sql``.

Each file states in plain SQL (DuckDB dialect, over views named after the
input tables) what its job returns. Tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def reference_queries() -> dict[str, str]:
    """Job name -> reference SQL text."""
    folder = resources.files("keyflow.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
