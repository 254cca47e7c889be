"""Reference SQL for the jobs whose result plain SQL can state.

Each ``<job>.sql`` file beside this module states, in DuckDB's dialect over
the project's tables registered as views under their own names, what the
job of the same name returns. Tests run the SQL with DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> reference SQL text."""
    out = {}
    for item in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return out
