"""Reference SQL for the jobs whose result plain SQL can state.

Each ``.sql`` file beside the plans (``salesmart/plans/sql/<job>.sql``) is
DuckDB SQL over the raw tables registered as views under their names.  The
tests run it next to the Spark job and compare the results.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map job name to its reference SQL."""
    folder = resources.files("salesmart.plans") / "sql"
    out = {}
    if folder.is_dir():
        for entry in sorted(folder.iterdir(), key=lambda e: e.name):
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
