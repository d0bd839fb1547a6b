"""Reference SQL for DuckDB, one ``.sql`` file per job beside its code.

Each file states what a job returns over the input tables registered as views
under their own names; tests run it in DuckDB and compare with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDERS = [Path(__file__).parent / folder for folder in ("operators", "plans", "streaming")]


def reference_sql() -> dict[str, str]:
    """Job name to DuckDB SQL, for every job that has a reference statement."""
    found: dict[str, str] = {}
    for folder in SQL_FOLDERS:
        for path in sorted(folder.glob("*.sql")):
            found[path.stem] = path.read_text()
    return found
