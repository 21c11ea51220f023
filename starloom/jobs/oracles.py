"""DuckDB SQL stating the result of the jobs whose result plain SQL can state.

Each statement lives in its own file beside the jobs, named after the job, and reads the extracts as views named
after the tables. The tests compare every job that has one with what DuckDB computes from it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL over views named after the extracts."""
    return {path.stem: path.read_text() for path in sorted(SQL_DIR.glob("*.sql"))}
