"""DuckDB statements of what the jobs compute, kept as ``.sql`` files beside the operators.

Each file is named after the job whose result it states and reads the tables as views named
``user_changes``, ``user_history`` and ``person_records``. They serve as an independent
check of the Spark jobs on small tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"


def statements() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
