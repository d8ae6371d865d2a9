"""Reference queries that compute a job's expected output in plain DuckDB SQL, without regard to scale.

Each query is stored next to its job's module as `<job name>.sql`. The tests compare its result with the job's.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def get_reference_sql(job: Callable) -> str | None:
    """Return a job's reference SQL, or None if it has none."""
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
