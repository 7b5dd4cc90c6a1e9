"""Reference SQL definitions of the job results.

A job with an exactly defined result has a ``.sql`` file of the same name next to its module. The
query is written for DuckDB over the input tables, for clarity rather than scale, and the
tests compare each job's output against it.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_sql_definition(job: Callable) -> str | None:
    """Return the reference SQL for ``job``, or None if its result has no SQL definition."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
