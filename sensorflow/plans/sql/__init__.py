"""Reference SQL (DuckDB dialect) for the named jobs, one ``.sql`` file per job.

Each file is an independent, row-by-row formulation of what the job returns,
over tables registered as views under their own names.  Files that start with
``-- uses: readings`` read the typed feed through the shared ``readings``
query in ``readings.sql``; the loader prepends it as a common table expression.
A job's name in braces stands for the query of that job.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)
_JOB = re.compile(r"\(\{(\w+)\}\)")
_USES = re.compile(r"^--\s*uses:\s*readings\s*$", re.MULTILINE)


def _read(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    """Names of jobs that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(_HERE)
                  if f.endswith(".sql") and f != "readings.sql")


def reference_sql(name: str) -> str:
    """Complete DuckDB query for job ``name``."""
    return expand_shared(_JOB.sub(lambda job: f"({reference_sql(job[1])})", _read(name)))


def expand_shared(body: str) -> str:
    """Complete a query text that starts with ``-- uses: readings``; others pass unchanged."""
    if not _USES.search(body):
        return body
    body = _USES.sub("", body).strip()
    lines = body.splitlines()
    comments = []
    while lines and lines[0].lstrip().startswith("--"):
        comments.append(lines.pop(0))
    body = "\n".join(lines).strip()
    shared = "\n".join(comments + [f"readings AS (\n{_read('readings').strip()}\n)"])
    head = body[:14].upper()
    if head.startswith("WITH RECURSIVE"):
        return f"WITH RECURSIVE\n{shared},\n{body[14:].lstrip()}"
    if head.startswith("WITH"):
        return f"WITH\n{shared},\n{body[4:].lstrip()}"
    return f"WITH\n{shared}\n{body}"
