"""Reference SQL for the jobs whose results SQL can state exactly.

Each ``<job>.sql`` file beside a job's code is a DuckDB query over the input
tables registered as views under their own names.  Files whose name starts
with an underscore hold shared intermediate results, not jobs.  A file may start with a
line ``-- uses: other_job, ...``: the named queries are then defined as
common table expressions ahead of it, so the file can read them as tables.
"""

from __future__ import annotations

import re
from importlib import resources

_PACKAGES = ("clientscope.plans.bank", "clientscope.plans.telecom", "clientscope.plans.retail", "clientscope.plans.web")
_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)


def _find(name: str) -> str:
    for package in _PACKAGES:
        path = resources.files(package).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text(encoding="utf-8")
    raise KeyError(f"no reference SQL named {name}")


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def reference_sql(name: str) -> str:
    """The full DuckDB query of job ``name``, dependencies inlined."""
    text = _find(name)
    deps = [d.strip() for m in _USES.findall(text) for d in m.split(",") if d.strip()]
    body = _strip_comments(text).rstrip(";")
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{reference_sql(d)}\n)" for d in deps)
    if re.match(r"(?is)^with\s", body):
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    """Names of all jobs that have reference SQL."""
    names = []
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql") and not entry.name.startswith("_"):
                names.append(entry.name[: -len(".sql")])
    return sorted(names)
