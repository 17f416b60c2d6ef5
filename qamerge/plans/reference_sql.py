"""Reference SQL for the jobs whose result can be stated as one query.

Each ``sql/<name>.sql`` file states what a job returns, written for an
embedded SQL engine over the raw tables registered as views under their
table names.  They are test oracles: the tests run them beside the Spark jobs
and compare the rows.  A file whose first statement begins with ``,`` extends
the shared prefix that picks the current row of every post and user; a file
that begins with ``SELECT`` reads the views ``posts`` and ``users`` of that
prefix directly; a file that begins with ``WITH`` stands alone.
"""

from __future__ import annotations

from importlib import resources

PREFIX = "_current_posts_users"


def _read(name: str) -> str:
    return resources.files("qamerge.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    body = _read(name)
    first = next((ln for ln in body.splitlines() if ln.strip() and not ln.lstrip().startswith("--")), "")
    if first.lstrip().startswith(",") or first.lstrip().upper().startswith("SELECT"):
        return _read(PREFIX) + body
    return body


def available() -> list[str]:
    folder = resources.files("qamerge.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))
