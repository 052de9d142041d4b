"""End-to-end jobs over a folder of Parquet tables.

Each job takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected. Reference SQL for a job, where its result
can be stated in SQL, sits beside the job as ``<job>.sql`` and is loaded with
``reference_sql``.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text stored beside the jobs as ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of every job that has reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
