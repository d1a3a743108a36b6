"""Jobs over a folder of tables, and the SQL each job can be checked against.

``result_sql(name)`` returns the DuckDB SQL (over views named like the tables) that
states what the job of that name returns, where such SQL exists.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str:
    """The SQL text stored beside the jobs as ``sql/<name>.sql``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def result_sql_names() -> list[str]:
    """Names of all jobs that have result SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
