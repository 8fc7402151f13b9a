"""Plain-SQL statements of what several jobs return, kept beside the jobs.

Each ``sql/<name>.sql`` file states a job's result over tables registered
under their own names (``daily_metrics``, ``property_sales``, ...).  The
statements are written in portable SQL and serve as independent checks of the
DataFrame plans; the jobs themselves never run them.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str:
    """The SQL text stating what job ``name`` returns."""
    return resources.files("rowcraft.plans").joinpath("sql", f"{name}.sql").read_text()


def result_sql_names() -> list[str]:
    """Names of all jobs that have a SQL statement."""
    folder = resources.files("rowcraft.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
