"""Jobs: each ``*_job(spark, folder)`` reads the input tables under ``folder``
and returns one result DataFrame; the plain functions beside them take
DataFrames, so they compose and can be tested on rows built in memory.

Some jobs have reference SQL in a ``.sql`` file next to their code. It states
the same result in plain SQL over the raw tables (registered as views under
their table names) and is used by the test suite as an independent check.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(package: str, name: str) -> str:
    """The text of ``{name}.sql`` in ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()
