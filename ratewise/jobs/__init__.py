"""Ready-to-run jobs over a folder of landed tables.

Every job takes ``(spark, tables_dir, **parameters)`` and returns a
DataFrame; ``tables_dir`` holds ``rate_observations.parquet``,
``rate_series.parquet``, ``load_requests.parquet``, ``rate_payloads.parquet``
and ``stage_batches.parquet``.  Jobs that write (publish models, upsert,
stream) keep their output under a fresh folder below the session's
checkpoint folder and return what they wrote, read back.

Beside some jobs lies a ``<job>.sql`` file: the same result stated in plain
SQL over views named after the tables, used by the tests as an independent
statement of what the job returns.
"""

from importlib import resources


def result_sql(name: str) -> str | None:
    """The plain-SQL statement of job ``name``'s result, if one is shipped."""
    path = resources.files(__name__).joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None
