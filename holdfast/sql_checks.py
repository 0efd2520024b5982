"""Reference SQL queries for validating job results against DuckDB.

Each job's query is in ``sql/<job name>.sql`` next to its module. The queries favour simplicity over
scalability and may use the shared CTEs in ``plans/sql/cleaned_tables.sql``.
"""

from importlib.resources import files

from holdfast.catalog import Job


def get_check_sql(job: Job) -> str | None:
    """Return a job's reference query, if any. It expects views named after the raw tables."""
    package = job.__module__.rpartition(".")[0]
    query_file = files(package) / "sql" / f"{job.__name__}.sql"
    if not query_file.is_file():
        return None
    cte_file = files("holdfast.plans") / "sql" / "cleaned_tables.sql"
    return f"{cte_file.read_text()}SELECT * FROM (\n{query_file.read_text()})"
