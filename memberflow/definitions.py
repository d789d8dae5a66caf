"""Reference queries, in DuckDB SQL, that define the expected output of the jobs.

Each query is a `.sql` file named after the job, in the `sql` directory next to the job's module. They
are written for clarity rather than scale, and the tests validate every job against them. They expect
the input tables as views and share the CTEs defined in `terms.sql`.
"""

from collections.abc import Callable
from importlib.resources import files


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs from `terms.sql` to a query."""
    ctes = (files(__package__) / "terms.sql").read_text(encoding="utf-8")
    return f"{ctes}SELECT * FROM (\n{query})"


def get_reference_query(job: Callable) -> str | None:
    """Return a job's full reference query, or None if its output is approximate or model-based."""
    package = job.__module__.rpartition(".")[0]
    sql_file = files(package) / "sql" / f"{job.__name__}.sql"
    return (
        with_shared_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )
