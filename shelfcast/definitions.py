"""Reference SQL definitions for validating job output on a single machine.

Each job with an exactly defined result has a ``sql/<job name>.sql`` file in its package. The queries
use the DuckDB dialect and expect each input table to be registered as a view of the same name.
"""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def _get_sql_path(job: Callable) -> Traversable:
    return files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query so it can run standalone."""
    ctes_path = files("shelfcast.plans") / "sql" / "shared_views.sql"
    return f"{ctes_path.read_text()}SELECT * FROM (\n{query})"


def has_sql_definition(job: Callable) -> bool:
    """Return whether the job has reference SQL. Fitted models and estimates have no exact definition."""
    return _get_sql_path(job).is_file()


def load_sql_definition(job: Callable) -> str:
    """Load the SQL query that returns the same rows as ``job`` with its default settings."""
    return prepend_shared_ctes(_get_sql_path(job).read_text())
