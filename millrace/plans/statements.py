"""DuckDB reference queries used to independently verify the results of the Spark jobs."""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def _get_sql_file(job: Callable) -> Traversable:
    return files(job.__module__).joinpath(f"{job.__name__}.sql")


def has_sql(job: Callable) -> bool:
    """Return whether the job has a reference query. Estimates, models and other inexact jobs have none."""
    return _get_sql_file(job).is_file()


def with_shared_definitions(statement: str) -> str:
    """Build a self-contained query by prepending the shared definitions in ``terms.sql``."""
    shared_sql = files(__package__).joinpath("terms.sql").read_text("utf-8")
    return f"{shared_sql}\nSELECT * FROM (\n{statement})"


def load_duckdb_sql(job: Callable) -> str:
    """Load the job's ``.sql`` file from its package and prepend the shared definitions."""
    return with_shared_definitions(_get_sql_file(job).read_text("utf-8"))
