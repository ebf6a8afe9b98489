"""DuckDB SQL reference implementations of the queries, used to validate the Spark code independently."""

from collections.abc import Callable
from importlib.resources import files


def load_duckdb_sql(query: Callable) -> str:
    """Read the SQL statement from the ``.sql`` file stored alongside ``query``."""
    return files(query.__module__).joinpath(f"{query.__name__}.sql").read_text("utf-8")
