"""Discovery of built-in jobs for the command line."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from millrace import plans


def ready_made_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the subpackages of ``millrace.plans``, keyed by name."""
    jobs = {}
    for package in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if package.ispkg:
            for name, job in inspect.getmembers(
                importlib.import_module(package.name), inspect.isfunction
            ):
                if job.__module__ == package.name and not name.startswith("_"):
                    jobs[name] = job
    return jobs
