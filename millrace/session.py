"""SparkSession configuration tuned for the jobs. Job results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Long-running streams checkpoint every batch to truncate lineage, so clean up unreferenced checkpoint files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A batch overflows the default codegen cache, and artifact isolation makes each stream compile its own classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one. ``master`` defaults to the ``spark-submit`` setting."""
    builder = SparkSession.builder.appName("millrace").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (
        SparkSession.getActiveSession()
        or (builder.master(master) if master else builder).getOrCreate()
    )
