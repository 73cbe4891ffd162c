"""SparkSession builder with defaults tuned for this project's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These must be set at session startup. DataFrame debugging captures a Python call site for every
# column expression, which makes wide query plans several times slower to build.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "lapsewise",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. These settings affect performance only, not results."""
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
