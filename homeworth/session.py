"""SparkSession setup for the CLI and tests."""

from pyspark.sql import SparkSession


def build_session(master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session. With ``spark-submit``, let the cluster set master and resources."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Training runs hundreds of similar queries; these settings reduce per-query overhead.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.explainMode": "simple",
    }
    if master and master.startswith("local"):
        defaults["spark.python.unix.domain.socket.enabled"] = "true"
    builder = SparkSession.builder.appName("homeworth").config(
        map=defaults | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
