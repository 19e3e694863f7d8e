"""SparkSession builders for the CLI. Library functions use the session of their input DataFrame."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs plan many small queries, so cache their generated code and skip call-site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; the master, memory and partition counts come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    name: str, cores: int | str = "*", partitions: int = 8, memory: str = "8g"
) -> SparkSession:
    """Get or create a session configured for local mode."""
    return build_session(
        name,
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.sql.shuffle.partitions": str(partitions),
            "spark.buffer.pageSize": "2m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
