"""Spark session configuration for the CLI.

Library functions work with any classic session; these settings only improve performance.
"""

from pyspark import SparkConf
from pyspark.sql import SparkSession

SETTINGS = {
    # Recording the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads and micro-batches repeat the same plans, so cache and share the generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Optimize skewed joins even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Snapshots compress to a few bytes per row, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session; the master and cluster size come from ``spark-submit``."""
    conf = SparkConf().setAll(list({**SETTINGS, **(overrides or {})}.items()))
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()
