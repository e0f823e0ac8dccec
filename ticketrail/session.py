"""The Spark session used by the CLI. Jobs run on any session, but this one is tuned for them."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # High-volume restaurants and customers are hot join keys. Let adaptive execution split skewed
    # partitions, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streams checkpoint one or two DataFrames per micro-batch; have Spark clean them up once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # No job adds jars to its session. Without a class loader per session, generated code compiles faster
    # and is shared between streams and batch queries.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression slows down the planning of each batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "ticketrail", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Create or reuse a session. The master, memory and shuffle partition count are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
