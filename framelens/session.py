"""SparkSession builder and the default configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column operation triples the number of JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Per-session class loaders slow down compilation of generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # A model study generates far more than the default 100 classes and reuses many across steps.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Allow AQE to coalesce the shuffle partitions of small cached tables.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Spark's defaults (1 GB, 200 partitions) do not suit local mode, where one JVM runs all tasks.
LOCAL_SETTINGS = {"spark.driver.memory": "6g", "spark.sql.shuffle.partitions": "8"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("framelens").config(map=SETTINGS)
    if master:
        builder.master(master)
    if master and master.startswith("local"):
        builder.config(map=LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()
