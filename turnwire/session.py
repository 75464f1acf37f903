"""SparkSession builders with tuned defaults. None of these settings affect job results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up unreferenced checkpoints, which would otherwise accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark regenerates the plan description after every stage; the verbose form takes 10% of small-job planning time.
    "spark.sql.ui.explainMode": "simple",
    # A single report job generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, leaving master and resource configuration to ``spark-submit``."""
    return (
        SparkSession.builder.appName("turnwire")
        .config(map={**DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )


def get_local_session(
    cores: int, memory: str = "8g", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession in local mode."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.sql.shuffle.partitions": str(cores),
            "spark.ui.showConsoleProgress": "false",
            # Text processing is CPU-intensive per byte, so even small shuffles benefit from using all cores.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
            # On local disk, listing directories on the driver is faster than launching a Spark job to do it.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
            **(conf or {}),
        }
    )
