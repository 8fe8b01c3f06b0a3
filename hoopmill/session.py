"""SparkSession configuration for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Data can be heavily skewed by league, so splitting join partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffled responses are small but slow to parse, so even small loads should use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A refresh or micro-batch generates more classes than the default 100-entry cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Long-running streams checkpoint in every micro-batch, so clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation doubles the calls to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. These settings affect performance only, not results.

    Cluster size, memory, shuffle partitions and ``spark.checkpoint.dir`` are left to the
    deployment.
    """
    builder = SparkSession.builder.appName("hoopmill").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()
