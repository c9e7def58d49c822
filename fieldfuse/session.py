"""SparkSession creation and default configuration for fieldfuse jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Long-running streams checkpoint in every micro-batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Arrow batches of images and text always reach this limit. At the 64 MB default, a task uses 200 MB off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
    # Recording the Python call site of each column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Master, memory and `spark.checkpoint.dir` come from the cluster configuration."""
    return (
        SparkSession.builder.appName("fieldfuse")
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
