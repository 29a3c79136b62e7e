"""SparkSession configuration for the catalog jobs. Every job also runs on a user-provided session."""

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Tokenization greatly expands the data, so limit how far AQE coalesces small partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With ICU, an executor's first lower() builds a large case mapping table, blocking its tasks for up to a minute.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def build_session(
    cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session running on ``cores`` local cores if provided, otherwise on the master set by spark-submit."""
    conf = dict(_DEFAULT_SPARK_CONF)
    if cores:
        conf |= {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
        }
    return (
        SparkSession.builder.appName("shelfmark")
        .config(map=conf | (settings or {}))
        .getOrCreate()
    )
