"""Measure the shuffle bytes written while running a callable."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    spark_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before
