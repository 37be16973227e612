"""Spark session configuration tuned for these jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    # One security can hold a large share of all quotes, so splitting a skewed join is worth an
    # extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming and iterative jobs repeat dozens of stages. A larger cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_TASK_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SORT_TASK_BYTES = 16 * 1024 * 1024


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a Spark session, or return the active one.

    The default settings only improve performance; the jobs give the same results in any session.
    Leave ``master`` unset under ``spark-submit``.
    """
    builder = SparkSession.builder.appName("fillscope").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def sized_for_sorting(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the advisory shuffle partition size so that tasks can sort in memory.

    Adaptive query execution sizes partitions by compressed bytes, and quotes take five times as
    much memory during a sort. An advisory size that is already smaller is left unchanged.
    """
    original_size = spark.conf.get(_TASK_BYTES_SETTING)
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    if java_utils.byteStringAsBytes(original_size) <= _SORT_TASK_BYTES:
        yield
        return
    spark.conf.set(_TASK_BYTES_SETTING, _SORT_TASK_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_TASK_BYTES_SETTING, original_size)
