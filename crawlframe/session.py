"""Spark session builders tuned for these jobs. Any session with adaptive query execution (AQE) also works."""

import sys

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # A build generates far more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording Python call sites costs a dozen calls into the JVM for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Batch jobs favor throughput over short GC pauses.
_JVM_OPTIONS = "-XX:+UseParallelGC -Xms2g"
if sys.platform == "linux":
    # Without its native library, Hadoop spawns a process to set the permissions of every local file.
    _JVM_OPTIONS += (
        " -XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=vfork"
    )


def get_cluster_session() -> SparkSession:
    """Get or create a session whose master and resources are set by ``spark-submit``."""
    return SparkSession.builder.appName("crawlframe").config(map=SETTINGS).getOrCreate()


def get_local_session(cores: int = 8, memory: str = "8g") -> SparkSession:
    """Get or create a local session with one shuffle partition per core."""
    local_settings = {
        "spark.driver.memory": memory,
        "spark.driver.defaultJavaOptions": _JVM_OPTIONS,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        # A megabyte of compressed text takes about a second to process, so spread small shuffles across all cores.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        # By default, every sort and hash table starts by zeroing a memory page of tens of megabytes.
        "spark.buffer.pageSize": "4m",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("crawlframe")
    return builder.config(map={**SETTINGS, **local_settings}).getOrCreate()
