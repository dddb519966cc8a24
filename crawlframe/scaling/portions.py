"""Context managers that temporarily override Spark config to limit memory usage. They never affect results."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

PYTHON_BATCH_BYTES = 1 << 20


def small_python_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batch size. A task runs one Python worker per step, each with several copies of a batch."""
    return _override_conf(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": PYTHON_BATCH_BYTES}
    )


def small_row_groups(
    spark: SparkSession, size_bytes: int
) -> AbstractContextManager[None]:
    """Write zstd-compressed Parquet with a target row group size of ``size_bytes``."""
    return _override_conf(
        spark,
        {
            "parquet.block.size": size_bytes,
            "spark.sql.parquet.compression.codec": "zstd",
        },
    )


def small_scans(spark: SparkSession, size_bytes: int) -> AbstractContextManager[None]:
    """Limit input partitions to about ``size_bytes``, for data that expands significantly before a sort."""
    settings = {
        "spark.sql.files.maxPartitionBytes": size_bytes,
        "spark.sql.files.openCostInBytes": size_bytes // 64,
    }
    return _override_conf(spark, settings)


def prefer_shuffle_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable broadcast joins unless hinted, for jobs in which both sides of a join grow with the data.

    Spark estimates table size from the compressed files, scaled by the fraction of columns read. Join keys
    estimated at a few megabytes can then produce a hash table many times larger, built in a single process.
    """
    threshold_keys = (
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.autoBroadcastJoinThreshold",
    )
    return _override_conf(spark, dict.fromkeys(threshold_keys, -1))


@contextmanager
def _override_conf(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply ``settings``. Only changed values are restored, so contexts may overlap across threads."""
    previous = {
        name: old
        for name, new in settings.items()
        if (old := spark.conf.get(name, None)) != str(new)
    }
    for name in previous:
        spark.conf.set(name, str(settings[name]))
    try:
        yield
    finally:
        for name, old in previous.items():
            if old is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, old)
