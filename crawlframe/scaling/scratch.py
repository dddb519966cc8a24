"""Materialization of intermediate tables in the cluster's shared checkpoint directory.

Writing a table truncates its lineage and protects it from executor loss. Unlike ``checkpoint()``, it also
gives the optimizer accurate size statistics, so downstream joins broadcast it only if it really is small.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from crawlframe.sources.folders import NO_CHECKSUM_OPTIONS, HadoopFolder

_run_folders: dict[tuple[str, str], str] = {}
_run_folders_lock = threading.Lock()
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], object]] = (
    WeakKeyDictionary()
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique path in the application's scratch directory, which is deleted on exit."""
    return (
        f"{_block_folder.get() or _get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit, so that long-running jobs do not accumulate them."""
    folder, cleanup = HadoopFolder(spark, _get_run_folder(spark)).make_removable(
        "block"
    )
    token = _block_folder.set(folder)
    try:
        yield
    finally:
        _block_folder.reset(token)
        cleanup()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads from it."""
    spark = rows.sparkSession
    path, cleanup = HadoopFolder(
        spark, _block_folder.get() or _get_run_folder(spark)
    ).make_removable("table")
    writer = rows.write.options(**NO_CHECKSUM_OPTIONS)
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path, "append"
    )
    materialized = spark.read.schema(rows.schema).parquet(path)
    _cleanup_callbacks[materialized] = cleanup
    return materialized


def release(*tables: DataFrame) -> None:
    """Delete the files of :func:`materialize` results, which must no longer be in use. Other tables are ignored."""
    for table in tables:
        if cleanup := _cleanup_callbacks.pop(table, None):
            cleanup()


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed over all rows during the write."""
    observation = Observation()
    observed = rows.observe(
        observation, *[metric.alias(name) for name, metric in metrics.items()]
    )
    return materialize(observed), observation.get


def _get_run_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    run_key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _run_folders_lock:
        if run_key not in _run_folders:
            _run_folders[run_key] = HadoopFolder(
                spark, checkpoint_dir
            ).make_for_application("crawlframe")
    return _run_folders[run_key]
