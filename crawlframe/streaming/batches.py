"""Shared streaming utilities: file sources and a sink that applies each micro-batch to a dataset exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from crawlframe.scaling.scratch import short_lived_scratch
from crawlframe.schemas import INPUT_TABLES
from crawlframe.sources.datasets import Dataset


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that discovers new files recursively.

    ``maxFileAge`` is raised because by default Spark skips files modified more than a week before the
    newest file it has seen, which is common for archives.
    """
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="365000d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_table_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving under ``path`` using the schema of the given input table."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(INPUT_TABLES[table])
        .parquet(path)
    )


def start_dataset_updates(
    stream: DataFrame,
    path: str,
    process_batch: Callable[[DataFrame, Dataset], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and the dataset at ``path``.

    The batch ID is committed in the same transaction as the changes, so a batch replayed after a
    restart is not applied twice. If ``every`` is a trigger interval such as ``"5 minutes"``, the query
    keeps running; otherwise it stops after processing all available data.
    """

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        dataset = Dataset(batch.sparkSession, path)
        last_batch_id = dataset.notes.get("batch_id", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(f"the checkpoint of {path} is older than its tables")
        if batch_id == last_batch_id:
            # The streaming state advances only if the batch is computed, so write it to the no-op sink.
            batch.write.format("noop").mode("append").save()
            return
        with short_lived_scratch(dataset.spark), dataset.transaction():
            process_batch(batch, dataset)
            dataset.note(batch_id=batch_id)

    return for_each_batch(stream, path, process_batch_once, every)


def for_each_batch(
    stream: DataFrame,
    path: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query checkpointed under ``path``. On restart, ``process_batch`` may receive the last batch again."""
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{path}/_checkpoint"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(process_batch).start()
