"""Corpus table schemas, I/O and helpers for filtering documents."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from crawlframe.scaling.scratch import materialize

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """Read ``<corpus_dir>/<table>.parquet``, which may be a file or a directory. Missing columns are null."""
    return spark.read.schema(CORPUS_TABLES[table]).parquet(
        f"{corpus_dir}/{table}.parquet"
    )


def coalesce_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def row_key() -> Column:
    """Build a composite key that distinguishes rows with a null or duplicate ``doc_id``. Sorts by ``doc_id`` first."""
    return struct(col("doc_id").alias("id"), xxhash64("text").alias("text_hash"))


def filter_rows(
    docs: DataFrame, selector: Callable[[DataFrame], DataFrame], keep: bool
) -> DataFrame:
    """Keep (if ``keep``) or drop the rows whose ``doc_id`` is in ``selector(docs)``, preserving all columns.

    ``selector`` receives :func:`row_key` as ``doc_id``, so rows that share an id are evaluated separately.
    Its result is materialized first, so Spark knows its size and avoids shuffling the text if it is small.
    """
    selected_keys = materialize(
        selector(docs.withColumn("doc_id", row_key())).select("doc_id")
    )
    key_col = unique_column_name(docs, "chosen")
    return docs.join(
        selected_keys.toDF(key_col),
        row_key() == col(key_col),
        "left_semi" if keep else "left_anti",
    )


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to 4 MiB, since the JVM and Python each hold several copies of a batch."""
    original_limit = spark.conf.get(_ARROW_BATCH_BYTES_KEY)
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, 1 << 22)
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, original_limit)


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails before any task runs if ``path`` already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
