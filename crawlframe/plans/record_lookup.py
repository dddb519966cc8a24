"""Look up the archive and byte range of an original record by URL and date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from crawlframe.functions.once import with_column_once
from crawlframe.functions.urls import url_sort_key
from crawlframe.scaling.ordering import with_running_totals
from crawlframe.scaling.parallel import get_task_count
from crawlframe.scaling.scratch import materialize
from crawlframe.sources.archives import read_archive_records
from crawlframe.sources.datasets import Dataset, Layout

_ENTRY_COLUMNS = (
    "url_key",
    "url",
    "date",
    "digest",
    "code",
    "record_type",
    "archive",
    "member_offset",
    "member_bytes",
)
_SORT_COLUMNS = ("collection", "position")


def write_record_lookup(archives: DataFrame, dataset: Dataset) -> DataFrame:
    """Overwrite ``record_lookup`` with the response and revisit records of ``(collection, name, path)`` archives.

    ``position`` is the row number within a collection, ordered by URL key, date, archive and offset, and
    the files are sorted the same way. Corrupt records and records without a host are skipped. Bodies are
    streamed only to compute their digests, and can be fetched later by byte range.
    """
    files = archives.withColumnRenamed("name", "archive").repartition(
        get_task_count(dataset.spark)
    )
    records = read_archive_records(files, ["collection", "archive"], default_limit=0)
    keyed = with_column_once(records, "url_key", url_sort_key("url")).filter(
        "url_key IS NOT NULL"
    )
    entries = materialize(
        keyed.selectExpr("collection", *_ENTRY_COLUMNS, "date IS NULL AS undated")
    )
    order_by = ["url_key", "undated", "date", "archive", "member_offset"]
    numbered = with_running_totals(
        entries, order_by, ["collection"], position=lit(1)
    ).select(*_SORT_COLUMNS, *_ENTRY_COLUMNS)
    with dataset.transaction():
        dataset.replace(
            "record_lookup",
            numbered.repartitionByRange(*_SORT_COLUMNS),
            Layout(sort_by=_SORT_COLUMNS),
        )
    return dataset.read("record_lookup")


def find_records(dataset: Dataset, collection: str, url: str) -> DataFrame:
    """Return the entries matching a URL's key. Parquet statistics prune the scan to the few relevant pages."""
    predicate = (col("collection") == collection) & (
        col("url_key") == url_sort_key(lit(url))
    )
    return dataset.read("record_lookup").filter(predicate)
