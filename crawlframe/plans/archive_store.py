"""Admit delivered archives into a store and parse each of them exactly once."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, expr

from crawlframe.operators.admission import (
    ADMITTED_FOLDER,
    ARCHIVE_KEY,
    PARSED_FOLDER,
    classify_deliveries,
    get_earliest_deliveries,
    pending_archives,
)
from crawlframe.operators.captures import project_captures
from crawlframe.operators.extraction import (
    HTML,
    PAYLOAD_LIMITS,
    PDF,
    PLAIN_TEXT,
    extract_encoded_documents,
    extract_documents,
    extract_pdf_text,
)
from crawlframe.scaling.parallel import get_task_count
from crawlframe.scaling.portions import small_python_batches
from crawlframe.scaling.scratch import materialize_with_metrics
from crawlframe.schemas import INPUT_TABLES
from crawlframe.sources.archives import copy_archives, read_archive_records
from crawlframe.sources.collection_datasets import CollectionDatasets
from crawlframe.sources.datasets import Dataset
from crawlframe.sources.folders import HadoopFolder
from crawlframe.sources.tables import empty_table

# Upper bounds on the compressed bytes reparsed after an executor failure and a job failure, respectively.
BYTES_PER_TASK = 256 << 20
BYTES_PER_INSTALMENT = 8 << 40

# Below this size, starting a task's Python workers takes longer than the parsing itself.
LEAST_BYTES_PER_TASK = 512 << 10

_ARCHIVE_SCHEMA = (
    "collection string, name string, delivery_id bigint, size_bytes bigint, path string"
)
_SCHEMAS = {
    "admitted": _ARCHIVE_SCHEMA,
    "parsed": _ARCHIVE_SCHEMA,
    "captures": f"{INPUT_TABLES['captures']}, member_offset bigint",
}


class Parsing(NamedTuple):
    """Payload size limits in bytes by media type, and whether to extract text from PDFs.

    With ``as_sent``, payloads may be compressed or declare their own charset, and URLs may be in angle brackets.
    """

    limits: Mapping[str, int] = PAYLOAD_LIMITS
    pdf: bool = False
    as_sent: bool = False


DEFAULT_PARSE_OPTIONS = Parsing()


def parse_archives(
    archives: DataFrame, parsing: Parsing = DEFAULT_PARSE_OPTIONS
) -> DataFrame:
    """Parse archives into captures with their ``member_offset``. Failed records are kept with an ``error_message``."""
    return _records_to_captures(_read_records(archives, parsing), parsing)


class ArchiveStore:
    """A store of archive files under ``folder``, backed by ``admitted``, ``parsed`` and ``captures`` tables.

    ``earlier_files`` is a read-only listing of the collections' files that predate this store.
    Deliveries have a ``delivery_id``, ``collection``, ``name``, ``delivered_at`` and ``size_bytes``,
    and either a ``path`` or binary ``content``.
    """

    def __init__(
        self,
        dataset: Dataset | CollectionDatasets,
        folder: str,
        earlier_files: DataFrame | None = None,
    ):
        self.dataset = dataset
        self.folder = HadoopFolder(dataset.spark, folder).path
        self._earlier_files = earlier_files

    @classmethod
    def inside(
        cls, dataset: Dataset, earlier_files: DataFrame | None = None
    ) -> "ArchiveStore":
        """Create a store that keeps its archive files under the dataset's own path."""
        return cls(dataset, f"{dataset.path}/archives", earlier_files)

    @classmethod
    def of_collections(
        cls,
        spark: SparkSession,
        root: str,
        collections: Iterable[str],
        earlier_files: DataFrame | None = None,
    ) -> "ArchiveStore":
        """Open the store under ``root`` shared by builds and the ingest stream. Writes acquire the leases."""
        return cls(
            CollectionDatasets.open(spark, root, "archives", collections),
            f"{root}/archives",
            earlier_files,
        )

    def read(self, table: str) -> DataFrame:
        """Read one of the store's tables, returning an empty DataFrame if it has not been written yet."""
        if table in self.dataset.tables:
            return self.dataset.read(table)
        return empty_table(self.dataset.spark, _SCHEMAS[table])

    def listing(self) -> DataFrame:
        """List all admitted and parsed archives, including those in ``earlier_files``."""
        columns = [*ARCHIVE_KEY, "size_bytes"]
        admitted = self.read("admitted").selectExpr(
            *columns, f"'{ADMITTED_FOLDER}' AS folder"
        )
        files = admitted.union(
            self.read("parsed").selectExpr(*columns, f"'{PARSED_FOLDER}' AS folder")
        )
        return (
            files
            if self._earlier_files is None
            else files.union(self._earlier_files.select(*files.columns))
        )

    def admit(self, deliveries: DataFrame, recover: bool = False) -> DataFrame:
        """Store the earliest delivery of each new archive, and return the outcome of every delivery.

        With ``recover``, unparsed archives listed only in ``earlier_files`` are also copied from
        their earliest delivery, so that they can be parsed.
        """
        listing = self.listing()
        outcomes = classify_deliveries(deliveries, listing)
        ids_to_copy = outcomes.filter("outcome = 'admitted'").select("delivery_id")
        if recover:
            missing_archives = pending_archives(listing).join(
                self.read("admitted"), ARCHIVE_KEY, "left_anti"
            )
            recovered = get_earliest_deliveries(deliveries).join(
                missing_archives, ARCHIVE_KEY, "left_semi"
            )
            ids_to_copy = ids_to_copy.union(recovered.select("delivery_id"))
        # Materialize the IDs so Spark knows they are small and broadcasts them instead of shuffling archive contents.
        ids_to_copy, metrics = materialize_with_metrics(
            ids_to_copy, archives=count("*")
        )
        if metrics["archives"]:
            source_col = "content" if "content" in deliveries.columns else "path"
            to_copy = deliveries.join(ids_to_copy, "delivery_id", "left_semi")
            if source_col == "path":
                to_copy = to_copy.repartition(
                    min(metrics["archives"], get_task_count(self.dataset.spark))
                )
            copied = copy_archives(
                to_copy.select(*ARCHIVE_KEY, "delivery_id", "size_bytes", source_col),
                self.folder,
            )
            with self.dataset.transaction(), small_python_batches(self.dataset.spark):
                self.dataset.append("admitted", copied)
        return outcomes

    def parse_pending(self, parsing: Parsing = DEFAULT_PARSE_OPTIONS) -> int:
        """Parse the stored archives that have not been parsed yet, and return their count.

        An archive's captures and its ``parsed`` row are committed in the same transaction. A large
        backlog is committed in batches, so a failure late in the job does not lose all progress.
        """
        pending = self.read("admitted").join(
            pending_archives(self.listing()), ARCHIVE_KEY, "left_semi"
        )
        size_aggs = {"size": F.sum("size_bytes"), "largest": F.max("size_bytes")}
        pending, metrics = materialize_with_metrics(
            pending, archives=count("*"), **size_aggs
        )
        if not metrics["archives"]:
            return 0
        num_batches = metrics["size"] // BYTES_PER_INSTALMENT + 1
        for batch_idx in range(num_batches):
            batch = pending.filter(f"pmod(hash(path), {num_batches}) = {batch_idx}")
            records = _read_balanced_records(
                batch, metrics["size"] // num_batches, metrics["largest"], parsing
            )
            with self.dataset.transaction(), small_python_batches(self.dataset.spark):
                self.dataset.append("captures", _records_to_captures(records, parsing))
                self.dataset.append("parsed", batch)
        return metrics["archives"]

    def summary(self) -> DataFrame:
        """Return the ``records``, ``failures``, ``documents`` and ``outlinks`` counts for each parsed archive."""
        counts = (
            self.read("captures")
            .groupBy("collection", "archive")
            .agg(
                expr("count(*) AS records"),
                expr("count(error_message) AS failures"),
                expr("count_if(content != '') AS documents"),
                expr("sum(array_size(outlinks)) AS outlinks"),
            )
        )
        archives = self.read("parsed").selectExpr(
            "collection", "name AS archive", "delivery_id"
        )
        return archives.join(counts, ["collection", "archive"], "left").fillna(0)


def _read_balanced_records(
    archives: DataFrame, size: int, largest: int, parsing: Parsing
) -> DataFrame:
    """Read the records of archives totaling ``size`` bytes into balanced partitions.

    Files are assigned to tasks whole. Only files far above the target size have their records shuffled,
    which is worthwhile because splitting a file into records is much cheaper than extracting its text.
    """
    parallelism = archives.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        max(parallelism, size // BYTES_PER_TASK), size // LEAST_BYTES_PER_TASK + 2
    )
    size_threshold = max(
        min(size // parallelism, 8 * BYTES_PER_TASK), LEAST_BYTES_PER_TASK
    )
    records = _read_records(
        archives.filter(f"size_bytes <= {size_threshold}").repartition(num_partitions),
        parsing,
    )
    if largest <= size_threshold:
        return records
    large_file_records = _read_records(
        archives.filter(f"size_bytes > {size_threshold}").repartition(parallelism),
        parsing,
    )
    return records.union(
        large_file_records.repartition(num_partitions, "archive", "member_offset")
    )


def _read_records(archives: DataFrame, parsing: Parsing) -> DataFrame:
    """Read archive records. Non-extractable payloads are measured and hashed while streaming, then discarded."""
    extractable_types = (HTML, PLAIN_TEXT, PDF) if parsing.pdf else (HTML, PLAIN_TEXT)
    limits = {
        mime_type: parsing.limits.get(mime_type) for mime_type in extractable_types
    }
    renamed = archives.withColumnRenamed("name", "archive")
    return read_archive_records(
        renamed,
        ["collection", "archive"],
        limits,
        default_limit=0,
        as_sent=parsing.as_sent,
    )


def _records_to_captures(records: DataFrame, parsing: Parsing) -> DataFrame:
    captures = (
        extract_encoded_documents(records, parsing.limits)
        if parsing.as_sent
        else extract_documents(records, limits={})
    )
    if parsing.pdf:
        captures = extract_pdf_text(captures)
    return project_captures(
        captures.withColumn("parsed_at", current_timestamp()), carry=["member_offset"]
    )
