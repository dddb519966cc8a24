"""Jobs that ingest delivered archives and process their records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull, lit

from crawlframe.operators import admission, extraction
from crawlframe.plans.archive_store import ArchiveStore
from crawlframe.plans.record_lookup import write_record_lookup
from crawlframe.queries.crawl import Crawl, output_dataset, publish_table
from crawlframe.schemas import CAPTURE_FIELDS
from crawlframe.sources import archives
from crawlframe.sources.tables import read_input


def archive_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total bytes of incoming, admitted and parsed archives per collection."""
    crawl = Crawl(spark, data_dir)
    return admission.count_archives(
        crawl.table("crawl_collections"), crawl.deliveries, crawl.table("stored_files")
    )


def pending_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archives that have been admitted but not yet parsed."""
    return admission.pending_archives(read_input(spark, data_dir, "stored_files"))


def admit_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the first delivery of each new archive name and return the outcome of every delivery."""
    crawl = Crawl(spark, data_dir)
    return ArchiveStore.inside(
        output_dataset(spark, output), crawl.table("stored_files")
    ).admit(crawl.deliveries)


def parse_archives(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest and parse all unparsed delivered archives and return a summary of each stored capture."""
    crawl = Crawl(spark, data_dir)
    store = ArchiveStore.inside(
        output_dataset(spark, output), crawl.table("stored_files")
    )
    store.admit(crawl.deliveries, recover=True)
    store.parse_pending()
    return store.read("captures").selectExpr(
        *(
            "collection",
            "archive",
            "member_offset",
            "url",
            "date",
            "digest",
            "code",
            "type",
        ),
        "bigint(length) AS length",
        "title",
        "bigint(nvl(char_length(content), 0)) AS content_chars",
        "bigint(nvl(array_size(outlinks), 0)) AS outlink_count",
        "error_message IS NOT NULL AS failed",
    )


def read_archive_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all delivered response, revisit and corrupt records with their payloads and return their metadata."""
    delivered_archives = read_input(spark, data_dir, "incoming_files").filter(
        admission.IS_ARCHIVE
    )
    stored_records = publish_table(
        archives.read_archive_records(delivered_archives, ["delivery_id"]), output
    )
    return stored_records.drop(
        "payload", "error_message", "member_bytes", "content_encoding"
    )


def record_lookup_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each archive's first delivery and write a sorted index from URL and date to record byte range."""
    store = ArchiveStore.inside(output_dataset(spark, output))
    store.admit(Crawl(spark, data_dir).deliveries)
    return write_record_lookup(store.read("admitted"), store.dataset)


def limit_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate payloads to the size limits and return each record's size before and after."""
    records = _read_records(spark, data_dir).withColumn(
        "payload_bytes", expr("bigint(octet_length(payload))")
    )
    return extraction.truncate_payloads(records).selectExpr(
        "record_id",
        "media_type",
        "payload_bytes",
        "bigint(octet_length(payload)) AS kept_bytes",
        "sha2(payload, 256) AS kept_sha256",
        "truncated",
    )


def extract_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's title, keywords, description and text (null unless it is HTML or plain text)."""
    fields = ["title", "keywords", "description", "content"]
    return extraction.extract_documents(_read_records(spark, data_dir), fields).select(
        "record_id", *fields
    )


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of each HTML payload, excluding navigation and other boilerplate."""
    return extraction.extract_documents(
        _read_html_pages(spark, data_dir), ["boiled"]
    ).select("record_id", "boiled")


def extract_outlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per link in each HTML payload, with its position, absolute URL and anchor text."""
    pages = extraction.extract_documents(
        _read_html_pages(spark, data_dir), ["outlinks"]
    )
    # An inner explode would make Spark run the extraction twice, once just to filter out empty arrays.
    links = pages.selectExpr("record_id", "posexplode_outer(outlinks) AS (place, link)")
    return links.filter("place IS NOT NULL").selectExpr(
        "record_id",
        "place + 1 AS position",
        "link.url AS link_url",
        "link.text AS link_text",
    )


def extract_pdf_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and searchable text of PDFs in archive and donated records, flagging unreadable ones."""
    archive_records, donated_records = (
        read_input(spark, data_dir, source)
        .drop("content_encoding")
        .withColumn("source", lit(source))
        for source in ("archive_records", "donated_records")
    )
    return extraction.extract_pdf_text(
        extraction.filter_by_media_type(
            archive_records.union(donated_records), extraction.PDF
        )
    ).selectExpr(
        "source",
        "record_id",
        "url",
        "title",
        "content",
        "if(error_message IS NULL, 'ok', 'unreadable') AS status",
    )


def parse_encoded_bodies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decompress and decode other crawlers' records, write them as captures and return each parse status."""
    records = read_input(spark, data_dir, "donated_records")
    captures = extraction.extract_encoded_documents(
        records.withColumn("failed_before", isnotnull("error_message"))
    )
    status_expr = """
        CASE WHEN charset_from IS NOT NULL THEN 'ok'
             WHEN error_message IS NULL OR failed_before THEN 'skipped'
             ELSE 'undecodable' END AS status"""
    stored_captures = publish_table(
        captures.selectExpr(
            "record_id", "archive", *CAPTURE_FIELDS, "charset_from", status_expr
        ),
        output,
    )
    return stored_captures.selectExpr(
        *("record_id", "url", "status", "charset_from", "title", "content"),
        "if(array_size(outlinks) > 0, array_join(outlinks.url, ' '), NULL) AS outlink_urls",
    )


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "archive_records")


def _read_html_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.filter_by_media_type(
        _read_records(spark, data_dir), extraction.HTML
    )
