"""Build the two tables of the full-text index: documents with their boosts, and postings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, inline, lit

from crawlframe.functions.text import count_terms, extract_terms
from crawlframe.operators.boosts import NEUTRAL_BOOST
from crawlframe.operators.captures import with_capture_key
from crawlframe.operators.dedup import (
    collect_capture_dates,
    get_latest_documents,
    resolve_revisits,
)
from crawlframe.schemas import INDEX_COLUMNS, POSTING_COLUMNS, TEXT_FIELDS

# A document's position in an index written by a full build. Incremental updates drop these columns from the schema.
DOCUMENT_NUMBER_COLUMNS = ("slice", "ordinal")


def with_collection(df: DataFrame, collection: str) -> DataFrame:
    """Add a constant ``collection`` column."""
    return df.withColumn("collection", lit(collection))


def shard_for_key(num_shards: int) -> Column:
    """Return a document's shard number, which depends only on its ``key`` and ``num_shards``."""
    return expr(f"CAST(pmod(xxhash64(key), {num_shards}) AS int)")


def get_indexable_documents(documents: DataFrame) -> DataFrame:
    """Keep the deduplicated documents that have a URL, as indexing requires, and add their ``key``."""
    return with_capture_key(documents.filter("url IS NOT NULL"))


def join_boosts(df: DataFrame, boosts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Left join ``boost``, defaulting to the neutral boost. Unmatched boosts have no text and are dropped."""
    joined = df.join(boosts, [*by, "url", "digest"], "left")
    return joined.withColumn("boost", coalesce("boost", lit(NEUTRAL_BOOST)))


def index_documents(
    documents: DataFrame, boosts: DataFrame, collection: str | None = None
) -> DataFrame:
    """Build the table to index from deduplicated documents and their boosts.

    If ``collection`` is omitted, both inputs must have a ``collection`` column.
    """
    if collection is None:
        return join_boosts(
            get_indexable_documents(documents), boosts, ["collection"]
        ).select(*INDEX_COLUMNS)
    return with_collection(
        join_boosts(get_indexable_documents(documents), boosts), collection
    ).select(*INDEX_COLUMNS)


def build_index_documents_from_captures(
    captures: DataFrame, boosts: DataFrame, collection: str
) -> DataFrame:
    """Like :func:`index_documents`, but directly from captures.

    Boosts are joined to the capture histories first to avoid an extra shuffle of the text.
    """
    histories = join_boosts(
        get_indexable_documents(collect_capture_dates(captures)), boosts
    )
    documents = resolve_revisits(
        get_latest_documents(captures), histories, captures=captures
    )
    return with_collection(documents, collection).select(*INDEX_COLUMNS)


def compute_term_frequencies(
    documents: DataFrame, carry: Sequence[str], fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Return one ``(field, term, tf)`` row per term in each document field, without a shuffle."""
    field_texts = documents.unpivot(list(carry), list(fields), "field", "text")
    return field_texts.select(
        *carry, "field", inline(count_terms(extract_terms("text")))
    )


def index_postings(
    documents: DataFrame, fields: Sequence[str] = TEXT_FIELDS, carry: Sequence[str] = ()
) -> DataFrame:
    """Build postings from documents with a ``collection`` and a ``key``, passing through the ``carry`` columns.

    Document number columns are kept if present, so reindexing a stored shard reproduces its postings exactly.
    """
    if set(DOCUMENT_NUMBER_COLUMNS) <= set(documents.columns):
        carry = [*DOCUMENT_NUMBER_COLUMNS, *carry]
    return compute_term_frequencies(
        documents, ["collection", "key", *carry], fields
    ).select(*POSTING_COLUMNS, *carry)
