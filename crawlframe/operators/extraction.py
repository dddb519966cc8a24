"""Extract capture text and links from archive record payloads. None of these transformations shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    decode,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from crawlframe.functions import markup
from crawlframe.functions.decoding import (
    decode_declared,
    decode_text,
    decompress,
    unescape,
    unescape_array,
)
from crawlframe.functions.fields import media_type
from crawlframe.functions.once import let, with_column_once
from crawlframe.functions.pdf import read_pdf
from crawlframe.functions.text import ASCII_WHITESPACE, collapse_whitespace
from crawlframe.functions.urls import resolve_url, parse_base_url
from crawlframe.schemas import TEXT_FIELDS

HTML = "text/html"
PLAIN_TEXT = "text/plain"
PDF = "application/pdf"

EXTRACTED_FIELDS = (*TEXT_FIELDS, "outlinks")

# Maximum payload size in bytes, by media type. Crawls can contain very large plain-text logs and dumps.
PAYLOAD_LIMITS = {PLAIN_TEXT: 10_000_000}


def truncate_payloads(
    records: DataFrame, limits: Mapping[str, int] = PAYLOAD_LIMITS
) -> DataFrame:
    """Truncate each ``payload`` to the limit for its ``media_type`` and add a ``truncated`` flag."""
    limit = _payload_limit(limits)
    exceeds_limit = coalesce(octet_length("payload") > limit, lit(False))
    payload = when(exceeds_limit, substring("payload", lit(1), limit)).otherwise(
        col("payload")
    )
    return records.withColumn("media_type", media_type()).withColumns(
        {"payload": payload, "truncated": exceeds_limit}
    )


def filter_by_media_type(records: DataFrame, mime_type: str) -> DataFrame:
    """Keep records that were read without error and have a payload of the given media type."""
    return records.filter("payload IS NOT NULL AND error_message IS NULL").filter(
        media_type() == mime_type
    )


def extract_documents(
    records: DataFrame,
    fields: Sequence[str] = EXTRACTED_FIELDS,
    limits: Mapping[str, int] = PAYLOAD_LIMITS,
) -> DataFrame:
    """Extract the requested capture ``fields`` from archive records and add them as columns.

    HTML populates every field: ``boiled`` is the text with boilerplate removed, and ``outlinks`` holds
    the links in document order with absolute URLs. Plain text populates only ``content``. The fields
    are null for other media types, revisits and failed records.
    """
    body = decode_text(when(_is_extractable(), col("payload")), "type")
    return _extract_fields(
        with_column_once(truncate_payloads(records, limits), "_body", body),
        records.columns,
        fields,
    )


def extract_encoded_documents(
    records: DataFrame, limits: Mapping[str, int] = PAYLOAD_LIMITS
) -> DataFrame:
    """Like :func:`extract_documents`, but for encoded records from other crawlers. Also adds the charset source.

    Enclosing angle brackets are stripped from ``url``. Payloads are decompressed according to
    ``content_encoding`` before truncation, and a decompression failure sets ``error_message``.
    ``charset_from`` is ``bom``, ``header``, ``meta`` or ``default``, or null if the record yields no text.
    """
    stripped_url = regexp_replace("url", r"(?s)\A<(.*)>\z", "$1")
    pages = records.withColumns({"url": stripped_url, "media_type": media_type()})
    raw_payload = when(
        _is_extractable() & (octet_length("payload") > 0), col("payload")
    )
    pages = with_column_once(
        pages,
        "_plain",
        decompress(raw_payload, "content_encoding", _payload_limit(limits)),
    )
    latin1_html = when(
        col("media_type") == HTML, decode("_plain.payload", "ISO-8859-1")
    )
    decoded = decode_declared(
        col("_plain.payload"), "type", markup.extract_meta_charsets(latin1_html)
    )
    pages = with_column_once(pages, "_decoded", decoded).withColumns(
        {
            "_body": col("_decoded.text"),
            "charset_from": col("_decoded.charset_from"),
            "error_message": coalesce("error_message", "_plain.error"),
        }
    )
    return _extract_fields(pages, [*records.columns, "charset_from"], EXTRACTED_FIELDS)


def extract_pdf_text(records: DataFrame) -> DataFrame:
    """Extract ``title`` and ``content`` from PDFs, setting ``error_message`` on failure. Other records are unchanged."""
    pdf_payload = when((media_type() == PDF) & isnull("error_message"), col("payload"))
    pdf_fields = {
        name: collapse_whitespace(f"_pdf.{name}") for name in ("title", "content")
    }
    pdf_fields["error_message"] = col("_pdf.error")
    merged = {
        name: coalesce(value, name) if name in records.columns else value
        for name, value in pdf_fields.items()
    }
    return (
        with_column_once(records, "_pdf", read_pdf(pdf_payload))
        .withColumns(merged)
        .drop("_pdf")
    )


def _payload_limit(limits: Mapping[str, int]) -> Column:
    limit_exprs = [
        when(col("media_type") == mime_type, max_bytes)
        for mime_type, max_bytes in limits.items()
    ]
    return coalesce(*limit_exprs, lit(None).cast("int"))


def _is_extractable() -> Column:
    return col("media_type").isin(HTML, PLAIN_TEXT) & isnull("error_message")


def _extract_fields(
    pages: DataFrame, carry: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Extract ``fields`` from rows with a ``media_type`` and decoded ``_body``, passing through the ``carry`` columns."""
    pages = with_column_once(
        pages, "_markup", markup.extract_visible_markup(_body_of_type(HTML))
    )
    if {"keywords", "description", "outlinks"} & set(fields):
        pages = with_column_once(
            pages, "_metadata_tags", markup.extract_metadata_tags("_markup")
        )
    if "boiled" in fields:
        pages = with_column_once(
            pages, "_main_text", markup.extract_main_text("_markup")
        )
    if "outlinks" in fields:
        pages = with_column_once(pages, "_anchors", markup.extract_anchors("_markup"))
    # Use a single projection so that HTML entities in all fields are decoded in one round trip to Python.
    return pages.select(*carry, *[_field_expr(name).alias(name) for name in fields])


def _body_of_type(mime_type: str) -> Column:
    return when(col("media_type") == mime_type, col("_body"))


def _field_expr(name: str) -> Column:
    match name:
        case "title":
            return collapse_whitespace(unescape(markup.title(_body_of_type(HTML))))
        case "keywords" | "description":
            return collapse_whitespace(
                unescape(
                    markup.extract_meta_content("_metadata_tags", name),
                    in_attribute=True,
                )
            )
        case "content":
            return collapse_whitespace(
                coalesce(unescape(markup.text("_markup")), _body_of_type(PLAIN_TEXT))
            )
        case "boiled":
            return collapse_whitespace(unescape(col("_main_text")))
        case "outlinks":
            return _outlinks_expr()
    raise ValueError(f"{name} is not one of {EXTRACTED_FIELDS}")


def _outlinks_expr() -> Column:
    def trim_url(url: Column) -> Column:
        return btrim(url, lit(ASCII_WHITESPACE))

    def resolve_links(page: Column, base: Column) -> Column:
        def build_link(href: Column, text: Column) -> Column:
            return struct(
                resolve_url(base, href).alias("url"),
                collapse_whitespace(text).alias("text"),
            )

        return zip_with(transform(page["hrefs"], trim_url), page["texts"], build_link)

    declared_base = trim_url(
        unescape(markup.extract_base_href("_metadata_tags"), in_attribute=True)
    )
    decoded = struct(
        when(declared_base != "", declared_base).otherwise(col("url")).alias("base"),
        unescape_array(col("_anchors.href"), in_attribute=True).alias("hrefs"),
        unescape_array(col("_anchors.text")).alias("texts"),
    )
    return let(
        decoded,
        lambda page: let(
            parse_base_url(page["base"]), lambda base: resolve_links(page, base)
        ),
    )
