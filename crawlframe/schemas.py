"""Explicit schemas for the input tables and the index. Nothing is inferred, and missing columns are read as null."""

# Spark rows must be under 2 GiB. Payloads over this limit are reported as errors, never silently truncated.
MAX_PAYLOAD = 1 << 30

OUTLINKS = "array<struct<url:string,text:string>>"

# Parser output for a single fetch. Dates, lengths and status codes are kept as raw strings.
CAPTURE_FIELDS = {
    "url": "string",
    "digest": "string",
    "date": "string",
    "title": "string",
    "keywords": "string",
    "description": "string",
    "length": "string",
    "code": "string",
    "content": "string",
    "boiled": "string",
    "type": "string",
    "error_message": "string",
    "outlinks": OUTLINKS,
}
CAPTURE_COLUMNS = {
    **CAPTURE_FIELDS,
    "collection": "string",
    "archive": "string",
    "parsed_at": "timestamp",
}

# Fields that describe the document rather than the fetch, in tie-breaking order.
DOCUMENT_FIELDS = (
    "title",
    "keywords",
    "description",
    "length",
    "code",
    "content",
    "boiled",
    "type",
)

# Fields included in the full-text index.
TEXT_FIELDS = ("title", "keywords", "description", "content", "boiled")

INDEX_COLUMNS = {
    **dict.fromkeys(("collection", "key", "url", "digest", *DOCUMENT_FIELDS), "string"),
    "dates": "array<string>",
    "boost": "double",
}
POSTING_COLUMNS = {
    "collection": "string",
    "field": "string",
    "term": "string",
    "key": "string",
    "tf": "bigint",
}


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


_ARCHIVE_RECORDS = (
    "record_id bigint, archive string, record_type string, url string, date string, digest string, "
    "code string, type string, length string, payload binary, error_message string"
)

INPUT_TABLES = {
    "captures": to_ddl(CAPTURE_COLUMNS),
    "capture_json": "key string, value string",
    "incoming_files": (
        "delivery_id bigint, collection string, name string, delivered_at timestamp, "
        "modified_at timestamp, content binary"
    ),
    "archive_records": _ARCHIVE_RECORDS,
    "donated_records": f"{_ARCHIVE_RECORDS}, content_encoding string",
    "stored_files": "name string, collection string, folder string, size_bytes bigint, modified_at timestamp",
    "crawl_collections": "collection string, noindex boolean",
    "suffix_rules": "rule string, section string",
    "start_urls": "url string, collection string",
    "search_requests": "request_id bigint, query_text string",
    "search_judgments": "request_id bigint, url string, grade int",
    "domain_reviews": "domain string, is_spam boolean, reviewed_at timestamp",
}
