"""Parse a capture's string fields into typed values. Malformed values yield null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    isnotnull,
    lit,
    nullif,
    regexp_like,
    substring,
    substring_index,
    trim,
    unix_seconds,
    when,
)

from crawlframe.functions.text import lower_case

# Start and width of year, month, day, hour, minute and second in yyyyMMddHHmmss.
_DATE_PARTS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))

# Rejects year 0 and leap seconds, which Spark would otherwise accept.
_DATE_PATTERN = r"\A(?!0000)[0-9]{12}[0-5][0-9]\z"


def parse_capture_time(date_col: str = "date") -> Column:
    """Parse a ``yyyyMMddHHmmss`` column as a UTC timestamp, regardless of the session time zone."""
    parts = ", ".join(
        f"try_cast(substr({date_col}, {start}, {width}) AS int)"
        for start, width in _DATE_PARTS
    )
    return expr(
        f"if({date_col} RLIKE r'{_DATE_PATTERN}', try_make_timestamp_ltz({parts}, 'UTC'), NULL)"
    )


def capture_epoch_seconds(date_col: str = "date") -> Column:
    """Return the result of :func:`parse_capture_time` as Unix epoch seconds."""
    return unix_seconds(parse_capture_time(date_col))


def has_valid_date(date_col: str = "date") -> Column:
    """Check whether a date is a valid 14-digit timestamp. Valid dates sort chronologically as strings."""
    return isnotnull(parse_capture_time(date_col))


def capture_year(date_col: str = "date") -> Column:
    """Return the four-digit year, or null if the date is invalid."""
    return when(has_valid_date(date_col), substring(date_col, 1, 4))


def parse_byte_length(length_col: str = "length") -> Column:
    """Parse a declared length as a bigint. Returns null unless it is 1 to 12 digits."""
    return when(
        regexp_like(length_col, lit(r"\A[0-9]{1,12}\z")),
        expr(f"try_cast({length_col} AS bigint)"),
    )


def is_valid_status_code(status_col: str = "code") -> Column:
    """Check whether an HTTP status code is exactly three digits."""
    return regexp_like(status_col, lit(r"\A[0-9]{3}\z"))


def is_http_error(status_col: str = "code") -> Column:
    """Check whether an HTTP status code is 4xx or 5xx."""
    return regexp_like(status_col, lit(r"\A[45][0-9]{2}\z"))


def media_type(content_type_col: str = "type") -> Column:
    """Return the lowercase Content-Type without parameters, or null if the result is empty."""
    return nullif(lower_case(trim(substring_index(content_type_col, ";", 1))), lit(""))


def coalesce_unknown(value: Column | str) -> Column:
    """Replace null with ``unknown``, the label that reports use to group missing values."""
    return coalesce(value, lit("unknown"))


def capture_key() -> Column:
    """Build the key for one version of a page: URL and digest separated by a space. Null if either is null."""
    return concat("url", lit(" "), "digest")
