"""Filters, derived columns and deduplication for captures.

Operators that group or join accept ``by``: extra columns, such as ``collection``, that are added to
the grouping or join key. This lets one Spark job process any number of collections independently.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from crawlframe.functions.fields import capture_key, has_valid_date
from crawlframe.functions.once import with_column_once
from crawlframe.functions.suffixes import SuffixRules
from crawlframe.functions.urls import extract_host
from crawlframe.schemas import CAPTURE_COLUMNS


def project_captures(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Conform a DataFrame to the capture schema, filling missing columns with null and passing through ``carry``."""
    df = df.withColumnRenamed("errorMessage", "error_message")
    input_cols = set(df.columns)
    cast_exprs = [
        f"CAST({name if name in input_cols else 'NULL'} AS {dtype}) {name}"
        for name, dtype in CAPTURE_COLUMNS.items()
    ]
    return df.selectExpr(*cast_exprs, *carry)


def drop_failed(captures: DataFrame) -> DataFrame:
    """Drop captures that failed to parse. An empty error message still counts as a failure."""
    return captures.filter("error_message IS NULL")


def filter_with_text(captures: DataFrame) -> DataFrame:
    """Keep captures with non-empty ``content``, which excludes revisits and media."""
    return captures.filter("content != ''")


def filter_with_date(captures: DataFrame) -> DataFrame:
    """Keep captures with a non-empty ``date``, even if it is malformed."""
    return captures.filter("date != ''")


def filter_valid_fetches(captures: DataFrame) -> DataFrame:
    """Keep successfully parsed captures with a URL and a valid date, as required for a URL's timeline."""
    return drop_failed(captures).filter("url IS NOT NULL").filter(has_valid_date())


def distinct_captures(captures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct ``(url, digest)`` pairs, one per page version."""
    return captures.select(*by, "url", "digest").distinct()


def with_capture_key(captures: DataFrame) -> DataFrame:
    """Add the ``key`` column, which identifies a page version for data exchange and indexing."""
    return captures.withColumn("key", capture_key())


def with_host(df: DataFrame, url_col: str = "url", host_col: str = "host") -> DataFrame:
    """Add the host extracted from a URL column, or null if the URL has none."""
    return with_column_once(df, host_col, extract_host(url_col))


def drop_missing_hosts(df: DataFrame, host_col: str = "host") -> DataFrame:
    """Drop rows whose host is null or empty, such as DNS lookups."""
    return df.filter(f"{host_col} != ''")


def with_domain(
    df: DataFrame,
    rules: SuffixRules,
    host_col: str = "host",
    domain_col: str = "domain",
) -> DataFrame:
    """Add the registrable domain of a host column, or null if the suffix rules yield none."""
    return with_column_once(df, domain_col, rules.domain_of(host_col))


def with_domain_fallback(
    df: DataFrame, host_col: str = "host", domain_col: str = "domain"
) -> DataFrame:
    """Fall back to the host when there is no registrable domain, as with IP addresses."""
    return df.withColumn(
        domain_col, expr(f"if({domain_col} != '', {domain_col}, {host_col})")
    )


def with_host_and_domain(df: DataFrame, rules: SuffixRules) -> DataFrame:
    """Add the ``host`` and ``domain`` of ``url``. Both are null only if the URL has no host."""
    return with_domain_fallback(with_domain(with_host(df), rules))


def parsed_captures(
    captures: DataFrame, rules: SuffixRules, by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct, successfully parsed ``(url, digest)`` pairs that have a host, with ``host`` and ``domain``."""
    return drop_missing_hosts(
        with_host_and_domain(distinct_captures(drop_failed(captures), by), rules)
    )
