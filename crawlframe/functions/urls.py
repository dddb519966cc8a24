"""URL parsing and resolution. Uses regular expressions because ``parse_url`` rejects many crawled URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    reverse,
    rtrim,
    split,
    struct,
    substring_index,
    when,
)

from crawlframe.functions.once import let
from crawlframe.functions.text import lower_case

_SCHEME_PATTERN = r"\A[A-Za-z][A-Za-z0-9+.-]*+:"
_HOST_PATTERN = _SCHEME_PATTERN + r"//(?:[^/?#@]*+@)*+(\[[^\]/?#]*+\]|[^/?#:]*+)"
_PATH_AND_QUERY_PATTERN = r"://[^/?#]*+([^#]*+)"

# The dot excludes LF, CR, U+0085, U+2028 and U+2029, and is many times faster than the equivalent character class.
_HTTP_URL_PATTERN = r"(?i)\Ahttps?://.*+\z"

# Captures the five RFC 3986 components with their delimiters, so a missing component is an empty string.
_COMPONENTS_PATTERN = (
    rf"(?s)({_SCHEME_PATTERN})?+(//[^/?#]*+)?+([^?#]*+)(\?[^#]*+)?+(#.*+)?+"
)
_COMPONENT_NAMES = ("scheme", "authority", "path", "query", "fragment")


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host without user info or port, or null if the URL has no host."""
    return nullif(lower_case(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))


def is_http_url(url: Column | str) -> Column:
    """Check whether a URL starts with ``http://`` or ``https://`` (case-insensitive) and has no line breaks."""
    return regexp_like(url, lit(_HTTP_URL_PATTERN))


def normalize_url(url: Column | str, host: Column | str) -> Column:
    """Normalize a URL to host, path and query without trailing slashes, so variants of the same URL match."""
    return concat(
        host, rtrim(regexp_extract(url, _PATH_AND_QUERY_PATTERN, 1), lit("/"))
    )


def url_sort_key(url: Column | str) -> Column:
    """Build a SURT-style key (``org,example,www)/path?query``) that sorts pages by site. Null without a host."""
    reversed_host = array_join(reverse(split(extract_host(url), r"\.")), ",")
    return concat(
        reversed_host, lit(")"), regexp_extract(url, _PATH_AND_QUERY_PATTERN, 1)
    )


def parse_base_url(base_url: Column) -> Column:
    """Parse a page's URL into components once, for reuse by all of its links. Null if it has no host."""
    components = [
        _extract_component(base_url, name).alias(name) for name in _COMPONENT_NAMES
    ]
    return when(extract_host(base_url).isNotNull(), struct(*components))


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` per RFC 3986. It is unchanged if it has a scheme or :func:`parse_base_url` returned null."""
    authority, path, query = (
        _extract_component(link, name) for name in ("authority", "path", "query")
    )
    base_path = base["path"]
    merged_path = concat(_remove_last_segment(base_path), lit("/"), path)
    is_same_document = link.rlike(r"\A(?:[?#]|\z)")
    full_path = let(
        when(link.startswith("/"), path).otherwise(merged_path), _remove_dot_segments
    )
    absolute_url = concat(
        base["scheme"],
        when(link.startswith("//"), authority).otherwise(base["authority"]),
        when(is_same_document, base_path).otherwise(full_path),
        when(is_same_document & ~link.startswith("?"), base["query"]).otherwise(query),
        _extract_component(link, "fragment"),
    )
    return when(link.rlike(_SCHEME_PATTERN) | base.isNull(), link).otherwise(
        absolute_url
    )


def _extract_component(url: Column, name: str) -> Column:
    return regexp_extract(url, _COMPONENTS_PATTERN, _COMPONENT_NAMES.index(name) + 1)


def _remove_last_segment(path: Column) -> Column:
    return left(path, length(path) - length(substring_index(path, "/", -1)) - 1)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "/..", _remove_last_segment(acc))
            .when(segment == "/.", acc)
            .otherwise(concat(acc, segment))
        )

    # A path ending in a dot segment refers to a directory, so add the trailing slash first.
    segments = regexp_extract_all(
        regexp_replace(path, r"(/\.\.?)\z", "$1/"), lit("(/[^/]*+)")
    )
    return when(
        path.contains("/."), aggregate(segments, lit(""), apply_segment)
    ).otherwise(path)
