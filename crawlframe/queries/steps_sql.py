"""DuckDB SQL implementations of the individual operators."""

from crawlframe.queries.exchange_sql import VALID_CAPTURES
from crawlframe.queries.stages_sql import (
    BOOST,
    CAPTURE_BOOSTS,
    CAPTURE_INLINKS,
    CROSS_DOMAIN_LINKS,
    DEDUP_CAPTURES,
    HOST_DOMAINS,
    INLINK_COUNTS,
    IS_HTTP_LINK,
    OUTLINKS,
    PARSED_CAPTURES,
    URL_HOSTS,
    WEB_LINKS,
    join_inlink_counts_sql,
)

RECORDS_AS_CAPTURES = """
SELECT url, digest, date, NULL::TEXT AS title, NULL::TEXT AS keywords, NULL::TEXT AS description, length, code,
       NULL::TEXT AS content, NULL::TEXT AS boiled, type, error_message, NULL::TEXT AS collection, archive,
       NULL::INT AS outlink_count
FROM archive_records"""

PARSED_FETCHES = "SELECT url, digest, date FROM captures WHERE error_message IS NULL"
FETCHES_WITH_TEXT = (
    "SELECT url, digest, date, content FROM captures WHERE length(content) > 0"
)
DATED_FETCHES = "SELECT url, digest, date FROM captures WHERE length(date) > 0"
TRUNCATED_TEXTS = """
SELECT url, digest, date, left(content, 100000) AS content, left(boiled, 100000) AS boiled FROM captures"""

VERSIONS = "SELECT DISTINCT url, digest FROM captures"
KEYED_VERSIONS = f"SELECT *, url || ' ' || digest AS key FROM ({VERSIONS})"
LABELLED_VERSIONS = f"SELECT *, 'all' AS collection FROM ({KEYED_VERSIONS})"
VERSION_HOSTS = f"SELECT * FROM ({VERSIONS}) LEFT JOIN ({URL_HOSTS}) USING (url)"
VERSIONS_WITH_HOST = f"SELECT * FROM ({VERSION_HOSTS}) WHERE host IS NOT NULL"
VERSION_DOMAINS = f"SELECT url, digest, host, domain FROM ({VERSION_HOSTS}) JOIN ({HOST_DOMAINS}) USING (host)"
VERSION_REGISTRABLE_DOMAINS = f"""
SELECT url, digest, host, if(fallback, NULL, domain) AS domain
FROM ({VERSION_HOSTS}) JOIN ({HOST_DOMAINS}) USING (host)"""

_LINK_URLS = "SELECT url, digest, date, [link.url FOR link IN outlinks IF link.url IS NOT NULL] AS urls FROM captures"
OUTLINK_URLS = f"SELECT url, digest, date, array_to_string(urls, ' ') AS outlink_urls FROM ({_LINK_URLS})"
DISTINCT_OUTLINK_URLS = f"""
SELECT url, digest, date,
       array_to_string([dest FOR dest, i IN urls IF list_position(urls, dest) = i], ' ') AS outlink_urls
FROM ({_LINK_URLS})"""

ALL_LINKS = f"SELECT src AS url, digest, date, dest FROM ({OUTLINKS})"
HTTP_LINKS = f"SELECT * FROM ({ALL_LINKS}) WHERE {IS_HTTP_LINK}"
LINKS_LEAVING_HOST = f"SELECT src, src_host, dest, dest_host FROM ({WEB_LINKS}) WHERE src_host != dest_host"
LINKS_LEAVING_DOMAIN = (
    f"SELECT * EXCLUDE (digest, date, text) FROM ({CROSS_DOMAIN_LINKS})"
)

PAGE_INLINKS = f"SELECT target AS url, num FROM ({INLINK_COUNTS}) WHERE level = 'page'"
DOMAIN_INLINKS = (
    f"SELECT target AS domain, num FROM ({INLINK_COUNTS}) WHERE level = 'domain'"
)
CAPTURES_WITH_PAGE_INLINKS = f"SELECT url, digest, host, domain, page_inlink_count FROM ({join_inlink_counts_sql(PARSED_CAPTURES)})"
CAPTURES_WITH_DOMAIN_INLINKS = f"SELECT domain, url, digest, host, domain_inlink_count FROM ({join_inlink_counts_sql(PARSED_CAPTURES)})"

DEFAULTED_COUNTS = f"""
SELECT * REPLACE (coalesce(page_inlink_count, 1) AS page_inlink_count,
                  coalesce(domain_inlink_count, 1) AS domain_inlink_count)
FROM ({CAPTURE_INLINKS})"""
ALL_BOOSTS = f"SELECT *, {BOOST} AS boost FROM ({DEFAULTED_COUNTS})"
NON_NEUTRAL_BOOSTS = f"SELECT * FROM ({ALL_BOOSTS}) WHERE page_inlink_count > 1 OR domain_inlink_count > 1"
BOOSTED_DEDUP = f"""
SELECT d.*, coalesce(boost, 1) AS boost FROM ({DEDUP_CAPTURES}) d LEFT JOIN ({CAPTURE_BOOSTS}) USING (url, digest)"""

DECODED_JSON = f"SELECT * EXCLUDE (outlinks), len(outlinks)::INT AS outlink_count FROM ({VALID_CAPTURES})"
ENCODED_JSON = f"""
SELECT coalesce(url || ' ' || digest, '') AS key, json_merge_patch('{{}}', to_json(parsed))::TEXT AS value
FROM ({PARSED_CAPTURES}) parsed"""
STORED_CAPTURES = "SELECT * EXCLUDE (outlinks, parsed_at), len(outlinks)::INT AS outlink_count FROM captures"
