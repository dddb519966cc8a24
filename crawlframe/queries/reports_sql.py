"""DuckDB SQL implementations of the reports, favoring readability over scalability."""

from crawlframe.queries.stages_sql import (
    BOOST,
    BYTE_LENGTH,
    CAPTURE_BOOSTS,
    CAPTURE_INLINKS,
    CAPTURE_TIME,
    CROSS_DOMAIN_LINKS,
    DEDUP_WITH_PERIODS,
    INDEXED,
    IS_HTTP_LINK,
    LATEST_DOCUMENTS,
    LINK_GRAPH,
    MEDIA_TYPE,
    OUTLINKS,
    PARSED_CAPTURES,
    SITES,
    URL_HOSTS,
    VALID_DATE,
    WEB_LINKS,
    substitute_captures,
    web_links_sql,
)

VALID_FETCHES = (
    f"FROM captures WHERE error_message IS NULL AND url IS NOT NULL AND {VALID_DATE}"
)

VALIDATION_COUNTS = f"""
WITH checked AS (
    SELECT collection, error_message IS NOT NULL AS parse_error, host IS NULL AS no_host,
           coalesce(digest, '') = '' AS no_digest, NOT {VALID_DATE} AS bad_date,
           NOT regexp_full_match(coalesce(code, '200'), '[0-9]{{3}}') AS bad_code,
           NOT regexp_full_match(coalesce(length, '0'), '[0-9]{{1,12}}') AS bad_length,
           parse_error OR no_host OR no_digest OR bad_date OR bad_code OR bad_length AS rejected,
           NOT rejected AS accepted
    FROM captures LEFT JOIN ({URL_HOSTS}) USING (url))
SELECT collection, rule, count(*) FILTER (holds) AS num
FROM checked
UNPIVOT (holds FOR rule IN (parse_error, no_host, no_digest, bad_date, bad_code, bad_length, rejected, accepted))
GROUP BY ALL"""

PARSE_FAILURES = """
SELECT f.*,
       (SELECT count(*) FROM captures c WHERE c.collection = f.collection AND c.archive = f.archive) AS archive_rows,
       EXISTS (FROM captures c
               WHERE c.collection = f.collection AND c.url = f.url AND c.error_message IS NULL) AS recovered
FROM (SELECT collection, archive, url, error_message, count(*) AS failures
      FROM captures WHERE error_message IS NOT NULL GROUP BY ALL) f"""

UNINDEXED_CAPTURES = f"""
SELECT p.url, p.digest,
       CASE WHEN p.url IS NULL THEN 'no_url' WHEN p.digest IS NULL THEN 'no_digest'
            WHEN p.digest IN (SELECT digest FROM captures WHERE content != '') THEN 'undated'
            ELSE 'no_document' END AS reason,
       capture_rows, boost IS NOT NULL AS boosted
FROM (SELECT url, digest, count(*) AS capture_rows FROM captures GROUP BY ALL) p
ANTI JOIN ({INDEXED}) USING (url, digest)
LEFT JOIN ({CAPTURE_BOOSTS}) b ON b.url = p.url AND b.digest IS NOT DISTINCT FROM p.digest"""

LINK_FILTER_FUNNEL = f"""
WITH sites AS MATERIALIZED ({SITES}),
judged AS (
    SELECT CASE WHEN error_message IS NOT NULL THEN 'failed_source' WHEN s.host IS NULL THEN 'hostless_source'
                WHEN {IS_HTTP_LINK} IS NOT TRUE THEN 'not_http' WHEN d.host IS NULL THEN 'hostless_target'
                WHEN s.host = d.host THEN 'same_host' WHEN s.domain = d.domain THEN 'same_domain'
                WHEN row_number() OVER (PARTITION BY src, dest, error_message) = 1 THEN 'kept' ELSE 'repeat' END AS fate
    FROM ({OUTLINKS}) LEFT JOIN sites s ON s.url = src LEFT JOIN sites d ON d.url = dest)
SELECT outcome, count(fate) AS num
FROM unnest(['failed_source', 'hostless_source', 'not_http', 'hostless_target', 'same_host', 'same_domain', 'kept',
             'repeat']) outcomes(outcome)
LEFT JOIN judged ON fate = outcome GROUP BY outcome"""

TOP_BOOSTED_PAGES = f"""
SELECT row_number() OVER (ORDER BY round(boost, 9) DESC, url)::INT AS position, *
FROM (SELECT DISTINCT url, domain, page_inlink_count, domain_inlink_count, {BOOST} AS boost FROM ({CAPTURE_INLINKS}))
WHERE boost > 1 QUALIFY position <= 100"""

DOMAIN_LINK_GRAPH = f"""
WITH pairs AS MATERIALIZED (
    SELECT src_domain, dest_domain, count(*) AS links,
           count(DISTINCT src) AS src_pages, count(DISTINCT dest) AS dest_pages
    FROM ({LINK_GRAPH}) GROUP BY ALL)
SELECT *, EXISTS (FROM pairs b WHERE b.src_domain = a.dest_domain AND b.dest_domain = a.src_domain) AS reciprocal
FROM pairs a"""

DOMAIN_PROFILES = f"""
WITH parsed AS MATERIALIZED ({PARSED_CAPTURES}), edges AS MATERIALIZED ({LINK_GRAPH}),
best AS (SELECT domain, max({BOOST}) AS max_boost FROM ({CAPTURE_INLINKS}) GROUP BY domain),
known AS (SELECT domain FROM parsed UNION SELECT src_domain FROM edges UNION SELECT dest_domain FROM edges)
SELECT domain, count(DISTINCT host) AS hosts, count(DISTINCT url) AS urls, count(url) AS versions,
       (SELECT count(DISTINCT src_domain) FROM edges WHERE dest_domain = domain) AS linking_domains,
       (SELECT count(DISTINCT dest_domain) FROM edges WHERE src_domain = domain) AS linked_domains, max_boost
FROM known LEFT JOIN parsed USING (domain) LEFT JOIN best USING (domain) GROUP BY domain, max_boost"""

UNCRAWLED_LINK_TARGETS = f"""
WITH parsed AS MATERIALIZED ({PARSED_CAPTURES})
SELECT dest AS url, dest_domain AS domain, count(*) AS inlinks, count(DISTINCT src_domain) AS linking_domains,
       dest_domain IN (SELECT p.domain FROM parsed p) AS domain_captured
FROM ({LINK_GRAPH}) WHERE dest NOT IN (SELECT p.url FROM parsed p) GROUP BY dest, dest_domain"""

ANCHOR_TEXTS = rf"""
SELECT dest, row_number() OVER (PARTITION BY dest ORDER BY linking_pages DESC, anchor_text)::INT AS position,
       anchor_text, linking_pages
FROM (SELECT dest, trim(regexp_replace(lower(text), '[ \t\n\f\r]+', ' ', 'g'), ' ') AS anchor_text,
             count(DISTINCT src) AS linking_pages
      FROM ({CROSS_DOMAIN_LINKS}) GROUP BY ALL)
WHERE anchor_text != '' QUALIFY position <= 5"""

DOMAIN_INLINKS_BY_YEAR = f"""
WITH seen AS MATERIALIZED (
    SELECT DISTINCT dest_domain AS domain, src_domain, left(date, 4)::INT AS year
    FROM ({CROSS_DOMAIN_LINKS}) WHERE {VALID_DATE})
SELECT domain, year, count(*) AS linking_domains, count(*) FILTER (year = since) AS new_domains,
       (SELECT count(DISTINCT src_domain) FROM seen e WHERE e.domain = s.domain AND e.year <= s.year) AS total_domains
FROM seen s JOIN (SELECT domain, src_domain, min(year) AS since FROM seen GROUP BY ALL) USING (domain, src_domain)
GROUP BY domain, year"""


def _normalized_url_sql(url: str, host: str) -> str:
    return f"{host} || rtrim(split_part(regexp_replace({url}, '^[^:]*://[^/?#]*', ''), '#', 1), '/')"


URL_VARIANT_INLINKS = f"""
SELECT url, normal_form, count(DISTINCT src) FILTER (dest = url) AS exact_inlinks,
       count(DISTINCT src) AS merged_inlinks, count(DISTINCT dest) AS spellings
FROM (SELECT DISTINCT url, {_normalized_url_sql("url", "host")} AS normal_form FROM ({PARSED_CAPTURES}))
JOIN ({LINK_GRAPH}) ON normal_form = {_normalized_url_sql("dest", "dest_host")}
GROUP BY url, normal_form HAVING merged_inlinks > exact_inlinks"""


def _domain_counts_sql(sections: str) -> str:
    return f"""SELECT dest_domain AS domain, count(DISTINCT src_domain) AS num
               FROM ({web_links_sql(sections)}) WHERE src_domain != dest_domain GROUP BY ALL"""


PRIVATE_SUFFIX_INLINKS = f"""
SELECT domain, coalesce(a.num, 0) AS icann_count, coalesce(b.num, 0) AS all_rules_count
FROM ({_domain_counts_sql("'icann'")}) a FULL JOIN ({_domain_counts_sql("'icann', 'private'")}) b USING (domain)
WHERE icann_count != all_rules_count"""

CRAWL_REPORT = f"""
SELECT collection, year, media_type, count(*) AS capture_rows, count(*) FILTER (content != '') AS documents,
       count(error_message) AS failures, count(DISTINCT url) AS urls, count(DISTINCT digest) AS digests,
       coalesce(sum({BYTE_LENGTH}), 0)::BIGINT AS total_bytes
FROM (SELECT *, if({VALID_DATE}, left(date, 4), 'unknown') AS year, coalesce({MEDIA_TYPE}, 'unknown') AS media_type
      FROM captures)
GROUP BY ROLLUP (collection, year, media_type)"""

DUPLICATE_CONTENT_GROUPS = f"""
SELECT digest, count(*) AS urls, count(DISTINCT domain) AS domains, first(url ORDER BY i.first_date, url) AS first_url,
       min(i.first_date) AS first_date, max(last_date) AS last_date, title
FROM ({INDEXED}) i LEFT JOIN ({SITES}) USING (url) GROUP BY digest, title HAVING urls > 1"""

DEDUP_SAVINGS = f"""
SELECT media_type, sum(date_count)::BIGINT AS fetches, count(*) AS versions, count(DISTINCT digest) AS digests,
       sum(size * date_count)::BIGINT AS fetched_bytes, sum(size)::BIGINT AS version_bytes,
       (sum(size) FILTER (is_first))::BIGINT AS unique_bytes, 1 - unique_bytes / nullif(fetched_bytes, 0) AS saved_share
FROM (SELECT *, coalesce({MEDIA_TYPE}, 'unknown') AS media_type, coalesce({BYTE_LENGTH}, 0) AS size,
             row_number() OVER (PARTITION BY digest) = 1 AS is_first
      FROM ({DEDUP_WITH_PERIODS}))
GROUP BY media_type"""

COLLECTION_OVERLAP = f"""
WITH parsed AS (FROM captures WHERE error_message IS NULL),
held AS (SELECT collection, 'url' AS kind, url AS value, 0 AS size FROM parsed
         UNION SELECT collection, 'digest', digest, max({BYTE_LENGTH}) OVER (PARTITION BY digest) FROM parsed)
SELECT a.collection AS collection_a, b.collection AS collection_b, count(*) FILTER (kind = 'url') AS shared_urls,
       count(*) FILTER (kind = 'digest') AS shared_digests, coalesce(sum(a.size), 0)::BIGINT AS shared_bytes
FROM held a JOIN held b USING (kind, value) WHERE a.collection < b.collection AND value != '' GROUP BY ALL"""

MIRROR_DOMAINS = f"""
WITH members AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY domain) AS size
    FROM (SELECT DISTINCT domain, digest FROM ({PARSED_CAPTURES}) WHERE digest != ''))
SELECT a.domain AS domain_a, b.domain AS domain_b, a.size AS digests_a, b.size AS digests_b, count(*) AS shared,
       shared / (digests_a + digests_b - shared) AS similarity
FROM members a JOIN members b USING (digest) WHERE a.domain < b.domain
GROUP BY a.domain, b.domain, a.size, b.size HAVING shared >= 3 AND similarity >= 0.5"""

OBSERVATIONS = f"""
SELECT *, digest != lag(digest) OVER (PARTITION BY url ORDER BY date) AS changed
FROM (SELECT url, date, min(digest) AS digest {VALID_FETCHES} AND digest IS NOT NULL GROUP BY ALL)"""

URL_VERSION_HISTORY = f"""
SELECT url, version, digest, min(date) AS first_date, max(date) AS last_date, count(*) AS observations,
       lead(min(date)) OVER (PARTITION BY url ORDER BY version) AS replaced_at
FROM (SELECT *, (count(*) FILTER (changed) OVER (PARTITION BY url ORDER BY date) + 1)::INT AS version
      FROM ({OBSERVATIONS}))
GROUP BY url, version, digest"""

COLLECTION_SNAPSHOT = substitute_captures(
    f"{VALID_FETCHES} AND date <= '20210701000000'",
    f"""SELECT c.url, c.date, digest, c.code, d.title, d.content
        FROM captures c LEFT JOIN ({LATEST_DOCUMENTS}) d USING (digest)
        QUALIFY row_number() OVER (PARTITION BY c.url ORDER BY c.date DESC, digest, c.code) = 1""",
)

BROKEN_LINKS = f"""
WITH fetches AS (
    SELECT url, date, min(code) AS code {VALID_FETCHES} AND regexp_full_match(code, '[0-9]{{3}}') GROUP BY ALL),
failing AS (FROM fetches QUALIFY bool_and(code BETWEEN '400' AND '599') OVER (PARTITION BY url ORDER BY date DESC))
SELECT url, arg_max(code, date) AS code, max(date) AS last_date, min(date) AS broken_since, linking_pages
FROM failing
JOIN (SELECT dest AS url, count(DISTINCT src) AS linking_pages
      FROM ({WEB_LINKS}) WHERE src != dest GROUP BY ALL) USING (url)
GROUP BY url, linking_pages"""

LINK_TARGET_CAPTURES = f"""
SELECT src, l.date AS src_date, dest, t.date AS dest_date, date_diff('second', l.instant, t.instant) AS drift_seconds
FROM (SELECT DISTINCT src, date, dest, {CAPTURE_TIME} AS instant FROM ({WEB_LINKS}) WHERE {VALID_DATE}) l
LEFT JOIN (SELECT DISTINCT url, date, {CAPTURE_TIME} AS instant {VALID_FETCHES}) t ON url = dest
QUALIFY row_number() OVER (PARTITION BY src, src_date, dest ORDER BY abs(drift_seconds), dest_date) = 1"""

LINK_LIFETIMES = f"""
WITH observed AS (
    SELECT DISTINCT url, digest, date FROM ({VALID_FETCHES})
    SEMI JOIN (FROM captures WHERE error_message IS NULL AND (content != '' OR len(outlinks) > 0)) USING (url, digest)),
seen AS (
    SELECT src, dest, min(o.date) AS first_seen, max(o.date) AS last_seen, count(DISTINCT o.date) AS sightings
    FROM ({CROSS_DOMAIN_LINKS}) l JOIN observed o ON url = src AND o.digest = l.digest GROUP BY ALL)
SELECT *, (SELECT min(date) FROM observed WHERE url = src AND date > last_seen) AS removed_at FROM seen"""
