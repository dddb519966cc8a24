"""DuckDB SQL implementations of the index build stages, plus SQL fragments shared with other queries."""

DOCUMENT_COLUMNS = "title, keywords, description, length, code, content, boiled, type"

# DuckDB accepts leap seconds and year 0, so a valid date must also round-trip through parsing and formatting.
CAPTURE_TIME = "try_strptime(date, '%Y%m%d%H%M%S')"
VALID_DATE = f"""coalesce(regexp_full_match(date, '[0-9]{{14}}') AND date >= '0001'
                          AND strftime({CAPTURE_TIME}, '%Y%m%d%H%M%S') = date, false)"""
BYTE_LENGTH = (
    "CASE WHEN regexp_full_match(length, '[0-9]{1,12}') THEN length::BIGINT END"
)
MEDIA_TYPE = "nullif(lower(trim(split_part(type, ';', 1), ' ')), '')"
IS_HTTP_LINK = (
    r"regexp_full_match(dest, '[hH][tT][tT][pP][sS]?://[^\n\r\x{85}\x{2028}\x{2029}]*')"
)


def tokenize_sql(text: str) -> str:
    return rf"[lower(term) FOR term IN regexp_extract_all({text}, '[\p{{L}}\p{{N}}]+')]"


def hosts_sql(urls_query: str) -> str:
    """Build SQL that selects ``(url, host)`` for the URLs returned by ``urls_query``."""
    return rf"""
    SELECT url, nullif(lower(CASE WHEN server LIKE '[%]%' THEN left(server, strpos(server, ']'))
                                  ELSE split_part(server, ':', 1) END), '') AS host
    FROM (SELECT DISTINCT url,
                 split_part(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1), '@', -1) AS server
          FROM ({urls_query}) WHERE url IS NOT NULL)"""


def domains_sql(hosts_query: str, sections: str = "'icann'") -> str:
    """Build SQL that selects ``(host, domain, fallback)`` by matching each input host against every suffix rule."""
    return f"""
    WITH names AS (SELECT DISTINCT host, string_split(host, '.') AS labels FROM ({hosts_query}) WHERE host IS NOT NULL),
    rules AS (SELECT rule LIKE '!%' AS excepts, string_split(ltrim(rule, '!'), '.') AS parts
              FROM suffix_rules WHERE section IN ({sections})),
    matched AS (
        SELECT host, coalesce(max(len(parts)) FILTER (excepts), max(len(parts)) + 1) AS wanted
        FROM names JOIN rules ON parts[-1] IN ('*', labels[-1]) AND len(parts) <= len(labels)
        WHERE list_bool_and([parts[-i] IN ('*', labels[-i]) FOR i IN range(1, len(parts) + 1)])
        GROUP BY host)
    SELECT host, CASE WHEN wanted <= len(labels) THEN array_to_string(labels[-wanted:], '.') ELSE host END AS domain,
           (wanted <= len(labels)) IS NOT TRUE AS fallback
    FROM names LEFT JOIN matched USING (host)"""


def sites_sql(urls_query: str, sections: str = "'icann'") -> str:
    """Build SQL that selects ``(url, host, domain)`` for the URLs from ``urls_query`` that have a host."""
    return f"""
    WITH located AS MATERIALIZED ({hosts_sql(urls_query)})
    SELECT url, host, domain FROM located JOIN ({domains_sql("FROM located", sections)}) USING (host)"""


def substitute_captures(captures_query: str, query: str) -> str:
    """Wrap ``query`` so that it reads from ``captures_query`` instead of the ``captures`` table."""
    return f"WITH chosen AS MATERIALIZED ({captures_query}) FROM (WITH captures AS (FROM chosen) FROM ({query}))"


ALL_URLS = "SELECT url FROM captures UNION SELECT unnest(outlinks).url FROM captures"
URL_HOSTS = hosts_sql(ALL_URLS)
HOST_DOMAINS = domains_sql(URL_HOSTS)
SITES = sites_sql(ALL_URLS)

PARSED_CAPTURES = f"""
SELECT DISTINCT url, digest, host, domain
FROM captures JOIN ({sites_sql("FROM captures")}) USING (url) WHERE error_message IS NULL"""

OUTLINKS = """
SELECT url AS src, digest, date, error_message, link.url AS dest, link.text
FROM (SELECT url, digest, date, error_message, unnest(outlinks) AS link FROM captures)"""


def web_links_sql(sections: str = "'icann'") -> str:
    return f"""
    WITH sites AS MATERIALIZED ({sites_sql(ALL_URLS, sections)})
    SELECT src, s.host AS src_host, s.domain AS src_domain, dest, d.host AS dest_host, d.domain AS dest_domain,
           digest, date, text
    FROM ({OUTLINKS}) JOIN sites s ON s.url = src JOIN sites d ON d.url = dest
    WHERE error_message IS NULL AND {IS_HTTP_LINK}"""


WEB_LINKS = web_links_sql()
CROSS_DOMAIN_LINKS = f"FROM ({WEB_LINKS}) WHERE src_domain != dest_domain"
LINK_GRAPH = f"SELECT DISTINCT src, src_host, src_domain, dest, dest_host, dest_domain FROM ({CROSS_DOMAIN_LINKS})"

INLINK_COUNTS = f"""
WITH edges AS MATERIALIZED ({LINK_GRAPH})
SELECT 'page' AS level, dest AS target, count(*) AS num FROM edges GROUP BY dest
UNION ALL SELECT 'domain', dest_domain, count(DISTINCT src_domain) FROM edges GROUP BY dest_domain"""


def join_inlink_counts_sql(pages_query: str) -> str:
    return f"""
    WITH counts AS MATERIALIZED ({INLINK_COUNTS})
    SELECT linked.*, p.num AS page_inlink_count, d.num AS domain_inlink_count
    FROM ({pages_query}) linked
    LEFT JOIN (FROM counts WHERE level = 'page') p ON p.target = url
    LEFT JOIN (FROM counts WHERE level = 'domain') d ON d.target = domain"""


CAPTURE_INLINKS = f"""
SELECT url, digest, page_inlink_count, domain, domain_inlink_count FROM ({join_inlink_counts_sql(PARSED_CAPTURES)})"""

BOOST = "1 + log10(coalesce(page_inlink_count, 1)) / 2 + log10(coalesce(domain_inlink_count, 1)) / 10"
CAPTURE_BOOSTS = (
    f"SELECT url, digest, {BOOST} AS boost FROM ({CAPTURE_INLINKS}) WHERE boost > 1"
)

CAPTURE_DATES = """
SELECT url, digest, string_agg(date, ',' ORDER BY date) AS dates, count(*) AS date_count,
       min(date) AS first_date, max(date) AS last_date
FROM (SELECT DISTINCT url, digest, date FROM captures WHERE date != '') GROUP BY url, digest"""

LATEST_DOCUMENTS = f"""
SELECT digest, url, date, {DOCUMENT_COLUMNS}
FROM (SELECT * REPLACE (left(content, 100000) AS content, left(boiled, 100000) AS boiled) FROM captures)
WHERE content != '' AND digest IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY digest ORDER BY date DESC NULLS LAST, url, {DOCUMENT_COLUMNS}) = 1"""

DEDUP_WITH_PERIODS = f"""
SELECT h.*, {DOCUMENT_COLUMNS} FROM ({CAPTURE_DATES}) h JOIN ({LATEST_DOCUMENTS}) USING (digest)"""
DEDUP_CAPTURES = (
    f"SELECT url, digest, {DOCUMENT_COLUMNS}, dates FROM ({DEDUP_WITH_PERIODS})"
)
INDEXED = f"FROM ({DEDUP_WITH_PERIODS}) WHERE url IS NOT NULL"

INDEX_DOCUMENTS = f"""
SELECT 'all' AS collection, url || ' ' || digest AS key, url, digest, {DOCUMENT_COLUMNS}, dates, coalesce(boost, 1) AS boost
FROM ({INDEXED}) LEFT JOIN ({CAPTURE_BOOSTS}) USING (url, digest)"""

TERM_FREQUENCIES = f"""
SELECT url, digest, field, term, count(*) AS tf
FROM (SELECT url, digest, field, unnest({tokenize_sql("text")}) AS term
      FROM ({INDEXED}) UNPIVOT (text FOR field IN (title, keywords, description, content, boiled)))
GROUP BY ALL"""
INDEX_POSTINGS = f"SELECT 'all' AS collection, field, term, url || ' ' || digest AS key, tf FROM ({TERM_FREQUENCIES})"

POSTING_TOTALS = f"""
SELECT url, digest, count(tf) AS posting_count, coalesce(sum(tf), 0)::BIGINT AS token_count
FROM ({INDEXED}) LEFT JOIN ({TERM_FREQUENCIES}) USING (url, digest) GROUP BY url, digest"""
