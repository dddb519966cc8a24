"""DuckDB SQL implementations of the search queries."""

from crawlframe.queries.stages_sql import (
    INDEX_DOCUMENTS,
    INDEXED,
    MEDIA_TYPE,
    SITES,
    TERM_FREQUENCIES,
    VALID_DATE,
    tokenize_sql,
)

REQUEST_TERMS = f"SELECT request_id, unnest(list_distinct({tokenize_sql('query_text')})) AS term FROM search_requests"

TERM_STATISTICS = f"""
SELECT field, term, count(*) AS doc_freq, count(DISTINCT digest) AS digest_freq, sum(tf)::BIGINT AS total_tf,
       max(tf) AS max_tf, ln(1 + ((SELECT count(*) {INDEXED}) - doc_freq + 0.5) / (doc_freq + 0.5)) AS idf
FROM ({TERM_FREQUENCIES}) GROUP BY field, term"""

MATCH_SCORES = f"""
WITH indexed AS MATERIALIZED (SELECT url, digest, boost FROM ({INDEX_DOCUMENTS})),
pooled AS (
    SELECT *, sum(tf) OVER (PARTITION BY url, digest) AS tokens, count(*) OVER (PARTITION BY term) AS df,
           sum(tf) OVER () AS all_tokens, (SELECT count(*) FROM indexed) AS n
    FROM (SELECT url, digest, term, sum(tf)::DOUBLE AS tf FROM ({TERM_FREQUENCIES}) GROUP BY ALL))
SELECT request_id, url, digest,
       sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * tokens / (all_tokens / n))))
           AS text_score,
       boost, text_score * boost AS score
FROM pooled JOIN ({REQUEST_TERMS}) USING (term) JOIN indexed USING (url, digest)
GROUP BY request_id, url, digest, boost"""

BOOSTED_SEARCH = f"""
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, url, digest)::INT AS position,
       url, digest, text_score, boost, score
FROM ({MATCH_SCORES}) QUALIFY position <= 10"""

PHRASE_SEARCH = f"""
WITH texts AS MATERIALIZED (SELECT url, digest, {tokenize_sql("content")} AS words {INDEXED}),
places AS (SELECT url, digest, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
phrases AS (SELECT request_id, {tokenize_sql("query_text")} AS phrase FROM search_requests),
wanted AS (SELECT request_id, len(phrase) AS size, unnest(phrase) AS word, generate_subscripts(phrase, 1) AS nth
           FROM phrases WHERE len(phrase) > 1),
starts AS (SELECT request_id, url, digest, place - nth + 1 AS start FROM places JOIN wanted USING (word)
           GROUP BY request_id, url, digest, start, size HAVING count(*) = size)
SELECT request_id, url, digest, count(*) AS occurrences, min(start) AS first_position FROM starts GROUP BY ALL"""

SEARCH_FACETS = f"""
WITH wanted AS (SELECT *, count(*) OVER (PARTITION BY request_id) AS size FROM ({REQUEST_TERMS})),
found AS (SELECT request_id, url, digest FROM ({TERM_FREQUENCIES}) JOIN wanted USING (term)
          GROUP BY request_id, url, digest, size HAVING count(DISTINCT term) = size),
indexed AS MATERIALIZED ({INDEXED}),
years AS (SELECT DISTINCT url, digest, left(date, 4) AS year FROM captures WHERE {VALID_DATE}),
facets AS (
    SELECT url, digest, 'domain' AS facet, domain AS value FROM indexed LEFT JOIN ({SITES}) USING (url)
    UNION ALL SELECT url, digest, 'media_type', {MEDIA_TYPE} FROM indexed
    UNION ALL SELECT url, digest, 'year', year FROM indexed LEFT JOIN years USING (url, digest))
SELECT request_id, facet, coalesce(value, 'unknown') AS facet_value, count(*) AS hits
FROM found JOIN facets USING (url, digest) GROUP BY ALL"""

SEARCH_QUALITY = f"""
WITH judged AS (SELECT request_id, url, avg(grade) AS gain
                FROM search_judgments SEMI JOIN search_requests USING (request_id)
                WHERE grade IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT request_id, gain,
           row_number() OVER (PARTITION BY request_id
                              ORDER BY round(coalesce(max(text_score), 0), 6) DESC, url) AS plain,
           row_number() OVER (PARTITION BY request_id ORDER BY round(coalesce(max(score), 0), 6) DESC, url) AS boosted,
           row_number() OVER (PARTITION BY request_id ORDER BY gain DESC) AS ideal
    FROM judged LEFT JOIN ({MATCH_SCORES}) USING (request_id, url) GROUP BY request_id, url, gain),
gains AS (
    SELECT request_id, count(*) AS judged, sum(gain / log2(plain + 1)) FILTER (plain <= 10) AS plain_gain,
           sum(gain / log2(boosted + 1)) FILTER (boosted <= 10) AS boosted_gain,
           nullif(sum(gain / log2(ideal + 1)) FILTER (ideal <= 10), 0) AS ideal_gain
    FROM ranked GROUP BY request_id)
SELECT request_id, judged, plain_gain / ideal_gain AS ndcg_plain, boosted_gain / ideal_gain AS ndcg_boosted
FROM gains"""
