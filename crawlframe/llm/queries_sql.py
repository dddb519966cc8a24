"""DuckDB equivalents of the parts of ``queries.py`` that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

ARCHIVED_RECORDS = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
               min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
               payload_bytes >= 100 AND page_id > first_id AS repeats
        FROM pages)
    SELECT page_id, payload_bytes, payload_digest, if(repeats, 'revisit', 'response') AS record_type,
           if(repeats, first_id, NULL) AS refers_to
    FROM payloads"""

REPEATED_WORD_COUNTS = f"""
    WITH words AS (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents)),
    windows AS (
        SELECT *, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS passage FROM words
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
    copies AS (
        SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS is_copy FROM windows),
    judged AS (
        SELECT *, bool_or(is_copy) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS lost FROM copies)
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (lost) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT lost), '')) AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

DOCUMENT_AND_SOURCE_SIZES = f"""
    SELECT doc_id, len({_WORDS_SQL}) AS size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
    FROM documents"""
