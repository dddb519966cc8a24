"""DuckDB reference queries for merges, comparing a full build of the initial load with one of all captures."""

from crawlframe.queries.stages_sql import (
    DEDUP_CAPTURES,
    INDEX_DOCUMENTS,
    INLINK_COUNTS,
    POSTING_TOTALS,
    substitute_captures,
)

EARLIER_LOAD = "FROM captures WHERE parsed_at < TIMESTAMPTZ '2023-01-01 00:00:00+00'"

MERGED_DEDUP = f"""
SELECT a.url, a.digest, a.title, a.code, a.content, a.dates,
       CASE WHEN b.digest IS NULL THEN 'inserted' WHEN a IS DISTINCT FROM b THEN 'updated'
            ELSE 'unchanged' END AS change
FROM ({DEDUP_CAPTURES}) a
LEFT JOIN ({substitute_captures(EARLIER_LOAD, DEDUP_CAPTURES)}) b
       ON a.url IS NOT DISTINCT FROM b.url AND a.digest = b.digest"""

MERGED_INLINK_COUNTS = f"""
SELECT level, target, coalesce(b.num, 0) AS num_before, a.num
FROM ({INLINK_COUNTS}) a LEFT JOIN ({substitute_captures(EARLIER_LOAD, INLINK_COUNTS)}) b USING (level, target)"""

UPSERTED_INDEX = f"""
SELECT url, digest,
       CASE WHEN b.key IS NULL THEN 'add'
            WHEN [a.title, a.keywords, a.description, a.content, a.boiled]
                 IS DISTINCT FROM [b.title, b.keywords, b.description, b.content, b.boiled] THEN 'reindex'
            WHEN [a.length, a.code, a.type, a.dates] IS DISTINCT FROM [b.length, b.code, b.type, b.dates]
                 OR abs(a.boost - b.boost) > 1e-12 THEN 'update'
            ELSE 'keep' END AS action,
       b.boost AS boost_before, a.boost, token_count
FROM ({INDEX_DOCUMENTS}) a
JOIN ({POSTING_TOTALS}) USING (url, digest)
LEFT JOIN ({substitute_captures(EARLIER_LOAD, INDEX_DOCUMENTS)}) b USING (url, digest)"""

REMAINING_CAPTURES = """
FROM captures ANTI JOIN (
    SELECT collection, name AS archive FROM stored_files WHERE folder = 'parsed'
    EXCEPT SELECT collection, name FROM stored_files WHERE folder = 'warcs') USING (collection, archive)"""

_WITH_TOTALS = f"FROM ({INDEX_DOCUMENTS}) JOIN ({POSTING_TOTALS}) USING (url, digest)"

INDEX_AFTER_WITHDRAWAL = f"""
SELECT url, digest, a.key IS NULL AS removed, a.title, a.dates, b.boost AS boost_before, a.boost, token_count
FROM ({INDEX_DOCUMENTS}) b LEFT JOIN ({substitute_captures(REMAINING_CAPTURES, _WITH_TOTALS)}) a USING (url, digest)"""
