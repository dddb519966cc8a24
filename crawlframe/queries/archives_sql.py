"""DuckDB reference queries for archive ingestion."""

from crawlframe.queries.stages_sql import MEDIA_TYPE

DELIVERY_OUTCOMES = """
SELECT delivery_id, collection, name,
       CASE WHEN name NOT LIKE '%.gz' THEN 'ignored'
            WHEN (collection, name) IN (SELECT (collection, name) FROM stored_files WHERE folder = 'warcs')
                 THEN 'already_stored'
            WHEN row_number() OVER (PARTITION BY collection, name ORDER BY delivered_at, delivery_id) = 1
                 THEN 'admitted'
            ELSE 'repeat' END AS outcome
FROM incoming_files"""

PENDING_ARCHIVES = """
SELECT collection, name, size_bytes
FROM stored_files ANTI JOIN (FROM stored_files WHERE folder = 'parsed') USING (collection, name)
WHERE folder = 'warcs' AND name LIKE '%.gz'"""

ARCHIVE_COUNTS = """
WITH known AS (SELECT collection FROM crawl_collections
               UNION SELECT collection FROM incoming_files UNION SELECT collection FROM stored_files),
files AS (SELECT collection, name, 'incoming' AS stage, octet_length(content) AS size_bytes FROM incoming_files
          UNION ALL
          SELECT collection, name, CASE folder WHEN 'warcs' THEN 'admitted' WHEN 'parsed' THEN 'parsed' END, size_bytes
          FROM stored_files)
SELECT collection, stage, count(name) AS num, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM (SELECT collection, unnest(['incoming', 'admitted', 'parsed']) AS stage FROM known)
LEFT JOIN (FROM files WHERE name LIKE '%.gz') USING (collection, stage)
GROUP BY ALL"""

TRUNCATED_PAYLOADS = f"""
SELECT record_id, media_type, octet_length(payload) AS payload_bytes, octet_length(kept) AS kept_bytes,
       sha256(kept) AS kept_sha256, coalesce(kept_bytes < payload_bytes, false) AS truncated
FROM (SELECT *, {MEDIA_TYPE} AS media_type,
             CASE WHEN media_type = 'text/plain' THEN payload[:10000000] ELSE payload END AS kept
      FROM archive_records)"""
