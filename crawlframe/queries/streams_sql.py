"""DuckDB SQL equivalents of the streaming queries' final output tables."""

from crawlframe.queries.exchange_sql import VALID_CAPTURES
from crawlframe.queries.stages_sql import (
    CAPTURE_TIME,
    DEDUP_CAPTURES,
    PARSED_CAPTURES,
    URL_HOSTS,
    VALID_DATE,
    substitute_captures,
)

JSON_CAPTURES = substitute_captures(VALID_CAPTURES, PARSED_CAPTURES)

STREAMED_DEDUP = (
    f"SELECT url, digest, title, code, type, content, dates FROM ({DEDUP_CAPTURES})"
)

CRAWL_ACTIVITY = f"""
SELECT collection, left(date, 8) AS day, count(*) AS capture_rows, count(*) FILTER (content != '') AS documents,
       count(error_message) AS failures, count(*) FILTER (regexp_full_match(code, '[45][0-9][0-9]')) AS http_errors,
       count(*) FILTER (epoch_us(parsed_at) > epoch_us({CAPTURE_TIME} + INTERVAL 30 DAY)) AS late_rows
FROM captures WHERE {VALID_DATE} GROUP BY ALL"""

HOST_VISITS = f"""
WITH moments AS (SELECT collection, host, date, epoch({CAPTURE_TIME}) AS instant,
                        count(*) AS num, count(error_message) AS failed
                 FROM captures JOIN ({URL_HOSTS}) USING (url) WHERE host IS NOT NULL AND {VALID_DATE} GROUP BY ALL),
gaps AS (SELECT *, instant - lag(instant) OVER (PARTITION BY collection, host ORDER BY date) AS gap FROM moments),
visits AS (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY collection, host ORDER BY date) AS visit FROM gaps)
SELECT collection, host, min(date) AS first_date, max(date) AS last_date, sum(num)::BIGINT AS capture_rows,
       sum(failed)::BIGINT AS failures
FROM visits GROUP BY collection, host, visit"""
