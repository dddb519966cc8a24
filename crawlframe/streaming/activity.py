"""Crawl activity aggregated by capture time. Late-arriving rows are never dropped."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr
from pyspark.sql.streaming import StreamingQuery

from crawlframe.functions.fields import capture_epoch_seconds, is_http_error
from crawlframe.functions.once import with_column_once
from crawlframe.operators.captures import drop_missing_hosts, with_host
from crawlframe.scaling.scratch import materialize
from crawlframe.sources.datasets import Dataset, Layout
from crawlframe.streaming.batches import start_dataset_updates

LATE_AFTER_SECONDS = 30 * 86_400
VISIT_GAP_SECONDS = 1800

_DAY_KEY = ["collection", "day"]
_HOST_KEY = ["collection", "host"]
_VISIT_KEY = [*_HOST_KEY, "first_date"]


def daily_activity(captures: DataFrame) -> DataFrame:
    """Count captures, documents, failures and late arrivals per collection and day, in batch or streaming mode."""
    is_late = expr(
        f"unix_micros(parsed_at) > (seconds + {LATE_AFTER_SECONDS}) * 1000000"
    )
    return (
        _with_capture_seconds(captures)
        .groupBy("collection", expr("left(date, 8) AS day"))
        .agg(
            expr("count(*) AS capture_rows"),
            expr("count_if(content != '') AS documents"),
            expr("count(error_message) AS failures"),
            count_if(is_http_error()).alias("http_errors"),
            count_if(is_late).alias("late_rows"),
        )
    )


def stream_crawl_activity(
    captures: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``crawl_activity``. The streaming state is five counters per collection and day."""

    def upsert_activity(daily_counts: DataFrame, dataset: Dataset) -> None:
        dataset.upsert("crawl_activity", daily_counts, _DAY_KEY)

    return start_dataset_updates(daily_activity(captures), path, upsert_activity, every)


def host_visits(
    captures: DataFrame,
    earlier_visits: DataFrame | None = None,
    gap: int = VISIT_GAP_SECONDS,
) -> DataFrame:
    """Sessionize captures per host with a maximum gap of ``gap`` seconds, merging in ``earlier_visits``.

    Captures in the same ``gap``-second time bucket always belong to one visit, so they are pre-aggregated
    map-side. With the default gap, the window processes at most 48 buckets per day, even for a hot host.
    """
    host_captures = drop_missing_hosts(with_host(_with_capture_seconds(captures)))
    spans = host_captures.groupBy(
        *_HOST_KEY, expr(f"floor(seconds / {gap}) AS slot")
    ).agg(
        expr("min(date) AS first_date"),
        expr("max(date) AS last_date"),
        expr("count(*) AS capture_rows"),
        expr("count(error_message) AS failures"),
    )
    spans = (
        spans.drop("slot")
        if earlier_visits is None
        else spans.drop("slot").unionByName(earlier_visits)
    )

    host_window = Window.partitionBy(*_HOST_KEY).orderBy("first_date", "last_date")
    prev_end = F.max(capture_epoch_seconds("last_date")).over(
        host_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.withColumn(
        "starts_visit", capture_epoch_seconds("first_date") > prev_end + gap
    )
    return (
        flagged_spans.withColumn("visit", count_if("starts_visit").over(host_window))
        .groupBy(*_HOST_KEY, "visit")
        .agg(
            expr("min(first_date) AS first_date"),
            expr("max(last_date) AS last_date"),
            expr("sum(capture_rows) AS capture_rows"),
            expr("sum(failures) AS failures"),
        )
        .drop("visit")
    )


def stream_host_visits(
    captures: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``host_visits``, writing only changed rows. A late capture may merge two visits."""

    def upsert_visits(batch: DataFrame, dataset: Dataset) -> None:
        upserts, deletes = host_visits(batch), None
        if "host_visits" in dataset.tables:
            existing_visits = dataset.matching(
                "host_visits", with_host(batch), _HOST_KEY
            )
            merged_visits = materialize(host_visits(batch, existing_visits))
            upserts = merged_visits.join(
                existing_visits, merged_visits.columns, "left_anti"
            )
            deletes = existing_visits.join(merged_visits, _VISIT_KEY, "left_anti")
        dataset.upsert(
            "host_visits", upserts, _VISIT_KEY, Layout(found_by="host"), deletes
        )

    return start_dataset_updates(
        captures.select("collection", "url", "date", "error_message"),
        path,
        upsert_visits,
        every,
    )


def _with_capture_seconds(captures: DataFrame) -> DataFrame:
    return with_column_once(captures, "seconds", capture_epoch_seconds()).filter(
        "seconds IS NOT NULL"
    )
