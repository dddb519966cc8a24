"""Reports on how pages and links change over time. No window in this module spans a URL's full history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, isnull, when

from crawlframe.functions.fields import (
    capture_epoch_seconds,
    is_valid_status_code,
    is_http_error,
)
from crawlframe.functions.suffixes import SuffixRules
from crawlframe.operators.captures import drop_failed, filter_valid_fetches
from crawlframe.operators.dedup import get_latest_documents
from crawlframe.operators.links import extract_cross_domain_links, extract_web_links
from crawlframe.scaling.joins import lookup_join, salted_lookup_join
from crawlframe.scaling.scratch import materialize
from crawlframe.scaling.timelines import preceding, later, with_running_aggregates
from crawlframe.scaling.tops import top_per_group


def get_observations(captures: DataFrame) -> DataFrame:
    """Return each ``(url, date)`` with its minimum ``digest``, ``previous`` observation and ``seen_before`` count."""
    fetches = filter_valid_fetches(captures).filter("digest IS NOT NULL")
    deduplicated = materialize(
        fetches.groupBy("url", "date").agg(expr("min(digest) AS digest"))
    )
    return with_running_aggregates(
        deduplicated,
        previous=preceding("max", "struct(date, digest)"),
        seen_before=preceding("sum", "1"),
    )


def url_version_history(captures: DataFrame) -> DataFrame:
    """Group each URL's consecutive observations of the same digest into numbered versions with date ranges."""
    observations = materialize(get_observations(captures))
    version_starts = observations.filter("NOT digest <=> previous.digest")
    versions = with_running_aggregates(
        version_starts,
        runs_before=preceding("sum", "1"),
        following=later(
            "min", "struct(date, previous.date AS date_before, seen_before)"
        ),
    )
    totals = observations.groupBy("url").agg(
        expr("max(date) AS final_date"), expr("count(*) AS total")
    )
    return lookup_join(versions, totals, "url", "inner").selectExpr(
        "url",
        "CAST(runs_before + 1 AS int) AS version",
        "digest",
        "date AS first_date",
        "nvl(following.date_before, final_date) AS last_date",
        "nvl(following.seen_before, total) - seen_before AS observations",
        "following.date AS replaced_at",
    )


def collection_snapshot(captures: DataFrame, at: str) -> DataFrame:
    """Return each URL's latest capture as of ``at`` (``yyyyMMddHHmmss``), with revisits resolved to their text."""
    fetches = filter_valid_fetches(captures.filter(col("date") <= at))
    newest_first = [desc("date"), asc_nulls_last("digest"), asc_nulls_last("code")]
    latest_fetches = top_per_group(
        fetches.select("url", "date", "digest", "code"), ["url"], newest_first, 1
    )
    documents = get_latest_documents(fetches, last_field="content").select(
        "digest", "title", "content"
    )
    resolved = salted_lookup_join(
        latest_fetches, documents, ["digest"], "left", like=captures
    )
    return resolved.select("url", "date", "digest", "code", "title", "content")


def broken_links(captures: DataFrame) -> DataFrame:
    """Return linked URLs whose latest fetch was an HTTP error, with the date the consecutive errors began."""
    valid_responses = filter_valid_fetches(captures).filter(is_valid_status_code())
    fetches = materialize(
        valid_responses.groupBy("url", "date").agg(expr("min(code) AS code"))
    )
    latest = fetches.groupBy("url").agg(
        expr("max_by(code, date) AS code"),
        expr("max(date) AS last_date"),
        F.max(when(is_http_error(), "").otherwise(col("date"))).alias("last_good"),
    )
    trailing_errors = lookup_join(
        fetches.drop("code"), latest.filter(is_http_error()), "url", "inner"
    ).filter("date > last_good")
    broken_urls = trailing_errors.groupBy("url", "code", "last_date").agg(
        expr("min(date) AS broken_since")
    )
    inlinks = (
        extract_web_links(captures).filter("src != dest").groupBy(expr("dest AS url"))
    )
    return broken_urls.join(
        inlinks.agg(expr("count(DISTINCT src) AS linking_pages")), "url"
    )


def link_target_captures(captures: DataFrame) -> DataFrame:
    """Match each archived link to the capture of its target that is nearest in time. Ties go to the earlier capture.

    Links and captures are unioned into one timeline per target, so the cost for a page with many
    inlinks and many captures is proportional to their sum rather than their product.
    """
    fetches = filter_valid_fetches(captures)
    links = materialize(
        extract_web_links(fetches, carry=["date"])
        .selectExpr("src", "dest AS url", "date")
        .distinct()
    )
    events = links.selectExpr("url", "date", "false AS captured").union(
        fetches.selectExpr("url", "date", "true")
    )
    timeline = materialize(
        events.groupBy("url", "date").agg(expr("any(captured) AS captured"))
    )
    capture_date = "if(captured, date, NULL)"
    adjacent_captures = with_running_aggregates(
        timeline,
        before=preceding("max", capture_date),
        after=later("min", capture_date),
    )

    event_time = capture_epoch_seconds()
    after_is_nearer = isnull("before") | (
        capture_epoch_seconds("after") - event_time
        < event_time - capture_epoch_seconds("before")
    )
    nearest_date = (
        when(col("captured"), col("date"))
        .when(after_is_nearer, col("after"))
        .otherwise(col("before"))
    )
    resolved = lookup_join(
        links,
        adjacent_captures.select("url", "date", nearest_date.alias("dest_date")),
        ["url", "date"],
        "inner",
    )
    return resolved.selectExpr(
        "src", "date AS src_date", "url AS dest", "dest_date"
    ).withColumn(
        "drift_seconds",
        capture_epoch_seconds("dest_date") - capture_epoch_seconds("src_date"),
    )


def link_lifetimes(captures: DataFrame, rules: SuffixRules) -> DataFrame:
    """Return the first-seen, last-seen and removal dates of each cross-domain link, taking revisits into account.

    Dates are aggregated per version before the join to its links, which avoids join fan-out.
    If a URL has several versions on one date, that date is counted for the version with the most
    links, and then only for links in the other versions that are missing from it.
    """
    valid_captures = drop_failed(captures).filter("digest IS NOT NULL")
    raw_links = extract_cross_domain_links(
        valid_captures, rules, carry=["digest"]
    ).selectExpr("src AS url", "digest", "dest")
    links = materialize(raw_links.distinct())
    observations = materialize(_summarize_version_observations(valid_captures, links))

    date_range_aggs = [expr("min(first_seen) AS first_seen"), expr("max(last) AS last")]
    versions = observations.groupBy("url", "digest").agg(
        *date_range_aggs, expr("sum(if(digest = main, dates, 0)) AS dates")
    )
    main_counts = lookup_join(links, versions, ["url", "digest"], "inner").drop(
        "digest"
    )

    secondary_links = lookup_join(
        links, observations.filter("digest != main"), ["url", "digest"], "inner"
    )
    missing_from_main = lookup_join(
        secondary_links,
        links.withColumnRenamed("digest", "main"),
        ["url", "main", "dest"],
        "left_anti",
    )
    secondary_counts = (
        missing_from_main.select("url", "dest", "together", "dates")
        .distinct()
        .drop("together")
    )

    by_link = main_counts.unionByName(
        secondary_counts, allowMissingColumns=True
    ).groupBy("url", "dest")
    return by_link.agg(*date_range_aggs, expr("sum(dates) AS sightings")).selectExpr(
        "url AS src",
        "dest",
        "first_seen",
        "last.date AS last_seen",
        "sightings",
        "last.next_date AS removed_at",
    )


def _summarize_version_observations(captures: DataFrame, links: DataFrame) -> DataFrame:
    """Compute each version's ``first_seen``, count of ``dates`` and ``last`` date paired with the URL's next date.

    A version has one row per set of versions observed on the same date, identified by the 128-bit
    hash ``together``. ``main`` is the set's version with the most links. Nearly all sets have one version.
    """
    versions = captures.filter("content != '' OR size(outlinks) > 0").selectExpr(
        "url", "digest", "NULL AS dest"
    )
    link_counts = (
        links.union(versions).groupBy("url", "digest").agg(expr("count(dest) AS links"))
    )
    fetches = filter_valid_fetches(captures).select("url", "digest", "date").distinct()
    observations = materialize(
        lookup_join(fetches, link_counts, ["url", "digest"], "inner")
    )
    version_sets = observations.groupBy("url", "date").agg(
        expr("max(struct(links, digest)).digest AS main"),
        expr(
            "struct(bit_xor(xxhash64(1, digest)), bit_xor(xxhash64(2, digest))) AS together"
        ),
    )
    enriched = lookup_join(
        observations,
        with_running_aggregates(version_sets, next_date=later("min", "date")),
        ["url", "date"],
        "inner",
    )
    return enriched.groupBy("url", "digest", "main", "together").agg(
        expr("min(date) AS first_seen"),
        expr("max(struct(date, next_date)) AS last"),
        expr("count(*) AS dates"),
    )
