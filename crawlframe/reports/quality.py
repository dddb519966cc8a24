"""Data quality checks and reports on how bad records affect the index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    isnotnull,
    isnull,
    when,
)

from crawlframe.functions.digests import payload_digest
from crawlframe.functions.fields import (
    parse_byte_length,
    is_valid_status_code,
    has_valid_date,
)
from crawlframe.functions.once import with_column_once
from crawlframe.functions.urls import extract_host
from crawlframe.operators.captures import drop_failed, filter_with_text
from crawlframe.scaling.joins import join_null_safe, lookup_join
from crawlframe.sources.datasets import Dataset


def capture_rules() -> dict[str, Column]:
    """Map the name of each capture validation rule to the condition under which a row violates it."""
    return {
        "parse_error": isnotnull("error_message"),
        "no_host": isnull(extract_host("url")),
        "no_digest": expr("nvl(digest, '') = ''"),
        "bad_date": ~has_valid_date(),
        "bad_code": ~is_valid_status_code(),
        "bad_length": isnotnull("length") & isnull(parse_byte_length()),
    }


def with_broken_rules(captures: DataFrame) -> DataFrame:
    """Add ``broken_rules``, an array of violated rule names that is empty for a valid capture."""
    violations = array_compact(
        array(*[when(condition, name) for name, condition in capture_rules().items()])
    )
    return with_column_once(captures, "broken_rules", violations)


def validate_captures(captures: DataFrame, dataset: Dataset) -> DataFrame:
    """Split captures into the ``accepted`` and ``quarantine`` tables, and count them by collection and rule."""
    target_table = expr("if(size(broken_rules) = 0, 'accepted', 'quarantine')")
    columns_by_table = {
        "accepted": captures.columns,
        "quarantine": [*captures.columns, "broken_rules"],
    }
    with dataset.transaction():
        dataset.replace_several(
            with_broken_rules(captures).withColumn("verdict", target_table),
            "verdict",
            columns_by_table,
        )
    stored = dataset.read("quarantine").unionByName(
        dataset.read("accepted"), allowMissingColumns=True
    )
    conditions = {
        rule: f"array_contains(broken_rules, '{rule}')" for rule in capture_rules()
    }
    conditions |= {
        "rejected": "broken_rules IS NOT NULL",
        "accepted": "broken_rules IS NULL",
    }
    counts = stored.groupBy("collection").agg(
        *[
            expr(f"count_if({condition}) AS {rule}")
            for rule, condition in conditions.items()
        ]
    )
    return counts.unpivot("collection", list(conditions), "rule", "num")


def verify_payloads(records: DataFrame) -> DataFrame:
    """Check each stored payload against its declared digest and length, since deduplication relies on the digest."""

    def match_status(declared: Column, actual_column: str) -> Column:
        return (
            when(isnull(declared), "undeclared")
            .when(declared == col(actual_column), "match")
            .otherwise("mismatch")
        )

    payload_stats = records.filter("payload IS NOT NULL").withColumns(
        {
            "payload_bytes": expr("CAST(octet_length(payload) AS bigint)"),
            "computed_digest": payload_digest("payload"),
        }
    )
    return payload_stats.select(
        "record_id",
        "payload_bytes",
        "computed_digest",
        match_status(expr("nullif(digest, '')"), "computed_digest").alias(
            "digest_status"
        ),
        match_status(parse_byte_length(), "payload_bytes").alias("length_status"),
    )


def parse_failures(captures: DataFrame) -> DataFrame:
    """Count failed records by archive, URL and message, and flag URLs with a parsed capture in the same collection."""
    failures = captures.filter("error_message IS NOT NULL").groupBy(
        "collection", "archive", "url", "error_message"
    )
    archive_counts = captures.groupBy("collection", "archive").agg(
        expr("count(*) AS archive_rows")
    )
    parsed = (
        drop_failed(captures)
        .selectExpr("collection", "url", "true AS parsed")
        .distinct()
    )
    failure_counts = lookup_join(
        failures.agg(expr("count(*) AS failures")),
        archive_counts,
        ["collection", "archive"],
        "inner",
    )
    return lookup_join(failure_counts, parsed, ["collection", "url"]).selectExpr(
        "collection",
        "archive",
        "url",
        "error_message",
        "failures",
        "archive_rows",
        "parsed IS NOT NULL AS recovered",
    )


def unindexed_captures(captures: DataFrame, boosts: DataFrame) -> DataFrame:
    """Return the ``(url, digest)`` pairs excluded from the index, with the ``reason`` and whether a boost is lost."""
    by_pair = captures.groupBy("url", "digest")
    pairs = by_pair.agg(
        expr("count(*) AS capture_rows"), expr("any(date != '') AS dated")
    )
    digests_with_text = (
        filter_with_text(captures).selectExpr("digest", "true AS documented").distinct()
    )
    reason = """
        CASE WHEN url IS NULL THEN 'no_url'
             WHEN digest IS NULL THEN 'no_digest'
             WHEN documented IS NULL THEN 'no_document'
             WHEN dated IS NOT TRUE THEN 'undated'
        END"""
    unindexed = (
        lookup_join(pairs, digests_with_text, "digest")
        .withColumn("reason", expr(reason))
        .filter("reason IS NOT NULL")
    )
    return join_null_safe(unindexed, boosts, ["url", "digest"], "left").selectExpr(
        "url", "digest", "reason", "capture_rows", "boost IS NOT NULL AS boosted"
    )
