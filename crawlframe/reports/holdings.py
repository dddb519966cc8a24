"""Reports on archive contents, duplicate content and overlap between collections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64, zeroifnull

from crawlframe.functions.fields import (
    parse_byte_length,
    capture_year,
    media_type,
    coalesce_unknown,
)
from crawlframe.functions.suffixes import SuffixRules
from crawlframe.operators.captures import (
    drop_failed,
    filter_with_date,
    filter_valid_fetches,
    with_host_and_domain,
)
from crawlframe.operators.dedup import get_latest_documents
from crawlframe.reports.subtotals import aggregate_with_subtotals
from crawlframe.scaling.tops import top_per_group


def crawl_report(captures: DataFrame) -> DataFrame:
    """Count captures, failures, distinct URLs and digests, and bytes by collection, year and media type, with subtotals."""
    # Grouping sets and distinct counts expand every row into twelve, so pre-aggregate refetches.
    labelled = captures.withColumns(
        {
            "year": coalesce_unknown(capture_year()),
            "media_type": coalesce_unknown(media_type()),
        }
    )
    pre_aggregated = labelled.groupBy(
        "collection", "year", "media_type", "url", "digest"
    ).agg(
        F.expr("count(*) AS capture_rows"),
        F.expr("count_if(content != '') AS documents"),
        F.expr("count(error_message) AS failures"),
        F.sum(parse_byte_length()).alias("total_bytes"),
    )
    return aggregate_with_subtotals(
        pre_aggregated,
        [["collection", "year", "media_type"], ["collection", "year"], ["collection"]],
        *[
            F.expr(f"nvl(sum({column}), 0) AS {column}")
            for column in ("capture_rows", "documents", "failures")
        ],
        F.expr("count(DISTINCT url) AS urls"),
        F.expr("count(DISTINCT digest) AS digests"),
        F.expr("nvl(sum(total_bytes), 0) AS total_bytes"),
    )


def duplicate_content_groups(captures: DataFrame, rules: SuffixRules) -> DataFrame:
    """Return digests indexed under multiple URLs, with the URL and date of their first occurrence."""
    occurrences = (
        filter_with_date(captures)
        .filter("url IS NOT NULL")
        .groupBy("digest", "url")
        .agg(F.expr("min(date) AS first_date"), F.expr("max(date) AS last_date"))
    )
    groups = (
        with_host_and_domain(occurrences, rules)
        .groupBy("digest")
        .agg(
            F.expr("count(*) AS urls"),
            F.expr("count(DISTINCT domain) AS domains"),
            F.expr("min(struct(first_date, url)).url AS first_url"),
            F.expr("min(first_date) AS first_date"),
            F.expr("max(last_date) AS last_date"),
        )
    )
    titles = get_latest_documents(captures, last_field="title").select(
        "digest", "title"
    )
    return groups.filter("urls > 1").join(titles, "digest")


def dedup_savings(captures: DataFrame) -> DataFrame:
    """Compare bytes per media type before deduplication, after per-URL deduplication and after global deduplication."""
    fetches = filter_with_date(captures).select("digest", "url", "date").distinct()
    versions = fetches.groupBy("digest", "url").agg(F.expr("count(*) AS fetches"))
    digests = versions.groupBy("digest").agg(
        F.expr("sum(fetches) AS fetches"), F.expr("count(*) AS versions")
    )
    payload_sizes = get_latest_documents(captures).select(
        "digest",
        coalesce_unknown(media_type()).alias("media_type"),
        zeroifnull(parse_byte_length()).alias("size"),
    )
    totals = (
        digests.join(payload_sizes, "digest")
        .groupBy("media_type")
        .agg(
            F.expr("sum(fetches) AS fetches"),
            F.expr("sum(versions) AS versions"),
            F.expr("count(*) AS digests"),
            F.expr("sum(size * fetches) AS fetched_bytes"),
            F.expr("sum(size * versions) AS version_bytes"),
            F.expr("sum(size) AS unique_bytes"),
        )
    )
    return totals.withColumn(
        "saved_share", F.expr("1 - try_divide(unique_bytes, fetched_bytes)")
    )


def collection_overlap(captures: DataFrame) -> DataFrame:
    """Count the URLs, digests and bytes shared by each pair of collections.

    Values are first aggregated by the set of collections that contain them. Only those sets, not the
    individual values, are exploded into pairs, and every generated pair appears in the result.
    """
    parsed = drop_failed(captures).withColumn("size", parse_byte_length())
    unpivoted = parsed.selectExpr(
        "collection",
        "stack(2, true, url, 0L, false, digest, size) AS (is_url, value, size)",
    )
    shared_values = (
        unpivoted.filter("value != ''")
        .groupBy("is_url", "value")
        .agg(
            F.expr("sort_array(collect_set(collection)) AS holders"),
            F.expr("nvl(max(size), 0) AS size"),
        )
        .filter("size(holders) > 1")
    )
    measures = {
        "shared_urls": "count_if(is_url)",
        "shared_digests": "count_if(NOT is_url)",
        "shared_bytes": "sum(size)",
    }
    collection_sets = shared_values.groupBy("holders").agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in measures.items()]
    )
    pairs = collection_sets.selectExpr(
        "*", "posexplode(holders) AS (place, collection_a)"
    ).withColumn(
        "collection_b", F.expr("explode(slice(holders, place + 2, size(holders)))")
    )
    return pairs.groupBy("collection_a", "collection_b").agg(
        *[F.expr(f"sum({name}) AS {name}") for name in measures]
    )


def review_sample(
    captures: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``sample_size`` page versions per collection and year, each with its sampling ``weight``.

    Versions are ranked by a seeded hash, so the sample is deterministic for a given seed and population.
    """
    stratum_columns = ["collection", "year"]
    fetches = filter_valid_fetches(captures).filter("digest IS NOT NULL")
    versions = fetches.selectExpr(
        "collection", "try_cast(left(date, 4) AS int) AS year", "url", "digest"
    ).distinct()
    sample = top_per_group(
        versions,
        stratum_columns,
        [xxhash64(lit(seed), *versions.columns), "url", "digest"],
        sample_size,
    )
    populations = versions.groupBy(*stratum_columns).agg(
        F.expr("count(*) AS population")
    )
    return sample.join(populations, stratum_columns).selectExpr(
        *versions.columns,
        "population",
        f"population / least(population, {sample_size}) AS weight",
    )
